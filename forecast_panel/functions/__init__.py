"""Column expressions shared by the operators: lenient parsing, ordering keys,
text formatting and classifications.  All are built-in Spark expressions, so
they run inside whole-stage code generation with no Python worker."""
