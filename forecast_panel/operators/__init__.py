"""Panel operators: each takes typed DataFrames and returns a DataFrame.

Operators declare plans, so a caller can compose them with ``DataFrame.transform``
and let Catalyst optimise the whole job at once.  Only global numbering
(``functions.ranking``, used by ``canonical_order`` and the panel export) runs a
Spark job while it is declared.
"""
