"""Spark-native analytics for forecast panels.

A forecast panel is a long table in which many forecasters publish rounds of
projections (a vintage is the publication date of one round) for many
indicators and target years, and later revise them.  The package loads and
validates such panels, finds each forecaster's current view, tracks
revisions, builds month-by-month consensus statistics, scores forecasts
against realised outcomes and assembles comparison reports, for every
indicator and target year in one distributed job.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
built-in expressions, so Catalyst prunes columns, pushes filters into the
Parquet scan and keeps the work inside whole-stage code generation.
"""

__all__ = ["schema"]
