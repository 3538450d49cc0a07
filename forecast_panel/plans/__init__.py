"""End-to-end jobs: each reads the tables of one data folder and returns a DataFrame.

Every job takes ``(spark, data_dir)``; optional keyword parameters (a current
year, an as-of date, an indicator) default as documented per job.  Jobs only
declare plans; writing, gating and exporting are in ``plans.cli``.
"""
