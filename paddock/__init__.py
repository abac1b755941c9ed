"""Race timing analytics and finishing-position forecasts as Spark jobs.

Each job is a function ``job(spark, tables_dir) -> DataFrame`` over a folder
of landed ``<table>.parquet`` tables; the DataFrame-level functions beside it
compose into other jobs. See the README for the list of jobs.
"""
