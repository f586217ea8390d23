"""Runnable jobs over a folder of input tables.

Every job takes ``(spark, data_dir)``, reads ``<data_dir>/<table>.parquet`` and returns
a DataFrame. Where a job's result can be stated in SQL, the statement sits beside it as a
``*_SQL`` constant over views named like the input tables; tests compare the two.
"""
