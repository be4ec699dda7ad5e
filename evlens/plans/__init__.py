"""The registration study: one function per query, `(spark, data_dir) -> DataFrame`.

`data_dir` is a folder of Parquet tables named after the tables they hold.
Reference SQL for a query sits beside it as `<query>.sql`.
"""
