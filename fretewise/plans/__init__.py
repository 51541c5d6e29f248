"""Jobs over a folder of feed tables: ETL, reports, checks and incremental loads.

Each public job takes ``(spark, data_dir)`` and returns a DataFrame.
"""
