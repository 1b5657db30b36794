"""End-to-end jobs: login monitoring, order payments and price runs.

Every ``*_query(spark, tables_dir)`` function reads its table from
``tables_dir`` and returns the job's result as a DataFrame.
"""
