"""The milestone jobs and reports, one function per job taking ``(spark, base)``.

``base`` is the folder that holds the stored tables and topic exports as
Parquet datasets named after the tables.
"""
