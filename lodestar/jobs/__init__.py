"""Ready-made jobs over a folder of Parquet tables (``<folder>/<table>.parquet``).

Each job takes ``(spark, folder)``, reads the tables it needs from that folder and
returns a DataFrame; jobs that write (loads, refreshes, streams) write under the
session's shared checkpoint folder and return what they read back.
"""
