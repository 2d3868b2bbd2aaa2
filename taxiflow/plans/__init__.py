"""Named jobs over the standard tables: each takes ``(spark, folder)`` and returns a DataFrame.

``folder`` holds the tables as ``<name>.parquet``; the jobs read only what they need.
"""
