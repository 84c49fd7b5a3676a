"""Ready-made queries. Each takes a session and a folder of Parquet tables, and returns a DataFrame.

Times and other settings are keyword arguments. A query that writes does so under ``output``, by default a new
folder in the shared checkpoint directory, and returns what it has written as read back.
"""
