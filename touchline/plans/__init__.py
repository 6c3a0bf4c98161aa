"""Job entry points. Each takes a SparkSession and the input data directory, and returns a DataFrame.

Jobs that write tables also take ``warehouse_dir``. If it is omitted, tables are written to the shared
scratch directory and last only until the application ends.
"""
