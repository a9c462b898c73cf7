"""Jobs over the project tables.

Every job takes ``(spark, base_dir)`` -- the folder holding the tables as
``<name>.parquet`` -- plus optional parameters, and returns a DataFrame.
The DataFrame-level logic lives in :mod:`tillflow.operators`.
"""
