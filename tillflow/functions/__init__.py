"""Column expressions: keys, time parsing, basket text and CSV text helpers.

Every function here returns a ``pyspark.sql.Column`` built from Spark's
built-in functions, so it runs inside whole-stage code generation on the
executors with no Python in the data path.
"""
