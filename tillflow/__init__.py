"""tillflow: Spark-native point-of-sale ETL and analytics for café till exports.

Raw till lines are cleaned of personal data, keyed deterministically, unpacked
into products, baskets and transactions, loaded insert-only into a warehouse,
and summarised for dashboards -- all as Spark DataFrame jobs.
"""

__version__ = "0.1.0"
