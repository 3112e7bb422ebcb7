"""steward: data-governance jobs for Spark.

Cleaning, standardising and masking columns; filtering, deduplicating, joining,
unioning and aggregating tables; building master records from ranked sources;
checking data quality; loading typed targets; and fitting MLlib models.

Every operator is a function from DataFrame to DataFrame built from native Spark
expressions, so Catalyst can push filters to the scan, prune columns and keep
whole-stage code generation across a chain of steps.
"""

__version__ = "0.1.0"
