"""secweave: security-finding analytics on Spark.

Scanner exports (network CSV and XML, policy XML, cloud posture CSV and JSON,
static-analysis archives), tracker snapshots and CPU-counter captures are read
into typed DataFrames and turned into consolidated, ranked report tables with
plain DataFrame transformations.  Every operator takes and returns DataFrames,
so jobs chain with ``DataFrame.transform`` and stay lazy until written.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
