"""feedlab: product analytics and online-experiment analysis on Spark.

The package turns raw feed and messenger action logs into daily activity
rollups, KPI reports with day-over-day change, A/A and A/B test results,
data profiles and 15-minute anomaly alerts, in batch and in Structured
Streaming.  Every operator is a plain function from DataFrames to a
DataFrame, so plans stay lazy and Catalyst optimizes them end to end.

Layout:

* ``sources``   -- declared schemas, readers, partitioned table writers.
* ``functions`` -- column expressions: literals, ratios, hashing, p-values.
* ``operators`` -- the analysis building blocks.
* ``plans``     -- end-to-end jobs with the standard parameters.
* ``streaming`` -- continuous ingestion, bucket maintenance and alerting.
"""

__version__ = "0.1.0"
