"""Stock-out analytics on Spark.

From daily stock and price observations of a distributor and its
competitors, the package builds a clean item-by-business-day panel, finds
current and past stock-outs, detects competitor restocks during them,
costs the lost sales and publishes quality-checked reports.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
own expressions, so Catalyst plans, prunes and pushes the work down.
"""

__version__ = "0.1.0"
