"""ringside: fight analytics on Spark.

Turns scraped fight, round and profile tables into clean tables, point-in-time
fighter measures and nested snapshots; derives matchup features that only use
what was known before each fight; trains and compares win-probability models
with Spark ML; and keeps dataset file sets in step between storage roots.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
