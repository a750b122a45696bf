"""Securities-lending analytics on Spark.

The package turns a vendor's daily borrow feed into a clean daily panel and a
fact table of lending metrics, then serves the desk's questions from that
table: which names are hard to borrow, which sectors are under the most borrow
pressure, what moved since yesterday, and whether the data can be trusted.

Layout:
    functions/   column expressions (safe division, half-even text, axes, reason)
    operators/   DataFrame -> DataFrame transforms, one concern per module
    sources/     declared schemas, readers and writers (Parquet, CSV, text, JDBC)
    plans/       jobs over a folder of tables: the queries the desk runs
    streaming/   Structured Streaming jobs over the feed
"""

from lendscope.settings import Settings, DEFAULT_SETTINGS

__all__ = ["Settings", "DEFAULT_SETTINGS"]
