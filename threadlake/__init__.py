"""threadlake: Spark jobs for forum archives.

Raw JSON-line dumps of comments and posts are cleaned into fixed schemas, loaded
into keyed Parquet tables and summarised per author, thread, community and time.
Every operator is a function from DataFrames to DataFrames built on Spark's public
DataFrame API; I/O lives at the edges (``threadlake.sources``) and end-to-end jobs
with side outputs live in ``threadlake.plans``.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
