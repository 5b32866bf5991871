"""matchlens: team match analytics as Spark DataFrame jobs.

Raw match documents, account lookups, match listings, roster tables,
API requests, fetch logs and versioned static game data are landed as
tables; every job here turns them into summaries, roster changes,
integrity reports or statistics with the DataFrame API, so the same code
runs on a laptop and on a cluster.

Layout:
  sources/    explicit schemas, readers and writers of the landed and stored tables
  functions/  column expressions (labels, keys, strict JSON getters, time)
  operators/  DataFrame -> DataFrame building blocks
  plans/      whole jobs over a folder of landed tables, taking (spark, base_dir)
  streaming/  Structured Streaming versions of the incremental jobs
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
