"""quayside: data-quality audits, cleaning and late-delivery features for marketplace tables, on Spark.

Every public operator is a lazy DataFrame or Column transformation built from Spark's
built-in functions. Jobs in :mod:`quayside.jobs` read a folder of Parquet tables and return
DataFrames; sinks in :mod:`quayside.sources.sinks` write results.
"""

__all__ = ["jobs"]
