"""martforge: an e-commerce warehouse built on Spark.

Raw marketplace extracts (orders, items, payments, reviews, customers, products,
sellers, geolocation, category translations and a flat invoice feed) are loaded,
typed and keyed into a core layer, shaped into a star schema of five dimensions
and three facts, and validated between layers by declarative data-quality checks
that run as Spark jobs.

Sub-packages:

* ``functions``  column expressions (hash keys, time parsing, money, geography)
* ``sources``    readers and writers for extracts (Parquet, CSV, JDBC)
* ``operators``  the models: core relations, dimensions, facts, checks, suites,
                 analytics, approximate summaries and learned models
* ``plans``      multi-step jobs: versioned storage, the daily refresh,
                 validation history, merges and incremental rewrites
* ``streaming``  Structured Streaming versions of the ingest and running totals
"""

__version__ = "0.1.0"
