"""Order analytics on PySpark.

Analyses of marketplace order data (orders, buyers, payments, order lines,
sellers, products, reviews and zip locations) written as lazy DataFrame
functions, so that Catalyst plans them and they run unchanged from a laptop to
a large cluster.

Layout:

* ``mercado.sources``   declared schemas, table loading, views, ingest, upserts
* ``mercado.functions`` column expressions: date spans, exact rounding, text cleaning
* ``mercado.operators`` reusable table operators: period change, shares,
  running totals, top and bottom lists, zip-weighted rollups, distributed ranks
* ``mercado.plans``     the analyses themselves, one module per subject
* ``mercado.streaming`` Structured Streaming jobs over arriving rows
* ``mercado.jobs``      every analysis as a function of (spark, data folder)
"""

__version__ = "0.1.0"
