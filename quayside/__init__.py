"""quayside: wholesale-trade analytics and warehouse loading on Apache Spark.

The package is a set of composable DataFrame jobs:

* ``sources``   - reading the trade tables and landed files, writing tables and files
* ``functions`` - Column -> Column helpers (text cleaning, JSON scalars, money arithmetic)
* ``operators`` - DataFrame -> DataFrame building blocks (current versions, top-per-group,
  dense positions, pivots, loads, chain resolution)
* ``plans``     - the reports, loads and pipelines, each a function of (spark, table folder)
* ``streaming`` - Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
