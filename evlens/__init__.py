"""evlens: Spark-native analysis of vehicle registration tables.

Layers, from the bottom up:

* `evlens.sources`    readers with declared schemas, the extract-line parser, output locations
* `evlens.functions`  column expressions (text normalisation, features, seeded hashes)
* `evlens.operators`  column-parameterised DataFrame operators (cleaning, profiling,
                      grouping, correlation, chart statistics, features, models, versions)
* `evlens.plans`      the registration study's queries, each `(spark, data_dir) -> DataFrame`
* `evlens.streaming`  restartable Structured Streaming jobs over the same tables
"""

__version__ = "0.1.0"
