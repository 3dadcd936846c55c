"""opsight: operational analytics on Spark.

Composable DataFrame operators and ready-made batch and streaming jobs for
badge-swipe attendance, survey cohorts, flight delays, social posts, text
statistics, sentiment scoring, document classification and log search.

Layout:

* ``sources``   readers for raw line tables, text, gzip, JSON and streams
* ``sinks``     writers: text exports, parquet, partitioned tables, upserts
* ``functions`` column expressions: strict parsing, tokenising, rendering
* ``operators`` DataFrame-to-DataFrame building blocks (filters, joins,
  aggregates, top-k, sketches)
* ``plans``     end-to-end batch jobs built from the operators
* ``streaming`` Structured Streaming jobs
"""

__version__ = "0.1.0"
