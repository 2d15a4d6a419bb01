"""kestrel: batch and streaming analytics over ratings, text, weather, orders and graphs on Spark.

Modules:

* ``kestrel.sources``   - table, delimited-text and lookup readers, split writers, work folders.
* ``kestrel.functions`` - ``Column`` helpers: field extraction, number parsing, tokenising, rounding.
* ``kestrel.operators`` - DataFrame-to-DataFrame operators: aggregates, joins, ranking, positions
  and splits, deduplication, sketches, graphs and rating models.
* ``kestrel.plans``     - end-to-end jobs ``job(spark, data_dir)`` over the Parquet tables.
* ``kestrel.streaming`` - Structured Streaming versions of the jobs with restartable state.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
