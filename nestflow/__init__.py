"""nestflow: Spark-native curation of nested retail-location feeds.

Brands publish daily JSON feeds of their places (stores, fuel stations,
collection points, parcel lockers).  nestflow turns those feeds into flat,
analysis-ready tables and keeps them current:

* ``nestflow.sources``   reading JSON feeds and raw feed lines under declared or
  inferred schemas, validating lines and reading the landed tables;
* ``nestflow.functions`` column expressions (province lookup, dates, geo, text
  normalisation, Fernet-compatible encryption built from Spark built-ins);
* ``nestflow.operators`` composable ``DataFrame -> DataFrame`` operators
  (flattening, range lookup, category indexing, latest-state selection,
  history, sketches, spatial joins, connected components, clustering);
* ``nestflow.sinks``     partitioned Parquet publication to one or more targets;
* ``nestflow.streaming`` Structured Streaming ingestion and state upkeep;
* ``nestflow.plans``     the ready-made jobs, each a function of
  ``(spark, tables_dir)`` that returns a DataFrame.

Every operator is lazy and built from Spark's own expressions; nothing runs
per-row Python in a hot path, and nothing collects data to the driver except
bounded, explicitly sized results (such as k cluster centres).
"""

__version__ = "0.1.0"
