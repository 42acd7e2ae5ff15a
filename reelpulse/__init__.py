"""reelpulse: Spark-native jobs over a rated movie catalogue and a stream of social posts.

Batch jobs read a movie catalogue and its ratings; stream jobs read raw JSON
messages and a second stream of language switch lines.  Every job is a plain
DataFrame function built on Spark SQL, so Catalyst plans it and the same code
runs on a laptop or a cluster.

Layout:

* ``functions``  column expressions (genre splitting, JSON fields, control entries, rendering)
* ``sources``    table, CSV and stream readers; text and table writers
* ``operators``  reusable DataFrame -> DataFrame steps (aggregates, top-k, windows, gate, sketches)
* ``plans``      the named jobs; each takes ``(spark, tables_dir)`` and returns a DataFrame
* ``streaming``  Structured Streaming runners: checkpointed ingest, windowed counts, stateful gate
"""

__version__ = "0.1.0"
