"""Air-traffic snapshot analytics on Spark.

Aircraft state vectors arrive as whole-sky snapshots, either as JSON messages on a topic or as a
flat history table. This package decodes, validates, summarises, archives and streams them with
DataFrame operators that work for both batch tables and Structured Streaming.

Layout:

- ``functions``: column-level building blocks (geographic boxes, text normalisation, checks).
- ``sources``: readers and writers for tables, topics and landed files.
- ``operators``: DataFrame-to-DataFrame steps (decode, summarise, sequence, sketches, ...).
- ``plans``: the named jobs, each a function of ``(spark, tables_dir)``.
- ``streaming``: long-running Structured Streaming jobs built from the same operators.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
