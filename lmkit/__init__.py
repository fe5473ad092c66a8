"""lmkit: face keypoint data work on Apache Spark.

The library turns annotation exports, image folders, training logs, a model
registry and serving logs into Spark jobs: ingest and validate annotations,
split and batch samples reproducibly, crop and augment images with their
landmarks, score and train a linear landmark regressor across a cluster, and
compute training and serving metrics in batch or with Structured Streaming.

Layout:

- ``functions``: Column expressions (landmark geometry, seeded draws, image
  headers) and the small NumPy kernels that image stages call per row.
- ``sources``: readers of the raw tables and files, and table writers
  (idempotent appends and keyed upserts in a shared warehouse folder).
- ``operators``: DataFrame-to-DataFrame operators, grouped by domain.
- ``plans``: end-to-end jobs; each takes ``(spark, tables_dir)`` and returns a
  DataFrame.
- ``streaming``: Structured Streaming versions of the live jobs.
"""

__version__ = "0.4.0"
