"""Profiling tables with Spark: ingest CSV text, clean names, store Parquet, describe columns.

Layout:

* ``functions`` -- column expressions: type classes, value text, name cleaning.
* ``operators`` -- building blocks over DataFrames: the cell form and frequency
  table, value counts and top values, histograms, row operators, ordinals,
  one-pass estimates, unique column sets.
* ``sources`` -- CSV text and files, Parquet copies.
* ``plans`` -- whole jobs: column summaries, distributions and profiles
  (optionally per group), and the upload ingest with its audits.
* ``streaming`` -- the same profiles kept current from a stream, and the
  arrival-order lateness rule.
* ``jobs`` -- ready-made jobs over a folder of ``<table>.parquet`` files, each
  taking ``(spark, folder)`` and returning a DataFrame.
* ``session`` -- where jobs keep state (``spark.checkpoint.dir``) and helpers
  that compute a frame once.
"""
