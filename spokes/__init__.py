"""Spark-native analytics for bike-share trip records.

The package reads raw trip records (two yearly layouts, plain or zipped
CSV, or Parquet tables), maps them onto one typed trip schema, adds
calendar and rider columns, and computes daily, station, rider and
network reports as lazy DataFrame plans that Catalyst optimizes.

Modules:

* ``spokes.schema`` - the canonical and raw layouts, declared as data.
* ``spokes.functions`` - column expressions (strict time parsing,
  printed numbers, rider class, great-circle distance).
* ``spokes.sources`` - table, CSV and zip-archive readers.
* ``spokes.operators`` - reusable DataFrame -> DataFrame steps.
* ``spokes.plans`` - table-level jobs: ``job(spark, data_dir)``.
* ``spokes.streaming`` - Structured Streaming versions of the jobs.
"""

__version__ = "0.1.0"
