"""Table-level jobs ``job(spark, data_dir)`` over a folder of trip tables,
each with a DuckDB statement of its result where one can be written."""
