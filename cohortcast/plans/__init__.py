"""Batch jobs. Each takes a SparkSession and an input directory and returns a DataFrame.

Jobs that write tables, models or reports also take an ``output_dir``, which defaults to a new
directory under ``spark.checkpoint.dir``. The ``*_sql`` modules define equivalent queries in DuckDB SQL.
"""
