"""Predefined queries over a directory of tables.

Each query takes ``(spark, data_dir)``, runs plans, models or jobs with their default parameters and
returns a DataFrame. Queries that write output use a new directory under ``spark.checkpoint.dir``;
call the job directly to choose the output path.
"""
