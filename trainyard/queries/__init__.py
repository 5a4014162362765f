"""Predefined queries that run the operators and jobs on a warehouse folder of Parquet tables.

Each query takes a SparkSession and that folder and returns a DataFrame. Queries that write files
use a new folder under ``spark.checkpoint.dir``; call the job directly to set the output path.
"""
