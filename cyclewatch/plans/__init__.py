"""Batch jobs.

Every job takes a SparkSession and the input warehouse directory, and returns a DataFrame.
Jobs that write also take ``out_dir``. Pass the warehouse directory to update it in place, pass another
directory to leave it untouched, or omit it to write to a new directory under ``spark.checkpoint.dir``.
"""
