"""Runnable jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

Jobs that write output also take ``output_dir`` and write to a subdirectory named after the job.
Without ``output_dir``, they use a new directory under ``spark.checkpoint.dir``.
"""
