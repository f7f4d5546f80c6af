"""Household jobs and queries, built from operators and the supplier's schema.

A job takes input paths and an output directory, writes its results there (see
`segmentkit.sources.store`) and returns the main result. A query takes `(spark, data_dir)`, reads its
tables from that directory and returns a DataFrame; if it runs a job, the output is written to a new
directory under `spark.checkpoint.dir`.
"""
