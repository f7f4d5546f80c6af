"""Euclidean k-means on Spark: full-batch, mini-batch and resumable fits, and sweeps over k.

`pyspark.ml.clustering.KMeans` doesn't accept initial centroids, has no mini-batch mode, rejects k=1,
and rescans the table for every k. Here each iteration is a single Spark job that returns per-cluster
sums, and any number of models can share that job.
"""
