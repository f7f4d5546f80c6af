"""Readers for supplier data and writers for job output, on any file system that Spark supports."""
