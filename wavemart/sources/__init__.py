"""Readers and writers for CSV waves, Parquet layers, CSV exports and the catalog.

Paths can be on any file system Spark supports: local disk, HDFS or an object store.
"""
