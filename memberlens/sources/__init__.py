"""Readers and writers: source tables, JDBC, CSV snapshots, the feature store
and the date-partitioned transaction store."""
