"""Readers and writers: Parquet tables, delimited text, JSON, LIBSVM, JDBC, whole files."""
