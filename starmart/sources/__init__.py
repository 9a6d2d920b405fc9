"""Readers and writers: JDBC, delimited text, CSV export and the catalog warehouse."""
