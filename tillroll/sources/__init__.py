"""Readers and writers: delimited files and lines, catalog tables, JDBC."""
