"""Readers and writers: exports, landed files, the store, CSV reports, SQL and JDBC."""
