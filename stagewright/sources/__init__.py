"""Readers and writers: CSV, Avro, catalog tables and JDBC, with whole-or-nothing publishing."""
