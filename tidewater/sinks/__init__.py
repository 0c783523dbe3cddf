"""Sinks: delimited files, JDBC tables, key-value upserts and message encodings."""
