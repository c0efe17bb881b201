"""Readers and writers: tables, the message topic, JDBC, sorted sets, versions."""
