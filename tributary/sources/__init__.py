"""Readers: tables, topic logs, text, files, catalog tables and JDBC."""
