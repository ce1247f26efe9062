"""Scans, writers, catalog copies, JDBC connectors and drop-file name rules."""
