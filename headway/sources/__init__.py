"""Declared schemas, table readers and raw-format scans."""
