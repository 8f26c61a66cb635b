"""Declared schemas, table readers, keyed tables, document indexes and record files."""
