"""Whole jobs over a warehouse folder of tables: read, transform, write sinks, return results."""
