"""Declared schemas, raw-table readers and file formats at the edges."""
