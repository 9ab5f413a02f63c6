"""Writes: landed snapshots, the serving store, the loader warehouse and external writers."""
