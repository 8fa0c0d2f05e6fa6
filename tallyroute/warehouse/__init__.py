"""Persistent state: layered Parquet tables and the cursors of the workflows that load them."""
