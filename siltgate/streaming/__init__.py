"""Incremental processing: validated appends, table merges, and workflows that combine them."""
