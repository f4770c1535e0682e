"""DataFrame operators: feed flattening, per-key selection, loading, geometry."""
