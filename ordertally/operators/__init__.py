"""DataFrame transformations: flattening, aggregation, merges and validation."""
