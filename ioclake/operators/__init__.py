"""DataFrame transformations: flattening, normalisation, dedup, reports, block lists."""
