"""Distributed operators that Spark has no single built-in for: global rank and quantile
tiles without a one-partition window, tiled exact and approximate cosine top-k, type 2
history, and size-checked broadcasts."""
