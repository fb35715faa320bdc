"""DataFrame operators: per-series windows, family panels, baskets and exact ranking."""
