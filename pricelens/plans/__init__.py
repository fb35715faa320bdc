"""Report plans composed from the operators: headline, family, regional and per-series views."""
