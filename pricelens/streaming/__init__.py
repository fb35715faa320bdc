"""Structured Streaming refresh jobs that keep derived tables current as fetches land."""
