"""Approximate aggregations using fixed-size sketches, avoiding the shuffle exact results need."""
