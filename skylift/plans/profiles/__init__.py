"""Approximate, single-pass data profiling using fixed-size sketches."""
