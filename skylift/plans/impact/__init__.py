"""Analyses of the impact of local weather on campaign performance."""
