"""Metrics for the marketing dashboard."""
