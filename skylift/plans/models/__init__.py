"""Fitted models for evaluating the rule-based baselines, categories and score."""
