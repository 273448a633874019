"""Reusable DataFrame operators: joins, summaries, cleaning, sampling,
features, models and evaluation."""
