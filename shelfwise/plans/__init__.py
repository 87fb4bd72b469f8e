"""Marketplace jobs, quality checks, summaries, matching, incremental tables and models."""
