"""Scheduled pipelines that orchestrate loads, checks and reports and persist their output."""
