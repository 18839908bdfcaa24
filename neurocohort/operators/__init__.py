"""Reusable relational steps of the cohort build."""
