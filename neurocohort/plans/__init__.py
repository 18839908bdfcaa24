"""Composed study tables and reports."""
