"""Typed reads of the registry extracts."""

from neurocohort.sources.registry import Registry, read_registry, read_table

__all__ = ["Registry", "read_registry", "read_table"]
