"""Cohort analytics for linked patient, death and intensive-care registries on Spark.

The library builds a neurological intensive-care study cohort out of three
registries: hospital admissions (``par``), causes of death (``dors``) and an
intensive-care registry (``sir_*`` tables). Every step is a lazy
``DataFrame -> DataFrame`` transformation built from Spark's own expressions,
so Catalyst prunes columns, pushes filters into the Parquet scans and plans
the shuffles.

Modules:

* :mod:`neurocohort.sources` - typed reads of the registry extracts and the
  quarantining loader.
* :mod:`neurocohort.functions` - column expressions for codes, dates and flags.
* :mod:`neurocohort.operators` - reusable relational steps: selection,
  numbering, linkage, diagnosis rules, stay features and outcomes.
* :mod:`neurocohort.plans` - the composed study tables and reports.
* :mod:`neurocohort.streaming` - Structured Streaming versions of the
  incremental steps.
* :mod:`neurocohort.jobs` - one ``(spark, location)`` function per job.
"""

from neurocohort.plans.study import StudyConfig

__all__ = ["StudyConfig"]
