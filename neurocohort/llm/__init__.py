"""Operators for preparing language-model training text with Spark.

Each module holds one operator with a general interface; :mod:`.queries` has
the ready-made jobs over the ``documents``, ``pages``, ``conversations`` and
``embeddings`` tables. Nothing outside this subpackage imports it.
"""
