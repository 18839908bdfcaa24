"""Predicates over diagnosis and procedure code text.

Code lists are stored as free text (several undotted codes in one string,
primary first). Matching follows SQL ``LIKE`` as the registry analysts used it:
ASCII letters compare without case, nothing else is folded and nothing is
trimmed, so a leading space defeats a prefix test. All predicates propagate
NULL the way SQL does; callers keep a row only when a predicate is true.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"
_ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_upper(text: Column) -> Column:
    """Upper-case ASCII letters only; every other character is left as it is."""
    return F.translate(text, _ASCII_LOWER, _ASCII_UPPER)


def _any_of(codes: Iterable[str]) -> str:
    """A pattern for any of ``codes``: the text is read once, however many there are. ``(?i)`` folds ASCII letters only."""
    return "(?i)(?:" + ("|".join(re.escape(code.upper()) for code in codes) or "(?!)") + ")"


def starts_with_any(text: Column, codes: Iterable[str]) -> Column:
    """True when ``text`` begins with one of ``codes`` (ASCII case ignored)."""
    return text.rlike("^" + _any_of(codes))


def contains_any(text: Column, codes: Iterable[str]) -> Column:
    """True when ``text`` contains one of ``codes`` anywhere (ASCII case ignored)."""
    return text.rlike(_any_of(codes))


def equals_any(text: Column, codes: Iterable[str]) -> Column:
    """Exact text membership: case and spaces matter."""
    return text.isin(list(codes))
