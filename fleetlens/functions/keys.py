"""Comparison keys and ordering helpers.

Inventory names come from several collectors that disagree on case and
trailing blanks ("esx01", "ESX01 ", "esx01").  The source systems compare
them loosely, so every join, grouping and count on a name goes through
:func:`name_key`, while the output keeps a real spelling of the name.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def name_key(c: ColumnOrName) -> Column:
    """Lower-cased text without trailing spaces; leading spaces still count."""
    return F.lower(F.rtrim(col(c)))


def asc_nulls_last(cols: Iterable[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in cols]


def others(columns: Iterable[str], *exclude: str) -> list[str]:
    """Columns in table order, without the excluded ones."""
    dropped = set(exclude)
    return [c for c in columns if c not in dropped]

