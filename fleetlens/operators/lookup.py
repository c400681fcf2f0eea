"""Many-to-one enrichment lookups.

The inventory enriches each VM from side tables that may hold several rows
per name.  A lookup is first cut to one whole row per key (the least by its
other columns, NULLs last), then left-joined, so the target never gains or
loses rows and every attached value comes from the same source row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.keys import asc_nulls_last, name_key, others
from fleetlens.operators.dedupe import first_per_name, keep_first


def one_row_lookup(source: DataFrame, name_col: str, key_alias: str,
                   assignments: Mapping[str, Column], order: Sequence[Column] | None = None) -> DataFrame:
    """The lookup table for :func:`attach`: comparison key plus the assigned columns.

    Each key keeps one whole source row: the first in ``order`` when given,
    else the least by the other columns ascending, NULLs last.
    """
    if order is None:
        chosen = first_per_name(source, name_col, key_alias)
    else:
        keyed = source.withColumn(key_alias, name_key(name_col))
        chosen = keep_first(keyed, [F.col(key_alias)], [*order, *asc_nulls_last(others(source.columns, name_col))])
    return chosen.select(key_alias, *[expr.alias(name) for name, expr in assignments.items()])


def attach(target: DataFrame, lookup: DataFrame, key_alias: str) -> DataFrame:
    """Left join on the comparison key; no match leaves the assigned columns NULL."""
    return target.join(lookup, key_alias, "left")


def count_matches(source: DataFrame, name_col: str, key_alias: str, alias: str) -> DataFrame:
    """Rows per comparison key, combined map-side before the shuffle."""
    return (source.select(name_key(name_col).alias(key_alias))
            .where(F.col(key_alias).isNotNull())
            .groupBy(key_alias).agg(F.count("*").alias(alias)))
