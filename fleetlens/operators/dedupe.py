"""Choosing one row per group.

Every choice is deterministic: after the stated order, ties are broken by the
remaining columns ascending with NULLs last, so a job returns the same rows on
any partitioning.  ``row_number() = 1`` lets Spark insert a partial
``WindowGroupLimit`` before the shuffle, so a key holding a large share of
the rows is cut to one row per partition before it moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.keys import asc_nulls_last, name_key, others

RANK = "_rank"


def keep_first(df: DataFrame, keys: Sequence[Column], order: Sequence[Column]) -> DataFrame:
    """The first row of each key group in ``order``; NULL keys form one group."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(RANK, F.row_number().over(w)).filter(F.col(RANK) == 1).drop(RANK)


def with_name_key(df: DataFrame, name_col: str, key_alias: str) -> DataFrame:
    """``df`` with the comparison key of ``name_col``; a table stored in buckets of the key has it already."""
    return df if key_alias in df.columns else df.withColumn(key_alias, name_key(name_col))


def first_per_name(df: DataFrame, name_col: str, key_alias: str | None = None) -> DataFrame:
    """One row per loosely compared name: the least by the other columns and then the name, NULLs last.

    With ``key_alias`` the comparison key is kept as a column of that name, for
    joining the result as a lookup.
    """
    order = asc_nulls_last([*others(df.columns, name_col, key_alias), name_col])
    if key_alias is None:
        return keep_first(df, [name_key(name_col)], order)
    return keep_first(with_name_key(df, name_col, key_alias), [F.col(key_alias)], order)


def dedupe_vms(vm_info: DataFrame, key_alias: str | None = None) -> DataFrame:
    """One VM export row per VM name: the inventory's selection rule.

    Names compare ignoring case and trailing spaces.  The greatest PowerState
    in text order wins (NULL last), so a VM also seen powered on is not powered
    off; ties go to the least row by the remaining columns, NULLs last.  With
    ``key_alias`` the name key is kept as a column; the result is then hash
    partitioned on it, so later joins on that key do not shuffle the VMs again.
    """
    order = [F.col("PowerState").desc_nulls_last()] + asc_nulls_last(others(vm_info.columns, "PowerState", key_alias))
    if key_alias is None:
        return keep_first(vm_info, [name_key("VMName")], order)
    return keep_first(with_name_key(vm_info, "VMName", key_alias), [F.col(key_alias)], order)


def unique_hosts(host_info: DataFrame) -> DataFrame:
    """One host export row per host name: the least row by all columns, NULLs last."""
    return keep_first(host_info, [name_key("HostName")], asc_nulls_last(host_info.columns))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact repeated rows removed; NULL equals NULL."""
    return df.distinct()
