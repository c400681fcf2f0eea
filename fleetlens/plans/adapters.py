"""Host storage adapters (HBAs): numbered slots, the wide pivot, its long form and checks.

Adapters are numbered per host by device name in text order (NULL first,
so ``vmhba10`` comes before ``vmhba2``); ties fall to the other columns, NULLs
last.  The pivot's width is the largest adapter count of any host: one
integer computed by the cluster and the only value that reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.keys import name_key
from fleetlens.operators.numbering import number_rows
from fleetlens.sources.tables import Tables

ATTRIBUTES = ["Device", "WorldwideName", "Status"]
PREFIX = "vHBA"
PAGE_SLOTS = 16


def kept_adapters(host_hba: DataFrame) -> DataFrame:
    """Adapter rows with at least one of device, WWN and status present."""
    return host_hba.dropna(how="all", subset=ATTRIBUTES)


def slot_order() -> list[Column]:
    return [F.col("Device").asc_nulls_first(), F.col("WorldwideName").asc_nulls_last(),
            F.col("Status").asc_nulls_last(), F.col("Type").asc_nulls_last()]


def hba_slot_width(host_hba: DataFrame) -> DataFrame:
    """One row: the number of slots the pivot needs, 0 when no adapter is kept."""
    per_host = kept_adapters(host_hba).groupBy("HostName").agg(F.count("*").alias("n"))
    return per_host.agg(F.coalesce(F.max("n"), F.lit(0)).cast("bigint").alias("slots"))


def host_hba_pivot(host_hba: DataFrame, slots: int | None = None) -> DataFrame:
    """One row per host, adapters spread over ``vHBADevice_i, vHBAWorldwideName_i, vHBAStatus_i``.

    ``slots`` fixes the width (and keeps the function lazy); a host with more
    adapters than that raises at run time.  Without it the width is measured
    first.  Unused slots of a host are NULL.
    """
    if slots is None:
        slots = int(hba_slot_width(host_hba).first()["slots"])
    # A host's adapters end up in one row, so numbering them in one task costs nothing more.
    slot = F.row_number().over(Window.partitionBy("HostName").orderBy(*slot_order()))
    numbered = kept_adapters(host_hba).withColumn("slot", slot)
    if slots == 0:
        return numbered.select("HostName").limit(0)
    numbered = numbered.withColumn(
        "slot", F.when(F.col("slot") <= slots, F.col("slot"))
        .otherwise(F.raise_error(F.lit(f"a host reports more than {slots} adapters")).cast("int")))
    wide = (numbered.groupBy("HostName").pivot("slot", list(range(1, slots + 1)))
            .agg(*[F.max(a).alias(a) for a in ATTRIBUTES]))
    return wide.select("HostName", *[F.col(f"{i}_{a}").alias(f"{PREFIX}{a}_{i}")
                                     for i in range(1, slots + 1) for a in ATTRIBUTES])


def host_hba_pivot_fixed_width(host_hba: DataFrame, slots: int = PAGE_SLOTS) -> DataFrame:
    """The pivot with the same columns for any input: ``slots`` adapters a row, and further pages for hosts with more.

    Page 1 holds the first ``slots`` adapters of a host, page 2 the next ones,
    and so on.  Since a host's adapters may fill many rows, they are numbered
    without being gathered in one task.
    """
    place = F.col("_n") - 1
    numbered = (number_rows(kept_adapters(host_hba), "HostName", slot_order(), "_n")
                .withColumns({"page": (F.floor(place / slots) + 1).cast("int"), "_slot": place % slots + 1}))
    return numbered.groupBy("HostName", "page").agg(*[
        F.max(F.when(F.col("_slot") == i, F.col(a))).alias(f"{PREFIX}{a}_{i}") for i in range(1, slots + 1) for a in ATTRIBUTES])


def hba_attribute_rows(host_hba: DataFrame) -> DataFrame:
    """The long form of the pivot: one (HostName, Col, Value) row per slot and attribute, NULLs kept."""
    numbered = number_rows(kept_adapters(host_hba), "HostName", slot_order(), "slot")
    long = numbered.unpivot(["HostName", "slot"], ATTRIBUTES, "_attr", "Value")
    return long.select("HostName", F.concat(F.lit(PREFIX), "_attr", F.lit("_"), F.col("slot").cast("string")).alias("Col"),
                       "Value")


def hba_status_by_host(host_hba: DataFrame) -> DataFrame:
    """Per host: adapters, and how many are online, offline or in another state."""
    status = F.lower("Status")
    return (kept_adapters(host_hba).groupBy("HostName")
            .agg(F.count("*").alias("adapters"), F.count_if(status == "online").alias("online"),
                 F.count_if(status == "offline").alias("offline"),
                 F.count_if(status.isNull() | ~status.isin("online", "offline")).alias("other")))


def hba_wwn_conflicts(host_hba: DataFrame) -> DataFrame:
    """World wide names (lower case) reported on two or more hosts, with the sorted host names."""
    pairs = (host_hba.select(F.lower("WorldwideName").alias("wwn"), "HostName")
             .where(F.col("wwn").isNotNull() & (F.col("wwn") != "")).distinct())
    return (pairs.groupBy("wwn")
            .agg(F.count("*").alias("host_count"), F.sort_array(F.collect_list("HostName")).alias("hosts"))
            .where(F.col("host_count") >= 2))


def hosts_without_hba(host_info: DataFrame, host_hba: DataFrame) -> DataFrame:
    """Hosts of the host export for which no adapter row exists, even an empty one."""
    hosts = (host_info.groupBy(name_key("HostName").alias("_hk"))
             .agg(F.min("HostName").alias("HostName"), F.count("*").alias("host_rows")))
    present = host_hba.select(name_key("HostName").alias("_hk")).distinct()
    return hosts.join(present, "_hk", "left_anti").select("HostName", "host_rows")


def run_host_hba_pivot(spark: SparkSession, source: str | None) -> DataFrame:
    return host_hba_pivot(Tables(spark, source).host_hba)


def run_host_hba_pivot_fixed_width(spark: SparkSession, source: str | None) -> DataFrame:
    return host_hba_pivot_fixed_width(Tables(spark, source).host_hba)


def run_hba_attribute_rows(spark: SparkSession, source: str | None) -> DataFrame:
    return hba_attribute_rows(Tables(spark, source).host_hba)


def run_hba_slot_width(spark: SparkSession, source: str | None) -> DataFrame:
    return hba_slot_width(Tables(spark, source).host_hba)


def run_hba_status_by_host(spark: SparkSession, source: str | None) -> DataFrame:
    return hba_status_by_host(Tables(spark, source).host_hba)


def run_hba_wwn_conflicts(spark: SparkSession, source: str | None) -> DataFrame:
    return hba_wwn_conflicts(Tables(spark, source).host_hba)


def run_hosts_without_hba(spark: SparkSession, source: str | None) -> DataFrame:
    t = Tables(spark, source)
    return hosts_without_hba(t.host_info, t.host_hba)
