"""Data-quality jobs: input validation, quarantine of malformed rows, duplicates and cross-source checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.keys import name_key
from fleetlens.functions.text import host_short_name, int_text, number_text
from fleetlens.operators.dedupe import distinct_rows
from fleetlens.plans.inventory import server_items
from fleetlens.sources.schemas import INVENTORY_SCHEMAS
from fleetlens.sources.sinks import replace_table, shared_dir, source_tag
from fleetlens.sources.tables import MissingColumnsError, Tables, load_table, missing_columns, stored_columns


class UnreadableNumbersError(ValueError):
    """Text that should be a number but is not."""


def inventory_input_validation(spark: SparkSession, source: str | None, fail_on_missing: bool = True) -> DataFrame:
    """One row per inventory table: its row count and the required columns it lacks.

    Column presence is checked from metadata alone; the row counts run as one
    job over the union of per-table counts.  With ``fail_on_missing`` a
    missing column raises after the check, listing every offending table.
    """
    reports = []
    problems = {}
    for name, schema in INVENTORY_SCHEMAS.items():
        missing = missing_columns(stored_columns(spark, source, name), schema)
        if missing:
            problems[name] = missing
        counted = load_table(spark, source, name, check=False).groupBy().agg(F.count("*").alias("row_count"))
        reports.append(counted.select(F.lit(name).alias("table_name"), "row_count",
                                      F.array(*[F.lit(c) for c in missing]).cast("array<string>").alias("missing_columns")))
    if problems and fail_on_missing:
        raise MissingColumnsError(f"required columns missing: {problems}")
    return reduce(DataFrame.unionByName, reports)


def malformed_reasons() -> F.Column:
    """Sorted reasons why a VM export row cannot be parsed; empty for a clean row."""
    path = F.col("Path")
    a, b = F.instr(path, "["), F.instr(path, "]")
    checks = [
        (F.col("HostName").isNotNull() & (F.instr("HostName", ".") == 0), "host_no_dot"),
        (F.col("VISDKServer").isNotNull() & (F.instr("VISDKServer", ".") == 0), "vcenter_no_dot"),
        (path.isNull(), "path_null"),
        (path.isNotNull() & ~((a > 0) & (b > a)), "path_no_datastore"),
        (F.col("PowerState").isNull(), "power_state_null"),
        (F.col("VMName") != F.trim("VMName"), "name_padded"),
    ]
    return F.array_sort(F.array_compact(F.array(*[F.when(cond, F.lit(label)) for cond, label in checks])))


def vm_info_malformed_rows(vm_info: DataFrame) -> DataFrame:
    """VM export rows (repeats included) with at least one reason they cannot be parsed."""
    return (vm_info.select("ObjectID", "VMName", "HostName", "VISDKServer", "Path", "PowerState",
                           malformed_reasons().alias("reasons"))
            .where(F.size("reasons") > 0))


def duplicate_vm_names(vm_info: DataFrame) -> DataFrame:
    """VM names reported more than once, with their rows, distinct rows and power states.

    Exact repeats are first folded into one row with a multiplicity, which
    combines map-side; the name groups then count distinct rows as rows.
    """
    folded = vm_info.groupBy(*vm_info.columns).agg(F.count("*").alias("_n"))
    return (folded.groupBy(name_key("VMName").alias("_vk"))
            .agg(F.min("VMName").alias("VMName"), F.sum("_n").alias("row_count"),
                 F.count("*").alias("distinct_rows"), F.count_distinct("PowerState").alias("power_states"))
            .where(F.col("row_count") >= 2).drop("_vk"))


def inventory_reconciliation(vm_info: DataFrame, ci_inventory: DataFrame, readings: DataFrame) -> DataFrame:
    """Normalised names across the VM export, CMDB server items and energy readings, flagged per source.

    One union and one aggregation: each source contributes (name, flags) rows,
    combined map-side before the single shuffle.
    """
    def flagged(df: DataFrame, column: str, which: int) -> DataFrame:
        flags = [F.lit(i == which).alias(f) for i, f in enumerate(["in_export", "in_cmdb", "in_readings"])]
        return df.select(name_key(column).alias("name"), *flags).where(F.col("name").isNotNull())

    sources = flagged(vm_info, "VMName", 0).unionByName(flagged(server_items(ci_inventory), "name", 1)) \
        .unionByName(flagged(readings, "resource_name", 2))
    return sources.groupBy("name").agg(*[F.bool_or(f).alias(f) for f in ["in_export", "in_cmdb", "in_readings"]])


def cmdb_servers_without_vm(ci_inventory: DataFrame, vm_info: DataFrame, host_info: DataFrame) -> DataFrame:
    """Named CMDB server items matching no VM and no host short name."""
    vms = vm_info.select(name_key("VMName").alias("_nk")).distinct()
    hosts = host_info.select(name_key(host_short_name("HostName")).alias("_nk")).distinct()
    items = server_items(ci_inventory).where(F.col("name").isNotNull()).withColumn("_nk", name_key("name"))
    return (items.join(vms, "_nk", "left_anti").join(hosts, "_nk", "left_anti")
            .select("sys_id", "name", "InstallStatus"))


def inventory_number_check(host_info: DataFrame, ci_inventory: DataFrame, strict: bool = False) -> DataFrame:
    """Texts in the host and CMDB exports that should be numbers but are not, with the rows that hold them.

    Reports leave such values out of their totals.  Blank text is fine.  With
    ``strict`` any such text raises :class:`UnreadableNumbersError`; reports
    with a ``strict`` parameter of their own stop while they read it.
    """
    def unreadable(df: DataFrame, table: str, **parsed: F.Column) -> DataFrame:
        checks = [F.when((F.trim(name) != "") & number.isNull(), F.struct(F.lit(name).alias("column_name"), F.col(name).alias("value")))
                  for name, number in parsed.items()]
        return df.select(F.lit(table).alias("table_name"), F.explode(F.array_compact(F.array(*checks))).alias("c"))

    found = unreadable(host_info, "host_info", NumCPU=int_text("NumCPU")).unionByName(
        unreadable(server_items(ci_inventory), "ci_inventory", VM_CPUs=int_text("VM_CPUs"), VM_Memory_GB=number_text("VM_Memory_GB")))
    report = found.groupBy("table_name", "c.column_name", "c.value").agg(F.count("*").alias("row_count"))
    if strict and (first := report.take(3)):
        raise UnreadableNumbersError(f"unreadable numbers, among them {[tuple(r) for r in first]}")
    return report


def run_inventory_number_check(spark: SparkSession, source: str | None, strict: bool = False) -> DataFrame:
    t = Tables(spark, source)
    return inventory_number_check(t.host_info, t.ci_inventory, strict)


def run_inventory_input_validation(spark: SparkSession, source: str | None) -> DataFrame:
    return inventory_input_validation(spark, source)


def run_vm_info_malformed_rows(spark: SparkSession, source: str | None) -> DataFrame:
    """Writes the quarantined VM export rows to their own table and returns them."""
    path = shared_dir(spark, "vm_info_malformed_rows", source_tag(source))
    return replace_table(vm_info_malformed_rows(Tables(spark, source).vm_info), path)


def run_vm_info_distinct_rows(spark: SparkSession, source: str | None) -> DataFrame:
    return distinct_rows(Tables(spark, source).vm_info)


def run_duplicate_vm_names(spark: SparkSession, source: str | None) -> DataFrame:
    return duplicate_vm_names(Tables(spark, source).vm_info)


def run_inventory_reconciliation(spark: SparkSession, source: str | None) -> DataFrame:
    t = Tables(spark, source)
    return inventory_reconciliation(t.vm_info, t.ci_inventory, t.sustainability_readings)


def run_cmdb_servers_without_vm(spark: SparkSession, source: str | None) -> DataFrame:
    t = Tables(spark, source)
    return cmdb_servers_without_vm(t.ci_inventory, t.vm_info, t.host_info)
