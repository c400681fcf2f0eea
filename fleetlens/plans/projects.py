"""Project resources from CMDB server items.

Each server item carries a project reference (``FR-IT-PRJ-P0123-07``), a
site-redundancy flag and its CPU and memory as text.  The project id (LIOS) is
the part after the third dash; totals exclude retired items.  Per-item totals
are a join of the items with the grouped totals rather than a window over the
group, so a project holding a large share of the items does not land in one
task: the aggregation combines map-side and the join's skewed side is split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.keys import name_key
from fleetlens.functions.text import int_text, number_text, project_id, site_type
from fleetlens.plans.inventory import server_items
from fleetlens.sources.tables import Tables

GROUP = ["LIOS", "Mono_Bisite"]
DEFAULT_SITE_FACTORS = {"Monosite": 1.0, "Bisite": 2.0}


def with_project_keys(items: DataFrame) -> DataFrame:
    return items.withColumn("LIOS", project_id("ProjectRef")).withColumn("Mono_Bisite", site_type("HighAvailability"))


def project_ids(ci_inventory: DataFrame) -> DataFrame:
    """Project id and site type of every server item, retired ones included."""
    return with_project_keys(server_items(ci_inventory)).select("sys_id", "ProjectRef", *GROUP)


def active_items(ci_inventory: DataFrame) -> DataFrame:
    """Server items that are installed in some state: InstallStatus present and not retired."""
    status = name_key("InstallStatus")
    return server_items(ci_inventory).where(status.isNotNull() & (status != "retired"))


def project_resources(ci_inventory: DataFrame, strict: bool = False) -> DataFrame:
    """CPU and memory totals per project id and site type, retired items left out.

    With ``strict`` a CPU or memory text that is no number stops the job.
    """
    return (with_project_keys(active_items(ci_inventory))
            .groupBy(*GROUP)
            .agg(F.sum(int_text("VM_CPUs", strict=strict)).cast("bigint").alias("Total_CPU"),
                 F.sum(number_text("VM_Memory_GB", strict)).alias("Total_Memory_GB")))


def project_capacity_scores(totals: DataFrame, cpu_weight: float = 1.0, memory_weight: float = 0.25,
                            site_factors: dict[str, float] | None = None) -> DataFrame:
    """Adds ``CapacityScore = (w_cpu * CPU + w_mem * memory) * site factor``; NULL without a site type."""
    factors = site_factors or DEFAULT_SITE_FACTORS
    factor = None
    for label, value in factors.items():
        cond = F.col("Mono_Bisite") == label
        factor = F.when(cond, F.lit(value)) if factor is None else factor.when(cond, F.lit(value))
    score = (F.lit(cpu_weight) * F.col("Total_CPU") + F.lit(memory_weight) * F.col("Total_Memory_GB")) * factor
    return totals.withColumn("CapacityScore", score)


def project_vm_totals(ci_inventory: DataFrame) -> DataFrame:
    """Every kept server item with its project and site-type totals on the row."""
    items = with_project_keys(active_items(ci_inventory)).select("sys_id", *GROUP)
    totals = project_resources(ci_inventory).select(
        *[F.col(c).alias(f"_t_{c}") for c in GROUP], "Total_CPU", "Total_Memory_GB")
    cond = [F.col(c).eqNullSafe(F.col(f"_t_{c}")) for c in GROUP]
    return items.join(totals, cond, "left").select("sys_id", *GROUP, "Total_CPU", "Total_Memory_GB")


def lifecycle_status_by_support_group(ci_inventory: DataFrame) -> DataFrame:
    """Server items per support group, hardware status and install status."""
    return (server_items(ci_inventory).groupBy("SupportGroup", "HardwareStatus", "InstallStatus")
            .agg(F.count("*").alias("items")))


def run_project_ids(spark: SparkSession, source: str | None) -> DataFrame:
    return project_ids(Tables(spark, source).ci_inventory)


def run_project_resources(spark: SparkSession, source: str | None) -> DataFrame:
    return project_resources(Tables(spark, source).ci_inventory)


def run_project_capacity_scores(spark: SparkSession, source: str | None) -> DataFrame:
    return project_capacity_scores(project_resources(Tables(spark, source).ci_inventory))


def run_project_vm_totals(spark: SparkSession, source: str | None) -> DataFrame:
    return project_vm_totals(Tables(spark, source).ci_inventory)


def run_lifecycle_status_by_support_group(spark: SparkSession, source: str | None) -> DataFrame:
    return lifecycle_status_by_support_group(Tables(spark, source).ci_inventory)
