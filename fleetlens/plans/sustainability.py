"""Sustainability attribution: energy readings mapped to the owning client and cluster.

Ownership comes from the CMDB.  A hardware item belongs to the company whose
``sys_id`` it references.  A server item belongs to the company *named* by its
``display_company``, except for shared-environment items of the hosting
provider, which belong to their ``user_company``.  A reading takes the server
owner if there is one, else the hardware owner, separately for client and
cluster; every matching (hardware, server) combination gives a row.

Ownership depends only on the resource name, so the reports aggregate readings
per resource first and join the much smaller per-resource totals with the
owner combinations; the raw readings never go through the fan-out join.  A
resource holding a large share of the readings is combined map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from fleetlens.functions.keys import name_key
from fleetlens.functions.text import hours_between
from fleetlens.operators.dedupe import dedupe_vms
from fleetlens.operators.numbering import number_rows
from fleetlens.plans.inventory import hardware_items, server_items
from fleetlens.sources.sinks import checkpoint_root, publish_view, shared_dir, source_tag
from fleetlens.sources.tables import Tables

SHARED_ENVIRONMENT = "Shared"
HOSTING_COMPANY_CODE = "HOST0"


def hosting_company_ids(companies: DataFrame, host_code: str = HOSTING_COMPANY_CODE) -> DataFrame:
    """Keys of the hosting provider's company ids."""
    return companies.where(F.col("company_code") == host_code).select(name_key("sys_id").alias("_ok")).distinct()


def server_owner_names(ci_inventory: DataFrame, companies: DataFrame, environment: str = SHARED_ENVIRONMENT,
                       host_code: str = HOSTING_COMPANY_CODE) -> DataFrame:
    """Server items with ``_owner``, the company name that owns them.

    ``user_company`` when the environment is the shared one and the company is
    the hosting provider, else ``display_company``; a NULL test takes the else
    branch, and a NULL user company has no fallback.
    """
    host = hosting_company_ids(companies, host_code).withColumn("_is_host", F.lit(True))
    items = server_items(ci_inventory).withColumn("_ok", name_key("company")).join(host, "_ok", "left")
    shared = (name_key("environment") == environment.lower()) & F.col("_is_host")
    return items.withColumn("_owner", F.when(shared, F.col("user_company")).otherwise(F.col("display_company")))


def _companies_by(companies: DataFrame, key_col: str, key_alias: str, prefix: str) -> DataFrame:
    return companies.select(name_key(key_col).alias(key_alias), F.col("name").alias(f"{prefix}_client"),
                            F.col("cluster").alias(f"{prefix}_cluster"))


def hardware_owners(ci_inventory: DataFrame, companies: DataFrame) -> DataFrame:
    """Per hardware item: resource key and its company's name and cluster (NULL without a match)."""
    items = (hardware_items(ci_inventory).select(name_key("name").alias("_rk"), name_key("company").alias("_ok"))
             .where(F.col("_rk").isNotNull()))
    return items.join(_companies_by(companies, "sys_id", "_ok", "hw"), "_ok", "left").drop("_ok")


def server_owners(ci_inventory: DataFrame, companies: DataFrame, environment: str = SHARED_ENVIRONMENT,
                  host_code: str = HOSTING_COMPANY_CODE) -> DataFrame:
    """Per server item and matching company: resource key, company name and cluster."""
    items = (server_owner_names(ci_inventory, companies, environment, host_code)
             .select(name_key("name").alias("_rk"), name_key("_owner").alias("_nk"))
             .where(F.col("_rk").isNotNull()))
    return items.join(_companies_by(companies, "name", "_nk", "sv"), "_nk", "left").drop("_nk")


def owner_combinations(ci_inventory: DataFrame, companies: DataFrame, environment: str = SHARED_ENVIRONMENT,
                       host_code: str = HOSTING_COMPANY_CODE) -> DataFrame:
    """Per resource key, one row per matching (hardware owner, server owner) combination.

    ``Client`` and ``Cluster`` prefer the server side, each on its own.  This
    is a table of the CMDB's size, independent of the number of readings.
    """
    both = hardware_owners(ci_inventory, companies).join(
        server_owners(ci_inventory, companies, environment, host_code), "_rk", "full")
    return both.select("_rk", F.coalesce("sv_client", "hw_client").alias("Client"),
                       F.coalesce("sv_cluster", "hw_cluster").alias("Cluster"))


def sustainability_mapping(readings: DataFrame, ci_inventory: DataFrame, companies: DataFrame,
                           environment: str = SHARED_ENVIRONMENT, host_code: str = HOSTING_COMPANY_CODE) -> DataFrame:
    """Every reading with ``Client`` and ``Cluster`` attached; several owners multiply the reading."""
    clash = {"Client", "Cluster"} & set(readings.columns)
    if clash:
        raise ValueError(f"readings already carry {sorted(clash)}")
    return with_owners(readings, owner_combinations(ci_inventory, companies, environment, host_code))


def with_owners(readings: DataFrame, owners: DataFrame) -> DataFrame:
    """``readings`` joined with :func:`owner_combinations`."""
    return (readings.withColumn("_rk", name_key("resource_name")).join(owners, "_rk", "left")
            .select(*readings.columns, "Client", "Cluster"))


def reading_problem() -> Column:
    """Why a reading is unusable, the first reason that applies; NULL for a usable reading."""
    energy = F.col("energy_kwh")
    return (F.when(F.col("resource_name").isNull(), F.lit("no_resource"))
            .when(energy.isNull(), F.lit("no_energy"))
            .when(energy < 0, F.lit("negative_energy")))


REPORT_COLUMNS = ["reading_id", "resource_name", "reading_time", "energy_kwh", "carbon_kg"]


def clean_readings(readings: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Usable readings, one per reading id (resent copies are identical, so any copy serves).

    With ``columns`` only those (and the reading id) are kept, and copies are
    removed by a distinct over them: since copies are identical, that equals
    one row per id, and it runs as a hash aggregation on the narrow rows
    instead of a sort of whole readings.
    """
    usable = readings.where(reading_problem().isNull())
    if columns is None:
        return usable.distinct()
    return usable.select("reading_id", *[c for c in columns if c != "reading_id"]).distinct()


def quarantined_readings(readings: DataFrame) -> DataFrame:
    """Unusable readings, one per reading id, with their reason."""
    return readings.withColumn("reason", reading_problem()).where(F.col("reason").isNotNull()).dropDuplicates(["reading_id"])


def sustainability_ingest(readings: DataFrame, target: str) -> DataFrame:
    """Writes the clean and the quarantine table in one pass and returns the stored clean table.

    Resent copies, which are identical, are dropped by hash, every reading is
    labelled with its problem, and the result is written partitioned by status: the clean table is
    ``<target>/status=clean`` and the quarantine table, which adds the
    ``reason`` column, is ``<target>/status=quarantined``.  The raw readings
    are scanned and shuffled once for both; each run replaces both tables.
    """
    labelled = (readings.distinct().withColumn("reason", reading_problem())
                .withColumn("status", F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantined"))))
    labelled.write.mode("overwrite").partitionBy("status").parquet(target)
    return stored_readings(readings.sparkSession, f"{target}/status=clean", readings.schema)


def stored_readings(spark: SparkSession, path: str, schema) -> DataFrame:
    """A stored readings table, or an empty one when the run wrote no such rows and so no such folder."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def attributed_totals(readings: DataFrame, combos: DataFrame, by: dict[str, Column],
                      owner_cols: tuple[str, ...] = ("Client",)) -> DataFrame:
    """Reading count, energy and carbon per owner and ``by`` grain, fan-out rows counted.

    Readings are summed per (resource key, grain) first; those partial totals
    meet the owner combinations and are summed again per owner.
    """
    per_resource = (readings.groupBy(name_key("resource_name").alias("_rk"), *[e.alias(n) for n, e in by.items()])
                    .agg(F.count("*").alias("_n"), F.sum("energy_kwh").alias("_e"), F.sum("carbon_kg").alias("_c")))
    return (per_resource.join(combos, "_rk", "left")
            .groupBy(*owner_cols, *by)
            .agg(F.sum("_n").alias("readings"), F.sum("_e").alias("energy_kwh"), F.sum("_c").alias("carbon_kg")))


def client_daily_energy(readings: DataFrame, ci_inventory: DataFrame, companies: DataFrame) -> DataFrame:
    """Daily energy and carbon per client from clean readings."""
    combos = owner_combinations(ci_inventory, companies)
    return attributed_totals(clean_readings(readings, REPORT_COLUMNS), combos, {"day": F.to_date("reading_time")})


def client_energy_share(readings: DataFrame, ci_inventory: DataFrame, companies: DataFrame) -> DataFrame:
    """Each client's energy over the whole span and its share of all attributed energy."""
    per = attributed_totals(clean_readings(readings, REPORT_COLUMNS), owner_combinations(ci_inventory, companies), {})
    total = per.agg(F.sum("energy_kwh")).scalar()
    return per.select("Client", "energy_kwh", F.when(total != 0, F.col("energy_kwh") / total).alias("share"))


def client_monthly_carbon(readings: DataFrame, ci_inventory: DataFrame, companies: DataFrame) -> DataFrame:
    """Monthly carbon per client and company cluster."""
    per = attributed_totals(clean_readings(readings, REPORT_COLUMNS), owner_combinations(ci_inventory, companies),
                            {"month": F.date_format("reading_time", "yyyy-MM")}, ("Client", "Cluster"))
    return per.select("Client", "Cluster", "month", "readings", "carbon_kg")


def top_energy_resources_per_client(readings: DataFrame, ci_inventory: DataFrame, companies: DataFrame,
                                    n: int = 5) -> DataFrame:
    """The ``n`` most energy-consuming resources of each client (a top-n report)."""
    per_resource = (clean_readings(readings, REPORT_COLUMNS).groupBy(name_key("resource_name").alias("_rk"))
                    .agg(F.sum("energy_kwh").alias("_e")))
    per_client = (per_resource.join(owner_combinations(ci_inventory, companies), "_rk")
                  .where(F.col("Client").isNotNull())
                  .groupBy("Client", F.col("_rk").alias("resource")).agg(F.sum("_e").alias("energy_kwh")))
    w = Window.partitionBy("Client").orderBy(F.col("energy_kwh").desc_nulls_last(), F.col("resource").asc())
    return (per_client.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("Client", "rank", "resource", "energy_kwh"))


def late_readings_report(readings: DataFrame, late_hours: float = 24.0) -> DataFrame:
    """Per source system: readings, those arriving more than ``late_hours`` late, and the worst delay."""
    delay = hours_between("reading_time", "ingested_at")
    return readings.groupBy("source_system").agg(
        F.count("*").alias("readings"), F.count_if(delay > late_hours).alias("late"),
        F.max(delay).alias("max_delay_hours"))


def resource_reading_gaps(readings: DataFrame, hours_per_day: int = 24) -> DataFrame:
    """Collector coverage per resource over its clean readings.

    Between the first and the last day with a reading: days with readings,
    days without any (missing), and days with fewer than ``hours_per_day``
    distinct reading hours (partial).  Resources compare ignoring case and
    trailing spaces and show their smallest spelling.
    """
    per_day = (clean_readings(readings, REPORT_COLUMNS)
               .groupBy(name_key("resource_name").alias("_rk"), F.to_date("reading_time").alias("_day"))
               .agg(F.min("resource_name").alias("_name"), F.count_distinct(F.hour("reading_time")).alias("_hours")))
    per_resource = per_day.groupBy("_rk").agg(
        F.min("_name").alias("resource_name"), F.min("_day").alias("first_day"), F.max("_day").alias("last_day"),
        F.count("*").alias("days_reporting"), F.count_if(F.col("_hours") < hours_per_day).alias("partial_days"))
    missing = (F.datediff("last_day", "first_day") + 1 - F.col("days_reporting")).cast("bigint")
    return per_resource.select("resource_name", "first_day", "last_day", "days_reporting",
                               missing.alias("missing_days"), "partial_days")


def middle_values(df: DataFrame, key: str, value: str, alias: str) -> DataFrame:
    """Per ``key`` the number of rows ``_n`` and, as ``alias``, the value at rank ceil(n / 2) in ascending order.

    Exact, and a key with a large share of the rows is ranked by several tasks.
    """
    counts = df.groupBy(F.col(key).alias("_key")).agg(F.count("*").alias("_n"))
    ranked = number_rows(df.select(key, value), key, [F.col(value)], "_rank")
    return (ranked.join(counts, F.col(key).eqNullSafe(F.col("_key"))).where(F.col("_rank") == F.ceil(F.col("_n") / 2))
            .select(key, "_n", F.col(value).alias(alias)))


def energy_outliers(readings: DataFrame, factor: float = 6.0, min_readings: int = 20) -> DataFrame:
    """Clean readings far outside the usual range of their resource, which hint at a faulty meter.

    The usual energy is the middle one of the resource's finite readings and
    the spread the middle distance from it.  Readings more than ``factor``
    spreads away are reported for resources with ``min_readings`` or more;
    readings that are no finite number always are.
    """
    checkpoint_root(readings.sparkSession)
    columns = ["reading_id", "resource_name", "reading_time", "energy_kwh", "source_system"]
    clean = clean_readings(readings, columns).select(*columns, name_key("resource_name").alias("_rk")).checkpoint()
    is_finite = ~F.isnan("energy_kwh") & (F.abs("energy_kwh") < float("inf"))
    usual = middle_values(clean.where(is_finite), "_rk", "energy_kwh", "usual_kwh")
    far = clean.join(usual, "_rk", "left").withColumn("_distance", F.abs(F.col("energy_kwh") - F.col("usual_kwh"))).checkpoint()
    spread = middle_values(far.where(is_finite), "_rk", "_distance", "spread_kwh").drop("_n")
    outside = (F.col("_n") >= min_readings) & (F.col("_distance") > factor * F.col("spread_kwh"))
    return far.join(spread, "_rk", "left").where(~is_finite | outside).select(*columns, "usual_kwh", "spread_kwh")


def sustainability_unmapped_resources(readings: DataFrame, ci_inventory: DataFrame) -> DataFrame:
    """Resources matching no CMDB item of either class, with their readings and energy."""
    names = ci_inventory.select(name_key("name").alias("_rk")).where(F.col("_rk").isNotNull()).distinct()
    per = (readings.groupBy(name_key("resource_name").alias("_rk"))
           .agg(F.min("resource_name").alias("resource_name"), F.count("*").alias("readings"),
                F.sum("energy_kwh").alias("energy_kwh")))
    return per.join(names, "_rk", "left_anti").select("resource_name", "readings", "energy_kwh")


def sustainability_fanout_resources(readings: DataFrame, ci_inventory: DataFrame, companies: DataFrame) -> DataFrame:
    """Resources whose readings the mapping multiplies, with the multiplication factor."""
    per = (readings.where(F.col("resource_name").isNotNull())
           .groupBy(name_key("resource_name").alias("_rk"))
           .agg(F.min("resource_name").alias("resource_name"), F.count("*").alias("readings")))
    factor = owner_combinations(ci_inventory, companies).groupBy("_rk").agg(F.count("*").alias("factor"))
    return (per.join(factor.where(F.col("factor") > 1), "_rk")
            .select("resource_name", "readings", (F.col("readings") * F.col("factor")).alias("mapped_rows"),
                    "factor"))


def hypervisor_cluster_energy(readings: DataFrame, vm_info: DataFrame) -> DataFrame:
    """Energy and carbon of readings whose resource is a VM, per the VM's hypervisor cluster."""
    per = (readings.groupBy(name_key("resource_name").alias("_rk"))
           .agg(F.count("*").alias("_n"), F.sum("energy_kwh").alias("_e"), F.sum("carbon_kg").alias("_c")))
    vms = dedupe_vms(vm_info).select(name_key("VMName").alias("_rk"), "Cluster")
    return (per.join(vms, "_rk").groupBy(name_key("Cluster").alias("_ck"))
            .agg(F.min("Cluster").alias("Cluster"), F.sum("_n").alias("readings"),
                 F.sum("_e").alias("energy_kwh"), F.sum("_c").alias("carbon_kg"))
            .drop("_ck"))


def ci_owner_resolution(ci_inventory: DataFrame, companies: DataFrame) -> DataFrame:
    """Every CMDB item with its resolved owning company and that company's cluster."""
    out_cols = ["sys_id", "ci_class", "company_name", "company_cluster"]
    by_id = companies.select(name_key("sys_id").alias("_ok"), F.col("name").alias("company_name"),
                             F.col("cluster").alias("company_cluster"))
    by_name = companies.select(name_key("name").alias("_nk"), F.col("name").alias("company_name"),
                               F.col("cluster").alias("company_cluster"))
    hardware = (hardware_items(ci_inventory).withColumn("_ok", name_key("company"))
                .join(by_id, "_ok", "left").select(*out_cols))
    servers = (server_owner_names(ci_inventory, companies).withColumn("_nk", name_key("_owner"))
               .join(by_name, "_nk", "left").select(*out_cols))
    rest = (ci_inventory.where(F.col("ci_class").isNull() | ~F.col("ci_class").isin("hardware", "server"))
            .select("sys_id", "ci_class", F.lit(None).cast("string").alias("company_name"),
                    F.lit(None).cast("string").alias("company_cluster")))
    return hardware.unionByName(servers).unionByName(rest)


def approx_energy_quantiles_per_client(readings: DataFrame, ci_inventory: DataFrame, companies: DataFrame,
                                       k: int = 1000) -> DataFrame:
    """Approximate median and 95th percentile of per-reading energy for each client.

    One mergeable KLL quantile sketch is built per resource; sketches are
    joined with the owner combinations and merged per client, so the readings
    themselves never pass the fan-out join.  ``readings`` is exact.  With
    ``k = 1000`` a sketch keeps a few thousand values at most and the rank
    error stays well under one percent.
    """
    per = (clean_readings(readings, REPORT_COLUMNS).where(F.col("energy_kwh").isNotNull())
           .groupBy(name_key("resource_name").alias("_rk"))
           .agg(F.kll_sketch_agg_double("energy_kwh", k).alias("_s"), F.count("*").alias("_n")))
    merged = (per.join(owner_combinations(ci_inventory, companies), "_rk", "left")
              .groupBy("Client").agg(F.kll_merge_agg_double("_s", k).alias("_s"), F.sum("_n").alias("readings")))
    return merged.select("Client", "readings",
                         F.kll_sketch_get_quantile_double("_s", F.lit(0.5)).alias("p50_kwh"),
                         F.kll_sketch_get_quantile_double("_s", F.lit(0.95)).alias("p95_kwh"))


def _tables(spark: SparkSession, source: str | None) -> tuple[DataFrame, DataFrame, DataFrame]:
    t = Tables(spark, source)
    return t.sustainability_readings, t.ci_inventory, t.company_master


def run_sustainability_mapping(spark: SparkSession, source: str | None) -> DataFrame:
    """Publishes the mapping as the view ``sustainability_mapping`` and returns a read of it."""
    return publish_view(sustainability_mapping(*_tables(spark, source)), "sustainability_mapping")


def run_sustainability_ingest(spark: SparkSession, source: str | None) -> DataFrame:
    target = shared_dir(spark, "sustainability_ingest", source_tag(source))
    return sustainability_ingest(Tables(spark, source).sustainability_readings, target)


def run_client_daily_energy(spark: SparkSession, source: str | None) -> DataFrame:
    return client_daily_energy(*_tables(spark, source))


def run_client_energy_share(spark: SparkSession, source: str | None) -> DataFrame:
    return client_energy_share(*_tables(spark, source))


def run_client_monthly_carbon(spark: SparkSession, source: str | None) -> DataFrame:
    return client_monthly_carbon(*_tables(spark, source))


def run_top_energy_resources_per_client(spark: SparkSession, source: str | None) -> DataFrame:
    return top_energy_resources_per_client(*_tables(spark, source))


def run_late_readings_report(spark: SparkSession, source: str | None) -> DataFrame:
    return late_readings_report(Tables(spark, source).sustainability_readings)


def run_resource_reading_gaps(spark: SparkSession, source: str | None) -> DataFrame:
    return resource_reading_gaps(Tables(spark, source).sustainability_readings)


def run_energy_outliers(spark: SparkSession, source: str | None) -> DataFrame:
    return energy_outliers(Tables(spark, source).sustainability_readings)


def run_sustainability_unmapped_resources(spark: SparkSession, source: str | None) -> DataFrame:
    t = Tables(spark, source)
    return sustainability_unmapped_resources(t.sustainability_readings, t.ci_inventory)


def run_sustainability_fanout_resources(spark: SparkSession, source: str | None) -> DataFrame:
    return sustainability_fanout_resources(*_tables(spark, source))


def run_hypervisor_cluster_energy(spark: SparkSession, source: str | None) -> DataFrame:
    t = Tables(spark, source)
    return hypervisor_cluster_energy(t.sustainability_readings, t.vm_info)


def run_ci_owner_resolution(spark: SparkSession, source: str | None) -> DataFrame:
    t = Tables(spark, source)
    return ci_owner_resolution(t.ci_inventory, t.company_master)


def run_approx_energy_quantiles_per_client(spark: SparkSession, source: str | None) -> DataFrame:
    return approx_energy_quantiles_per_client(*_tables(spark, source))
