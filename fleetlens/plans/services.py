"""CMDB application services: deduplication, duplicate groups and the dependency hierarchy.

A service is identified by (server, application, service name), compared
ignoring case and trailing spaces with NULL equal to NULL.  The kept record is
the one with the lowest service system id, NULL first; it is returned as
stored, and the source is never modified.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.keys import asc_nulls_last, name_key, others
from fleetlens.operators.closure import transitive_closure
from fleetlens.operators.dedupe import keep_first
from fleetlens.operators.lookup import attach, one_row_lookup
from fleetlens.plans.sustainability import owner_combinations
from fleetlens.sources.tables import Tables

NAMES = ["ServerName", "AppName", "ServiceName"]


def service_keys() -> list[Column]:
    return [name_key(c) for c in NAMES]


def unique_services(services: DataFrame) -> DataFrame:
    """One record per (server, app, service): smallest ServiceSysID (NULL first), then the rest ascending."""
    order = [F.col("ServiceSysID").asc_nulls_first()] + asc_nulls_last(others(services.columns, "ServiceSysID"))
    return keep_first(services, service_keys(), order)


def service_duplicate_groups(services: DataFrame) -> DataFrame:
    """Groups that the deduplication collapses: size, distinct system ids and the kept spelling.

    Groups are counted on their keys alone, so only records of groups with
    duplicates are compared to choose the one that is kept.
    """
    keys = {f"_k{i}": key for i, key in enumerate(service_keys())}
    keyed = services.withColumns(keys)
    groups = (keyed.groupBy(*keys).agg(F.count("*").alias("row_count"), F.count_distinct("ServiceSysID").alias("sys_ids"))
              .where(F.col("row_count") >= 2).withColumnsRenamed({k: f"{k}_group" for k in keys}))
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"{k}_group")) for k in keys])
    repeated = keyed.join(groups, same).select(*services.columns, "row_count", "sys_ids")
    return unique_services(repeated).select(*NAMES, "row_count", "sys_ids")


def critical_services_per_server(services: DataFrame) -> DataFrame:
    """Deduplicated services per server and criticality level."""
    return (unique_services(services)
            .groupBy(name_key("ServerName").alias("_sk"), "ServiceCriticality")
            .agg(F.min("ServerName").alias("ServerName"), F.count("*").alias("services"))
            .select("ServerName", "ServiceCriticality", "services"))


def offering_lookup(offerings: DataFrame, key_alias: str) -> DataFrame:
    """The catalogue with one entry per offering id, compared ignoring case and trailing spaces.

    An id listed twice keeps the least entry by its other columns, NULLs last.
    """
    return one_row_lookup(offerings, "OfferingID", key_alias, {c: F.col(c) for c in others(offerings.columns, "OfferingID")})


def services_with_offering(services: DataFrame, offerings: DataFrame) -> DataFrame:
    """Service records with name, tier, status and monthly price of their parent offering in the service catalogue.

    Records stay single whatever the catalogue lists; an unknown offering leaves
    the attributes NULL.
    """
    return attach(services.withColumn("_ok", name_key("ParentOfferingID")), offering_lookup(offerings, "_ok"), "_ok").drop("_ok")


def offerings_of(services: DataFrame) -> DataFrame:
    """Per parent offering: its service records, applications and servers, and its most critical level.

    Levels are texts that begin with their number, 1 being the most critical.
    """
    return (services.where(F.col("ParentOfferingID").isNotNull())
            .groupBy(F.col("ParentOfferingID").alias("OfferingID"))
            .agg(F.count("*").alias("OfferingServices"),
                 F.count_distinct("AppID").alias("OfferingApps"),
                 F.count_distinct(name_key("ServerName")).alias("OfferingServers"),
                 F.min("ServiceCriticality").alias("OfferingTopCriticality")))


def service_charges_by_client(services: DataFrame, offerings: DataFrame, ci_inventory: DataFrame, companies: DataFrame) -> DataFrame:
    """Monthly catalogue prices of all services, charged to the clients that own their servers.

    Each deduplicated service is charged once; the clients of a server share
    its services equally, and services without a client go to the NULL one.  A
    service whose offering is unknown or has no price is unpriced.  Services
    are totalled per server before they meet the owners.
    """
    priced = services_with_offering(unique_services(services), offerings)
    per_server = (priced.groupBy(name_key("ServerName").alias("_rk"))
                  .agg(F.count("*").alias("_n"), F.count_if(F.col("MonthlyPrice").isNull()).alias("_unpriced"), F.sum("MonthlyPrice").alias("_price")))
    owners = (owner_combinations(ci_inventory, companies).where(F.col("Client").isNotNull())
              .groupBy("_rk").agg(F.collect_set(name_key("Client")).alias("_clients")))
    shared = per_server.join(owners, "_rk", "left").withColumn("_part", F.col("_price") / F.coalesce(F.size("_clients"), F.lit(1)))
    charges = (shared.select("_n", "_unpriced", "_part", F.explode_outer("_clients").alias("_nk")).groupBy("_nk")
               .agg(F.sum("_n").alias("services"), F.sum("_unpriced").alias("unpriced_services"), F.coalesce(F.sum("_part"), F.lit(0.0)).alias("monthly_charge")))
    spelled = companies.groupBy(name_key("name").alias("_nk")).agg(F.min("name").alias("Client")).where(F.col("_nk").isNotNull())
    return charges.join(spelled, "_nk", "left").select("Client", "services", "unpriced_services", "monthly_charge")


def dangling_service_references(services: DataFrame) -> DataFrame:
    """Service records whose parent or child reference names no ServiceID of the table.

    One row per record (repeats included) with ``missing`` listing which of
    'child' and 'parent' dangle.  IDs compare exactly.  The known ids are one
    row per id, so a parent referenced by very many services is a skewed key
    only on the record side, which the adaptive skew split handles.
    """
    ids = services.select("ServiceID").where(F.col("ServiceID").isNotNull()).distinct()
    parents = ids.select(F.col("ServiceID").alias("_p"), F.lit(True).alias("_p_ok"))
    children = ids.select(F.col("ServiceID").alias("_c"), F.lit(True).alias("_c_ok"))
    checked = (services.join(parents, services["ParentServiceRef"] == parents["_p"], "left")
               .join(children, F.col("ChildServiceRef") == children["_c"], "left"))
    missing = F.array_compact(F.array(
        F.when(F.col("ChildServiceRef").isNotNull() & F.col("_c_ok").isNull(), F.lit("child")),
        F.when(F.col("ParentServiceRef").isNotNull() & F.col("_p_ok").isNull(), F.lit("parent"))))
    return (checked.select("ServiceID", "ServerName", "AppName", "ServiceName", "ParentServiceRef", "ChildServiceRef",
                           missing.alias("missing"))
            .where(F.size("missing") > 0))


def service_edges(services: DataFrame) -> DataFrame:
    """Distinct (service, parent) references, both present, compared exactly."""
    return (services.select(F.col("ServiceID").alias("child"), F.col("ParentServiceRef").alias("parent"))
            .where(F.col("child").isNotNull() & F.col("parent").isNotNull()).distinct())


def service_hierarchy_closure(services: DataFrame) -> DataFrame:
    """Every ancestor of every service along parent references, with the shortest depth."""
    return (transitive_closure(service_edges(services))
            .select(F.col("node").alias("ServiceID"), F.col("ancestor").alias("AncestorID"),
                    F.col("depth").cast("int").alias("depth")))


def service_dependents_count(closure: DataFrame) -> DataFrame:
    """Per ancestor: distinct services depending on it at any depth, and directly.

    The closure holds each (service, ancestor) pair once, so distinct
    dependents are plain row counts, combined map-side even for a hub that
    many services depend on.
    """
    return (closure.groupBy(F.col("AncestorID").alias("ServiceID"))
            .agg(F.count("*").alias("dependents"), F.count_if(F.col("depth") == 1).alias("direct")))


def run_unique_services(spark: SparkSession, source: str | None) -> DataFrame:
    return unique_services(Tables(spark, source).service_records)


def run_service_duplicate_groups(spark: SparkSession, source: str | None) -> DataFrame:
    return service_duplicate_groups(Tables(spark, source).service_records)


def run_critical_services_per_server(spark: SparkSession, source: str | None) -> DataFrame:
    return critical_services_per_server(Tables(spark, source).service_records)


def run_service_hierarchy_closure(spark: SparkSession, source: str | None) -> DataFrame:
    return service_hierarchy_closure(Tables(spark, source).service_records)


def run_service_dependents_count(spark: SparkSession, source: str | None) -> DataFrame:
    return service_dependents_count(service_hierarchy_closure(Tables(spark, source).service_records))


def run_dangling_service_references(spark: SparkSession, source: str | None) -> DataFrame:
    return dangling_service_references(Tables(spark, source).service_records)


def run_services_with_offering(spark: SparkSession, source: str | None) -> DataFrame:
    t = Tables(spark, source)
    return services_with_offering(t.service_records, t.service_offerings)


def run_service_charges_by_client(spark: SparkSession, source: str | None) -> DataFrame:
    t = Tables(spark, source)
    return service_charges_by_client(t.service_records, t.service_offerings, t.ci_inventory, t.company_master)
