"""Distributor hierarchy and product coverage reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.config import RunConfig
from loadbay.functions.codes import flag_equals
from loadbay.operators.hierarchy import resolve_roots, subtree_sums
from loadbay.operators.joins import join_on, lookup
from loadbay.operators.tables import union_tables, project
from loadbay.plans.channels import channel_products, filter_channels_by_type, continents
from loadbay.plans.shipments import (
    deduplicate_shipments,
    filter_shipped_equipment,
    sales_offices,
)
from loadbay.sources.catalog import Sources

_OFFICE_KEY = "fs_sales_channel_office_key"


def get_channel_nodes(channels: DataFrame) -> DataFrame:
    """Return one ``node`` per channel id, with the ``parent`` from its oldest row."""
    grouped_by_id = channels.dropna(subset="dc_id_no").groupBy(
        F.col("dc_id_no").alias("node")
    )
    return grouped_by_id.agg(F.min_by("dc_parent_id_no", "dc_key").alias("parent"))


def resolve_hierarchy_roots(channels: DataFrame) -> DataFrame:
    """Return each distributor's root and depth, or why it has no root. Load by ascending depth."""
    return resolve_roots(get_channel_nodes(channels)).withColumnsRenamed(
        {
            "node": "dc_id_no",
            "parent": "parent_id",
            "root": "root_id",
            "path": "id_path",
        }
    )


def roll_up_hierarchy(sources: Sources) -> DataFrame:
    """Count the channels, contacts and equipment shipments in each distributor's subtree."""
    channel_ids = project(sources["channels"], per_dc_key="dc_key", node="dc_id_no")
    contacts = join_on(sources["channel_people"], channel_ids, "per_dc_key").select(
        "node", "per_id_no"
    )
    counts_by_office = (
        deduplicate_shipments(
            filter_shipped_equipment(sources["shipments"]), _OFFICE_KEY
        )
        .groupBy(_OFFICE_KEY)
        .count()
    )
    office_shipments = join_on(counts_by_office, sales_offices(sources), _OFFICE_KEY)
    direct_counts = union_tables(
        [
            project(contacts.dropna().distinct(), "node", contacts=F.lit(1)),
            project(office_shipments, node="sales_office_number", shipments="count"),
        ]
    )
    direct_counts = direct_counts.groupBy("node").agg(
        *(F.sum(name).alias(name) for name in ("contacts", "shipments"))
    )
    nodes = lookup(
        get_channel_nodes(sources["channels"]), direct_counts, "node"
    ).fillna(0)
    nodes = nodes.withColumn("channels", F.lit(1).cast("bigint"))
    return project(
        subtree_sums(nodes, ["channels", "contacts", "shipments"]),
        dc_id_no="node",
        channel_count="total_channels",
        contact_count="total_contacts",
        own_shipments="shipments",
        total_shipments="total_shipments",
    )


def compute_product_coverage(sources: Sources, config: RunConfig) -> DataFrame:
    """Count distributors by continent and product. Those with no products get a null product."""
    channels = filter_channels_by_type(sources, config, config.account_agent_types)
    product_links = channel_products(sources.with_tables(channels=channels), config)
    # Distinct products per channel are bounded by the catalog, so this join side cannot be skewed.
    region_counts = product_links.groupBy("dr_dc_key", "pro_desc").agg(
        F.count("*").alias("regions")
    )
    channels_with_continent = lookup(channels, continents(sources), "dc_con_key")
    return (
        join_on(channels_with_continent, region_counts, {"dc_key": "dr_dc_key"}, "left")
        .groupBy(
            F.col("con_name").alias("continent"), F.col("pro_desc").alias("product")
        )
        .agg(
            F.count("*").alias("channel_count"),
            F.count_if(flag_equals("dc_active_flag", 1)).alias("active_channel_count"),
            F.coalesce(F.sum("regions"), F.lit(0)).alias("region_count"),
        )
    )
