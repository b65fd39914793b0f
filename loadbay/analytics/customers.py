"""Customer-level reports across all sites, record versions and shipments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.config import UNKNOWN
from loadbay.functions.codes import flag_equals
from loadbay.functions.text import null_if_in, join_sorted
from loadbay.operators.aggregates import top_row_per_key
from loadbay.operators.joins import join_on, lookup, star_join
from loadbay.operators.tables import project
from loadbay.plans.accounts import BILLTO_KEY, current_sites
from loadbay.plans.shipments import (
    SHIPMENT_KEY,
    get_dimension_attributes,
    get_dimension,
    deduplicate_shipments,
    filter_equipment_movements,
    order_numbers,
    total_quantity,
)
from loadbay.sources.catalog import Sources


def summarize_installed_base(sources: Sources, separator: str = ";") -> DataFrame:
    """Summarize equipment purchases, returns, orders and product families per customer."""
    group_keys = (BILLTO_KEY, "fs_order_info_key", "fs_product_key", "fs_returned")
    movements = deduplicate_shipments(
        filter_equipment_movements(sources["shipments"]), *group_keys, "fs_quantity"
    )
    subtotals = movements.groupBy(*group_keys).agg(
        F.count("*").alias("shipments"), total_quantity().alias("quantity")
    )
    customers = get_dimension_attributes(
        sources, BILLTO_KEY, customer_number="dcb_customer_number"
    ).dropna()
    families = get_dimension_attributes(
        sources, "fs_product_key", family="dep_equipment_product_family"
    )
    subtotals = star_join(
        join_on(subtotals, customers, BILLTO_KEY), [order_numbers(sources), families]
    )

    def when_shipped(column_name: str) -> Column:
        return F.when(F.col("fs_returned") == 0, F.col(column_name))

    def sum_or_zero(column: Column) -> Column:
        return F.coalesce(F.sum(column), F.lit(0))

    subtotals = subtotals.withColumns(
        {"so_number": when_shipped("so_number"), "family": when_shipped("family")}
    )
    # Aggregate by order and by family in one pass. Each grouping set covers every input row once.
    grouped_totals = subtotals.groupingSets(
        [["customer_number", "so_number"], ["customer_number", "family"]],
        "customer_number",
        "so_number",
        "family",
    ).agg(
        (F.grouping("family") == 0).alias("by_family"),
        F.sum("shipments").alias("shipments"),
        sum_or_zero(when_shipped("shipments")).alias("assets"),
        sum_or_zero(when_shipped("quantity")).alias("quantity"),
    )
    is_family_group = F.col("by_family")
    assets = F.col("assets")
    family_rank = F.when(F.isnotnull("family"), F.struct(-assets, "family"))
    return grouped_totals.groupBy("customer_number").agg(
        sum_or_zero(F.when(is_family_group, assets)).alias("asset_count"),
        sum_or_zero(F.when(is_family_group, F.col("shipments") - assets)).alias(
            "return_count"
        ),
        sum_or_zero(F.when(is_family_group, F.col("quantity"))).alias("quantity"),
        F.count("so_number").alias("order_count"),
        join_sorted(F.collect_list("family"), separator).alias("families"),
        F.min(family_rank)["family"].alias("top_family"),
    )


def build_master_records(sources: Sources) -> DataFrame:
    """Build one master account record per customer.

    Name, phone and email each come from the highest-ranked site that has a value. Current sites
    rank first, with ties broken by primary bill-to flag, then most shipments, then newest key.
    """
    shipments_per_site = (
        deduplicate_shipments(sources["shipments"], BILLTO_KEY)
        .groupBy(BILLTO_KEY)
        .count()
    )
    sites = lookup(
        get_dimension(sources, BILLTO_KEY).dropna(subset="dcb_customer_number"),
        shipments_per_site,
        BILLTO_KEY,
    )
    shipment_count = F.coalesce("count", F.lit(0))
    site_rank = F.struct(
        flag_equals("dcb_current_row", 1),
        flag_equals("dcb_is_primary_billto", 1),
        shipment_count,
        BILLTO_KEY,
    )

    def select_top_ranked_value(column_name: str) -> Column:
        value = null_if_in(F.trim(column_name), ["", UNKNOWN])
        return F.max_by(value, F.when(value.isNotNull(), site_rank))

    records = sites.groupBy(F.col("dcb_customer_number").alias("customer_number")).agg(
        F.max_by(BILLTO_KEY, site_rank).alias("best_site_key"),
        select_top_ranked_value("dcb_customer_name").alias("name"),
        select_top_ranked_value("dcb_phone").alias("phone"),
        select_top_ranked_value("dcb_email").alias("email"),
        F.count("*").alias("site_rows"),
        F.sum(shipment_count).alias("shipment_count"),
    )
    return records.withColumn("name", F.coalesce("name", "customer_number"))


def remap_stale_sites(sources: Sources) -> DataFrame:
    """Map shipments billed to a stale site to the current site with the same address key."""
    current_versions = project(
        current_sites(sources).dropna(subset="dcb_address_key"),
        address_key="dcb_address_key",
        current_site_key=BILLTO_KEY,
        customer_number="dcb_customer_number",
        customer_name="dcb_customer_name",
    )
    latest_sites = top_row_per_key(
        current_versions, ["address_key"], current_versions.columns[1:]
    )
    stale_sites = project(
        get_dimension(sources, BILLTO_KEY).filter(~flag_equals("dcb_current_row", 1)),
        stale_site_key=BILLTO_KEY,
        address_key="dcb_address_key",
    )
    shipments = project(sources["shipments"], SHIPMENT_KEY, stale_site_key=BILLTO_KEY)
    # Few shipments reference stale sites, so it is cheaper to deduplicate after the join.
    return join_on(
        shipments, lookup(stale_sites, latest_sites, "address_key"), "stale_site_key"
    ).distinct()
