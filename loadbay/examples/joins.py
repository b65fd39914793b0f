"""Examples of joining tables."""

from pyspark.sql import DataFrame, SparkSession

from loadbay.config import DEFAULT_RUN
from loadbay.operators import joins
from loadbay.operators.tables import project
from loadbay.plans.accounts import BILLTO_KEY, current_sites
from loadbay.plans.channels import channel_products, continents
from loadbay.plans.headers import live_headers
from loadbay.plans.shipments import (
    SHIPMENT_KEY,
    order_numbers,
    sales_offices,
    ship_dates,
)
from loadbay.sources.catalog import Sources

INNER_JOIN_SQL = """
SELECT per_id_no, per_dc_key, dc_co_name FROM channel_people JOIN channels ON dc_key = per_dc_key
"""


def inner_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join people to their distributor to add its company name."""
    sources = Sources.from_folder(spark, data_dir)
    people = sources["channel_people"].select("per_id_no", "per_dc_key")
    channel_names = sources["channels"].select("dc_key", "dc_co_name")
    return joins.join_on(people, channel_names, {"per_dc_key": "dc_key"})


LEFT_LOOKUP_SQL = """
SELECT dc_key, dc_con_key, lk_value AS con_name
FROM channels LEFT JOIN lookups ON lk_kind = 'continent' AND lk_key = dc_con_key
"""


def left_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each distributor's continent; null if there is no match."""
    sources = Sources.from_folder(spark, data_dir)
    channels = sources["channels"].select("dc_key", "dc_con_key")
    return joins.lookup(channels, continents(sources), "dc_con_key")


LEFT_LOOKUP_CURRENT_SQL = """
SELECT fs_shipments_key, fs_customer_billto_key, dcb_customer_number
FROM shipments
LEFT JOIN customer_sites ON dcb_site_key = fs_customer_billto_key AND dcb_current_row = 1
"""


def left_lookup_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each shipment's customer number; null if no current site row matches."""
    sources = Sources.from_folder(spark, data_dir)
    customers = current_sites(sources).select(BILLTO_KEY, "dcb_customer_number")
    return joins.lookup(
        sources["shipments"].select(SHIPMENT_KEY, BILLTO_KEY), customers, BILLTO_KEY
    )


STAR_JOIN_SQL = """
SELECT fs_shipments_key, doi_sales_order_number AS so_number,
       office.lk_value AS sales_office_number,
       if(regexp_full_match(day.lk_value, '\\d{1,2}/\\d{1,2}/\\d{4}'),
          try_strptime(day.lk_value, '%m/%d/%Y')::DATE, NULL) AS ship_date
FROM shipments
LEFT JOIN order_info ON doi_order_info_key = fs_order_info_key
LEFT JOIN lookups AS day ON day.lk_kind = 'date' AND day.lk_key = fs_shipdate_key
LEFT JOIN lookups AS office
    ON office.lk_kind = 'office' AND office.lk_key = fs_sales_channel_office_key
"""


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the shipment facts to the order, sales office and ship date dimensions."""
    sources = Sources.from_folder(spark, data_dir)
    dimensions = [order_numbers(sources), sales_offices(sources), ship_dates(sources)]
    enriched_shipments = joins.star_join(sources["shipments"], dimensions)
    return enriched_shipments.select(
        SHIPMENT_KEY, "so_number", "sales_office_number", "ship_date"
    )


REFERENCED_ROWS_SQL = """
SELECT * FROM job_sites WHERE dj_job_key IN (SELECT fs_job_key FROM shipments)
"""


def referenced_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the job sites referenced by at least one shipment (semi join)."""
    sources = Sources.from_folder(spark, data_dir)
    jobs = sources["job_sites"]
    shipments = sources["shipments"]
    return joins.referenced_rows(jobs, shipments, {"dj_job_key": "fs_job_key"})


BRIDGE_LOOKUP_SQL = """
SELECT dc_key, dc_id_no, lk_value AS pro_desc
FROM channels
LEFT JOIN (
    SELECT dc_key, lk_value
    FROM (SELECT dc_key, unnest(dc_region_products) AS code FROM channels)
    JOIN lookups ON lk_kind = 'catalog' AND lk_code = code
) USING (dc_key)
"""


def bridge_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per distributor and regional product, with a null product if it has none."""
    sources = Sources.from_folder(spark, data_dir)
    channels = sources["channels"].select("dc_key", "dc_id_no")
    products = channel_products(sources, DEFAULT_RUN)
    return joins.left_join_many(channels, products, {"dc_key": "dr_dc_key"})


TEXT_KEY_JOIN_SQL = """
SELECT so_number, soh_source_header_id AS header_id
FROM (SELECT DISTINCT doi_sales_order_number AS so_number FROM order_info)
LEFT JOIN live_headers ON soh_order_number::VARCHAR = so_number AND soh_active_record = 1
"""


def text_key_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join orders to live headers on a string join key, so '007' does not match 7."""
    sources = Sources.from_folder(spark, data_dir)
    orders = order_numbers(sources).select("so_number").distinct()
    headers = live_headers(sources).select("so_number", "header_id")
    return joins.left_join_many(orders, headers, "so_number")


RESOLVE_REFERENCE_SQL = """
SELECT dc_key,
       if(dc_parent_id_no IN (SELECT dc_id_no FROM channels), dc_parent_id_no, NULL) AS parent_id
FROM channels
"""


def resolve_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distributor with its parent ID, or null if the parent does not exist."""
    channels = Sources.from_folder(spark, data_dir)["channels"]
    children = project(channels, "dc_key", parent_id="dc_parent_id_no")
    return joins.resolve_reference(children, "parent_id", channels, "dc_id_no")
