"""Examples of reading, writing, reshaping and aggregating tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.config import DEFAULT_RUN
from loadbay.functions.comparison import FOLDED
from loadbay.operators import aggregates, identity, tables
from loadbay.operators.filters import filter_current_rows
from loadbay.operators.overlay import coalesce_records
from loadbay.operators.tables import project
from loadbay.plans.channels import channel_products
from loadbay.plans.headers import history_headers, live_headers
from loadbay.plans.shipments import order_numbers
from loadbay.sources.catalog import Sources
from loadbay.sources.scratch import new_scratch_path
from loadbay.sources.stored import StoredTable

TABLE_SCAN_SQL = "SELECT * FROM order_info"


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the order line files against their declared schema, then read them."""
    sources = Sources.from_folder(spark, data_dir)
    sources.check(["order_info"])
    return sources["order_info"]


REPLACE_TABLE_SQL = "SELECT * FROM live_headers WHERE soh_active_record = 1"


def replace_table(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Run a full refresh of the stored active order headers."""
    active_df = filter_current_rows(
        Sources.from_folder(spark, data_dir)["live_headers"], "soh_active_record"
    )
    return StoredTable(
        spark, target or new_scratch_path(spark, "active-headers")
    ).replace(active_df)


APPEND_ROWS_SQL = """
SELECT soh_order_number::VARCHAR AS so_number, soh_cust_po_number AS customer_po,
       NULL::BIGINT AS history_header_key
FROM live_headers WHERE soh_active_record = 1
UNION ALL
SELECT soh_sales_order_number, soh_customer_po_number, soh_header_key FROM history_headers
"""


def append_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both systems' purchase orders, keeping duplicates and null-filling missing columns."""
    sources = Sources.from_folder(spark, data_dir)
    live_df = live_headers(sources).select("so_number", "customer_po")
    history_df = history_headers(sources).select(
        "so_number", "customer_po", "history_header_key"
    )
    return tables.union_tables([live_df, history_df])


UPDATE_WHERE_SQL = """
SELECT * REPLACE (
    if(per_active = 0, 0, per_principal) AS per_principal,
    if(per_active = 0, 0, per_lit_contact) AS per_lit_contact
)
FROM channel_people
"""


def update_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clear the mailing roles of inactive people. Rows with a null active flag are unchanged."""
    people_df = Sources.from_folder(spark, data_dir)["channel_people"]
    is_inactive = F.col("per_active") == 0
    return tables.update_where(
        people_df, is_inactive, per_principal=F.lit(0), per_lit_contact=F.lit(0)
    )


ADD_NULL_COLUMNS_SQL = """
SELECT dj_job_key, dj_owner_name, NULL::VARCHAR AS job_owner_key, NULL::DATE AS matched_on
FROM job_sites
"""


def add_null_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the job owners with typed null columns for a later step to populate."""
    owners_df = Sources.from_folder(spark, data_dir)["job_sites"].select(
        "dj_job_key", "dj_owner_name"
    )
    return tables.add_null_columns(
        owners_df, {"job_owner_key": "string", "matched_on": "date"}
    )


RETYPE_COLUMNS_SQL = """
SELECT dcb_site_key, dcb_address_key::VARCHAR AS dcb_address_key FROM customer_sites
"""


def retype_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast address keys to strings, failing if any exceeds the 32-character column width."""
    sites_df = Sources.from_folder(spark, data_dir)["customer_sites"]
    keys_df = sites_df.select("dcb_site_key", "dcb_address_key")
    return tables.cast_columns(
        keys_df, {"dcb_address_key": "string"}, {"dcb_address_key": 32}
    )


def add_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive surrogate keys from 1 to the legacy system's distinct, keyless releases."""
    return identity.add_identity(
        Sources.from_folder(spark, data_dir)["history_lines"].distinct()
    )


PROJECT_RENAME_SQL = """
SELECT dc_key, dc_co_name AS name, dc_co_website AS website, dc_co_fax AS fax FROM channels
"""


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map distributor columns to CRM field names."""
    channels_df = Sources.from_folder(spark, data_dir)["channels"]
    return project(
        channels_df,
        "dc_key",
        name="dc_co_name",
        website="dc_co_website",
        fax="dc_co_fax",
    )


WITH_CONSTANTS_SQL = """
SELECT per_id_no, 'RT_CONTACT' AS record_type_id, 1 AS mail_to FROM channel_people
"""


def with_constants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the configured record type and a role flag to every person as constant columns."""
    people_df = Sources.from_folder(spark, data_dir)["channel_people"]
    record_type = F.lit(DEFAULT_RUN.contact_record_type)
    return project(people_df, "per_id_no", record_type_id=record_type, mail_to=F.lit(1))


DISTINCT_ROWS_SQL = """
SELECT min(dj_job_city) AS dj_job_city FROM job_sites
GROUP BY lower(rtrim(job_sites.dj_job_city, ' '))
"""


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate cities, ignoring case and trailing spaces."""
    cities_df = Sources.from_folder(spark, data_dir)["job_sites"].select("dj_job_city")
    return aggregates.distinct_rows(cities_df, FOLDED)


COLLAPSE_MAX_SQL = """
SELECT doi_sales_order_number, max(doi_job_name) AS doi_job_name, max(doi_end_use) AS doi_end_use
FROM order_info GROUP BY ALL
"""


def collapse_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's maximum job name and maximum market, computed independently."""
    lines_df = Sources.from_folder(spark, data_dir)["order_info"]
    value_columns = ["doi_job_name", "doi_end_use"]
    return aggregates.max_per_key(lines_df, ["doi_sales_order_number"], value_columns)


COLLAPSE_PREFERRED_SQL = """
SELECT so_number, max(coalesce(live.soh_job_number, history.soh_job_number)) AS job_number
FROM (SELECT DISTINCT doi_sales_order_number AS so_number FROM order_info)
LEFT JOIN live_headers AS live ON soh_order_number::VARCHAR = so_number AND soh_active_record = 1
LEFT JOIN history_headers AS history ON soh_sales_order_number = so_number
GROUP BY ALL
"""


def collapse_preferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's maximum job number, using legacy values where live values are null."""
    sources = Sources.from_folder(spark, data_dir)
    orders_df = order_numbers(sources).select("so_number").distinct()
    return coalesce_records(
        orders_df, live_headers(sources), history_headers(sources), [], ["job_number"]
    )


PREFER_SOURCE_SQL = """
SELECT DISTINCT so_number,
       coalesce(soh_cust_po_number, soh_customer_po_number) AS customer_po,
       coalesce(soh_rep_po, soh_sales_office_po_number) AS rep_po
FROM (SELECT DISTINCT doi_sales_order_number AS so_number FROM order_info)
LEFT JOIN live_headers ON soh_order_number::VARCHAR = so_number AND soh_active_record = 1
LEFT JOIN history_headers ON soh_sales_order_number = so_number
"""


def prefer_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coalesce each order's PO numbers, preferring live values (even '') over legacy values."""
    sources = Sources.from_folder(spark, data_dir)
    fields = ["customer_po", "rep_po"]
    orders_df = order_numbers(sources).select("so_number").distinct()
    return coalesce_records(
        orders_df, live_headers(sources), history_headers(sources), fields
    )


UNION_DISTINCT_SQL = """
SELECT dcb_city AS city, dcb_postal_code AS postal_code FROM customer_sites
UNION
SELECT dj_job_city, dj_job_postal_code FROM job_sites
"""


def union_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct locations across customer sites and job sites."""
    sources = Sources.from_folder(spark, data_dir)
    billing_df = project(
        sources["customer_sites"], city="dcb_city", postal_code="dcb_postal_code"
    )
    return billing_df.union(
        sources["job_sites"].select("dj_job_city", "dj_job_postal_code")
    ).distinct()


EXPAND_ROLES_SQL = """
SELECT dj_job_key, 'owner' AS role, dj_owner_name AS name, dj_owner_phone AS phone FROM job_sites
UNION ALL
SELECT dj_job_key, 'general_contractor', dj_general_contractor_name, dj_general_contractor_phone
FROM job_sites
"""


def expand_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each job's owner and general contractor into separate rows in a single scan."""
    role_projections = (
        {"role": F.lit(role), "name": f"dj_{role}_name", "phone": f"dj_{role}_phone"}
        for role in ("owner", "general_contractor")
    )
    jobs_df = Sources.from_folder(spark, data_dir)["job_sites"]
    return tables.expand_rows(jobs_df, role_projections, keep=["dj_job_key"])


ATTACH_LIST_SQL = """
SELECT dc_key, dc_co_name, string_agg(DISTINCT lk_value, ';' ORDER BY lk_value) AS products
FROM channels
LEFT JOIN lookups ON lk_kind = 'catalog' AND list_contains(dc_region_products, lk_code)
GROUP BY ALL
"""


def attach_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a delimited list of products to each distributor."""
    sources = Sources.from_folder(spark, data_dir)
    products_df = channel_products(sources, DEFAULT_RUN).toDF("products", "dc_key")
    channels_df = sources["channels"].select("dc_key", "dc_co_name")
    return aggregates.attach_list(channels_df, products_df, "dc_key", "products")
