"""Examples of deriving labels, keys, cleaned strings and dates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.config import DEFAULT_RUN, UNKNOWN
from loadbay.functions import codes, dates, keys, text
from loadbay.functions.comparison import FOLDED
from loadbay.operators.tables import escape_text, project
from loadbay.plans.accounts import source_system_code
from loadbay.plans.addresses import job_key
from loadbay.plans.shipments import LOAD_TIME, source_system
from loadbay.plans.tags import LINE_DIGITS
from loadbay.sources.catalog import Sources

DECODE_SQL = """
SELECT dc_key,
       CASE WHEN dc_agent_type IN ('REP', 'DIS') THEN 'Independent Rep'
            WHEN dc_agent_type = 'PRT' THEN 'Parts Distributor'
            WHEN dc_agent_type = 'SVC' THEN 'Factory Service'
            WHEN dc_agent_type = 'OEM' THEN 'OEM' END AS agent_label
FROM channels
"""


def decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distributor's type to its label, or null if the type is unmapped."""
    label = codes.decode("dc_agent_type", DEFAULT_RUN.account_agent_types)
    return _select_derived_columns(spark, data_dir, "channels", agent_label=label)


DECODE_DEFAULT_SQL = """
SELECT dj_job_key, coalesce(MAP {'Oracle107': '1', 'OracleR12': '2'}[dj_source], '0') AS code
FROM job_sites
"""


def decode_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each job's source system to its code, defaulting to '0' if unmapped or null."""
    return _select_derived_columns(
        spark, data_dir, "job_sites", code=source_system_code("dj_source", DEFAULT_RUN)
    )


FLAG_LABEL_SQL = """
SELECT dc_key, if(dc_active_flag = 0, 'Inactive', 'Active') AS status FROM channels
"""


def flag_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distributor's active flag to a status label. Null counts as active."""
    status = codes.flag_label("dc_active_flag", "Inactive", "Active")
    return _select_derived_columns(spark, data_dir, "channels", status=status)


BLANK_FALLBACK_SQL = """
SELECT dcb_site_key,
       if(trim(dcb_customer_name, ' ') = '', dcb_customer_number, trim(dcb_customer_name, ' '))
           AS name
FROM customer_sites
"""


def blank_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's trimmed customer name, falling back to the customer number if blank."""
    name = text.blank_fallback("dcb_customer_name", "dcb_customer_number")
    return _select_derived_columns(spark, data_dir, "customer_sites", name=name)


NULL_DEFAULT_SQL = """
SELECT fs_shipments_key, coalesce(fs_fact_source, '2') AS source_system FROM shipments
"""


def null_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default null shipment sources to the live system. Empty strings are preserved."""
    return _select_derived_columns(
        spark, data_dir, "shipments", source_system=source_system()
    )


TRIM_SPACES_SQL = (
    "SELECT dj_job_key, trim(dj_job_address_line1, ' ') AS street FROM job_sites"
)


def trim_spaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim spaces from each job's street. Tabs and non-breaking spaces are preserved."""
    return _select_derived_columns(
        spark, data_dir, "job_sites", street=F.trim("dj_job_address_line1")
    )


UPPER_CASE_SQL = (
    "SELECT dj_job_key, upper(replace(dj_job_city, 'ß', 'SS')) AS city FROM job_sites"
)


def upper_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each job's city to uppercase using Unicode case mapping."""
    return _select_derived_columns(
        spark, data_dir, "job_sites", city=F.upper("dj_job_city")
    )


CONCAT_KEY_SQL = """
SELECT doi_order_info_key,
       'L_' || doi_sales_order_number || '-' || doi_sales_order_line_number AS line_key
FROM order_info
"""


def concat_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a composite key from the order and line numbers; null if either is null."""
    key_columns = ("doi_sales_order_number", "doi_sales_order_line_number")
    line_key = keys.concat_key(*key_columns, separator="-", prefix="L_")
    return _select_derived_columns(spark, data_dir, "order_info", line_key=line_key)


SHIP_ADDRESS_KEY_SQL = """
SELECT dc_key,
       'D-' || dc_ship_addr1 || concat(*COLUMNS('dc_ship_(addr[23]|city|state|zip|country)'))
           || dc_id_no AS address_key
FROM channels
"""


def ship_address_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the shipping address key for each distributor."""
    optional_columns = [
        f"dc_ship_{part}"
        for part in ("addr2", "addr3", "city", "state", "zip", "country")
    ]
    address_key = keys.ship_address_key("dc_ship_addr1", optional_columns, "dc_id_no")
    return _select_derived_columns(spark, data_dir, "channels", address_key=address_key)


JOB_ADDRESS_KEY_SQL = """
SELECT dj_job_key,
       list_reduce(
           [dj_job_address_line1, dj_job_address_line2, dj_job_city, dj_job_county,
            dj_job_state_province_code, dj_job_country_code, dj_job_postal_code],
           lambda so_far, part: so_far || trim(part, ' '), 'J-'
       ) AS address_key
FROM job_sites
"""


def job_address_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the address key for each job; null if any address part is null."""
    return _select_derived_columns(spark, data_dir, "job_sites", address_key=job_key())


DOUBLE_QUOTES_SQL = """
SELECT doi_order_info_key, replace(COLUMNS(* EXCLUDE (doi_order_info_key)), '"', '""')
FROM order_info
"""


def double_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Escape double quotes in all order line string columns for the CRM's loader."""
    return escape_text(Sources.from_folder(spark, data_dir)["order_info"])


REMOVE_TOKEN_SQL = """
SELECT doi_order_info_key, replace(doi_job_name, '"', '') AS job_name FROM order_info
"""


def remove_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the double quotes from every job name."""
    job_name = text.remove_token("doi_job_name", text.QUOTE)
    return _select_derived_columns(spark, data_dir, "order_info", job_name=job_name)


BLANK_SENTINEL_SQL = """
SELECT doi_order_info_key, if(doi_end_use = 'Unknown', '', doi_end_use) AS market FROM order_info
"""


def blank_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace 'Unknown' markets with '' to clear the CRM field. Nulls are preserved."""
    market = text.blank_sentinel("doi_end_use", equals=[UNKNOWN])
    return _select_derived_columns(spark, data_dir, "order_info", market=market)


TO_TEXT_SQL = """
SELECT dep_equipment_product_key, dep_equipment_product_key::VARCHAR AS product_key,
       dep_active_date::VARCHAR AS active_date
FROM equipment
"""


def to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each product's key and active date to strings in the format the CRM expects."""
    product_key = text.to_text("dep_equipment_product_key")
    active_date = text.to_text("dep_active_date")
    return _select_derived_columns(
        spark, data_dir, "equipment", product_key=product_key, active_date=active_date
    )


TO_DAY_SQL = "SELECT soh_header_key, soh_order_entry_date::DATE AS entry_date FROM history_headers"


def to_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each legacy order header's entry timestamp to a date."""
    entry_date = dates.to_day("soh_order_entry_date")
    return _select_derived_columns(
        spark, data_dir, "history_headers", entry_date=entry_date
    )


CUTOFF_DATE_SQL = """
SELECT fs_shipments_key,
       fs_etl_load_date::DATE - (fs_etl_load_date = fs_etl_load_date::DATE)::INTEGER AS last_cutoff,
       last_cutoff + 10 AS last_run
FROM shipments
"""


def cutoff_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest cutoff and run date whose lookback window includes each fact row."""
    cutoff = dates.last_cutoff_passed(LOAD_TIME)
    last_run = F.date_add(cutoff, DEFAULT_RUN.lookback_days)
    return _select_derived_columns(
        spark, data_dir, "shipments", last_cutoff=cutoff, last_run=last_run
    )


TEXT_PREFIX_SQL = """
SELECT sol_sales_order_number, sol_sales_order_line_number AS line_and_release,
       left(sol_sales_order_line_number, 4) AS line
FROM history_lines
"""


def text_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the line number prefix from each legacy release number."""
    release_column = "sol_sales_order_line_number"
    line = F.substring(release_column, 1, LINE_DIGITS)
    return _select_derived_columns(
        spark, data_dir, "history_lines", line_and_release=release_column, line=line
    )


TEXT_LENGTH_SQL = (
    "SELECT dc_key, length(rtrim(dc_dist_notes, ' '))::INTEGER AS width FROM channels"
)


def text_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the length of each distributor's notes, excluding trailing spaces."""
    return _select_derived_columns(
        spark, data_dir, "channels", width=text.text_length("dc_dist_notes")
    )


ZERO_PAD_SQL = """
SELECT doi_order_info_key, if(length(line) <= 4, lpad(line, 4, '0'), NULL) AS padded_line
FROM (SELECT *, rtrim(doi_sales_order_line_number, ' ') AS line FROM order_info)
"""


def zero_pad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-pad each line number to the legacy system's width; null if it is too long."""
    padded = text.zero_pad("doi_sales_order_line_number", LINE_DIGITS)
    return _select_derived_columns(spark, data_dir, "order_info", padded_line=padded)


COMPARISON_KEY_SQL = """
SELECT dcb_site_key, lower(rtrim(dcb_customer_name, ' ')) AS name_key FROM customer_sites
"""


def comparison_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each customer name to a grouping key that ignores case and trailing spaces."""
    return _select_derived_columns(
        spark, data_dir, "customer_sites", name_key=FOLDED.key("dcb_customer_name")
    )


def _select_derived_columns(
    spark: SparkSession, data_dir: str, table: str, **derived: Column | str
) -> DataFrame:
    """Select a table's first column (its row identifier) and the derived columns."""
    df = Sources.from_folder(spark, data_dir)[table]
    return project(df, df.columns[0], **derived)
