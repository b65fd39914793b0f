"""Examples of filtering rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.config import DEFAULT_RUN
from loadbay.functions.comparison import EXACT, FOLDED
from loadbay.operators import filters
from loadbay.plans.shipments import LOAD_TIME
from loadbay.plans.tags import UOM_EACH
from loadbay.sources.catalog import Sources

FILTER_FLAGS_SQL = "SELECT * FROM shipments WHERE fs_equipment = 1 AND fs_returned = 1"


def filter_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter shipments to equipment returns, excluding rows where either flag is null."""
    shipments = Sources.from_folder(spark, data_dir)["shipments"]
    return filters.filter_flags(shipments, fs_equipment=1, fs_returned=1)


FILTER_IN_SQL = """
SELECT dc_key, dc_agent_type FROM channels
WHERE upper(rtrim(dc_agent_type, ' ')) IN ('REP', 'DIS', 'PRT', 'SVC', 'OEM')
  AND dc_agent_type NOT IN ('REP', 'DIS', 'PRT', 'SVC', 'OEM')
"""


def filter_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distributors that qualify as accounts only if case and trailing spaces are ignored."""
    channels = Sources.from_folder(spark, data_dir)["channels"].select(
        "dc_key", "dc_agent_type"
    )
    filter_args = ("dc_agent_type", DEFAULT_RUN.account_agent_types)
    return channels.filter(FOLDED.is_in(*filter_args) & ~EXACT.is_in(*filter_args))


SPLIT_HIERARCHY_SQL = """
SELECT dc_key, dc_id_no, dc_parent_id_no FROM channels WHERE dc_parent_id_no <> dc_id_no
UNION ALL
SELECT dc_key, dc_id_no, '' FROM channels WHERE dc_parent_id_no = dc_id_no
"""


def split_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return child channels with their parent ID and root channels with an empty parent ID."""
    channels = Sources.from_folder(spark, data_dir)["channels"]
    hierarchy = channels.select("dc_key", "dc_id_no", "dc_parent_id_no")
    return filters.split_hierarchy(hierarchy, "dc_id_no", "dc_parent_id_no")


LOOKBACK_SQL = "SELECT * FROM shipments WHERE fs_etl_load_date > TIMESTAMP '2024-06-20'"


def lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact rows loaded after the run's cutoff."""
    shipments = Sources.from_folder(spark, data_dir)["shipments"]
    return filters.filter_lookback(shipments, LOAD_TIME, DEFAULT_RUN.cutoff)


CURRENT_ROWS_SQL = "SELECT * FROM customer_sites WHERE dcb_current_row = 1"


def current_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer site rows flagged as current."""
    sites = Sources.from_folder(spark, data_dir)["customer_sites"]
    return filters.filter_current_rows(sites, "dcb_current_row")


FILTER_LIKE_ANY_SQL = """
SELECT dj_job_key, dj_job_address_line1 FROM job_sites
WHERE prefix(dj_job_address_line1, 'TBD') OR suffix(dj_job_address_line1, 'Unknown')
"""


def filter_like_any(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the jobs whose street is a placeholder."""
    street_column = "dj_job_address_line1"
    jobs = Sources.from_folder(spark, data_dir)["job_sites"].select(
        "dj_job_key", street_column
    )
    return jobs.filter(EXACT.like_any(street_column, ["TBD%", "%Unknown"]))


FILTER_EQUAL_AND_NULL_SQL = """
SELECT * FROM history_lines WHERE sol_subtype IS NULL AND sol_unit_of_measure = 'EA'
"""


def filter_equal_and_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return releases with unit of measure 'EA' and a null subtype. Empty subtypes are excluded."""
    releases = Sources.from_folder(spark, data_dir)["history_lines"]
    return releases.filter(
        (F.col("sol_unit_of_measure") == UOM_EACH) & F.isnull("sol_subtype")
    )
