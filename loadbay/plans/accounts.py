"""CRM accounts: the current bill-to customers of the run's shipments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.config import OTHER_SYSTEM, RunConfig
from loadbay.functions.codes import decode
from loadbay.functions.text import blank_fallback
from loadbay.operators.aggregates import distinct_rows
from loadbay.operators.filters import filter_current_rows
from loadbay.operators.tables import project
from loadbay.plans.shipments import get_dimension, eligible_shipments
from loadbay.sources.catalog import Sources

BILLTO_KEY = "fs_customer_billto_key"
# Columns that can differ between accounts with the same external key.
ACCOUNT_DETAILS = ("name", "phone", "phone2", "email", "source_system")


def source_system_code(source_column: str, config: RunConfig) -> Column:
    """Map a dimension row's source order system to its CRM code."""
    return decode(source_column, config.source_codes, OTHER_SYSTEM, config.comparison)


def current_sites(sources: Sources, shipments: DataFrame | None = None) -> DataFrame:
    """Return current customer sites, optionally limited to the bill-to sites of ``shipments``."""
    return filter_current_rows(
        get_dimension(sources, BILLTO_KEY, shipments), "dcb_current_row"
    )


def site_accounts(sites: DataFrame, config: RunConfig) -> DataFrame:
    """Map each site to its CRM account fields, with the site key as the first column."""
    return project(
        sites,
        BILLTO_KEY,
        record_type_id=F.lit(config.account_record_type),
        name=blank_fallback("dcb_customer_name", "dcb_customer_number"),
        phone="dcb_phone",
        phone2="dcb_phone2",
        email="dcb_email",
        customer_number="dcb_customer_number",
        source_system=source_system_code("dcb_source_orig", config),
        warehouse_id="dcb_customer_number",
    )


def account_rows(
    sources: Sources, config: RunConfig, sites: DataFrame | None = None
) -> DataFrame:
    """Build the run's accounts without IDs. A customer whose sites differ gets multiple rows.

    Args:
        sites: Precomputed ``current_sites`` for the run's shipments, if available.
    """
    if sites is None:
        sites = current_sites(sources, eligible_shipments(sources, config))
    return distinct_rows(
        site_accounts(sites, config).drop(BILLTO_KEY), config.comparison
    )
