"""Order headers from the live and legacy order systems, mapped to common column names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.config import OLD_SYSTEM
from loadbay.functions.dates import to_day
from loadbay.functions.text import to_text
from loadbay.operators.filters import filter_current_rows
from loadbay.operators.tables import project
from loadbay.sources.catalog import Sources

# Header columns present in both systems.
SHARED_FIELDS = ("customer_po", "rep_po", "job_number", "order_entry_date")


def live_headers(sources: Sources) -> DataFrame:
    """Return active live-system headers. Order numbers are strings, so '007' does not match 7."""
    return project(
        filter_current_rows(sources["live_headers"], "soh_active_record"),
        so_number=to_text("soh_order_number"),
        header_id="soh_source_header_id",
        customer_po="soh_cust_po_number",
        rep_po="soh_rep_po",
        job_number="soh_job_number",
        order_entry_date=to_day("soh_entered_date"),
    )


def history_headers(sources: Sources) -> DataFrame:
    """Return all versions of the legacy system's headers, since it has no active-record flag."""
    return project(
        sources["history_headers"],
        so_number="soh_sales_order_number",
        history_header_key="soh_header_key",
        history_orig_header_id="soh_orig_system_header_id",
        customer_po="soh_customer_po_number",
        rep_po="soh_sales_office_po_number",
        job_number="soh_job_number",
        order_entry_date=to_day("soh_order_entry_date"),
        source_system=F.lit(OLD_SYSTEM),
    )
