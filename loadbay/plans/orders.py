"""CRM orders: shipped order lines linked to their parties and reconciled with both order systems.

An order's lines and headers vary independently, so each side is aggregated separately. The final
join then produces rows at the output grain, with no further aggregation.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.config import UNKNOWN, RunConfig
from loadbay.functions.comparison import EXACT, FOLDED, normalize_text
from loadbay.functions.keys import concat_key
from loadbay.functions.text import blank_sentinel, text_digest, to_text, undouble_quotes
from loadbay.operators.aggregates import max_per_key, distinct_rows
from loadbay.operators.filters import filter_current_rows
from loadbay.operators.joins import (
    join_on,
    left_join_many,
    resolve_reference,
    star_join,
)
from loadbay.operators.overlay import coalesce_records
from loadbay.operators.sifting import split_duplicate_candidates
from loadbay.operators.tables import (
    add_null_columns,
    union_tables,
    escape_text,
    project,
)
from loadbay.plans.accounts import BILLTO_KEY, current_sites
from loadbay.plans.addresses import JOB_KEY, current_jobs, job_addresses, job_key
from loadbay.plans.batch import filter_to_batch
from loadbay.plans.headers import SHARED_FIELDS, history_headers, live_headers
from loadbay.plans.shipments import (
    get_dimension_attributes,
    get_dimension,
    eligible_shipments,
    sales_offices,
    source_system,
)
from loadbay.plans.tags import order_lines
from loadbay.sources.catalog import SHIPTO_SITES, Sources

# These foreign keys are the only shipment columns needed to stage orders.
LINE_REFERENCES = (
    "fs_order_info_key",
    "fs_sales_channel_office_key",
    "fs_sales_channel_personnel_key",
    BILLTO_KEY,
    JOB_KEY,
)
_LINE_TABLES = ("order_info", "customer_sites", "job_sites")
_POSTAL_FIELDS = (
    "address_line1",
    "address_line2",
    "city",
    "state_province_code",
    "postal_code",
)
_PARTY_COLUMNS = (
    *(f"owner_{field}" for field in ("name", "phone", "contact", *_POSTAL_FIELDS)),
    *(f"general_contractor_{field}" for field in ("name", "phone", *_POSTAL_FIELDS)),
)
_HISTORY_IDS = ("history_header_key", "history_orig_header_id")
_HEADER_COLUMNS = (*SHARED_FIELDS, *_HISTORY_IDS, "source_system")

# The grain of the staged orders: one row per combination of these columns.
GROUP_BY_COLUMNS = (
    "go_number",
    "so_number",
    "warehouse_id",
    *_PARTY_COLUMNS,
    "customer_po",
    "rep_po",
    "order_entry_date",
    "sales_office_number",
)
# Columns aggregated with max over each group's lines and headers.
MAX_AGG_COLUMNS = (
    "source_system",
    "sales_rep_key",
    "sales_rep_number",
    "job_name",
    "billto_cust_warehouse_id",
    "billto_addr_warehouse_id",
    "vertical_market",
    "job_number",
    "job_addr_warehouse_id",
)
_EXTRACT_COLUMNS = (
    "go_number",
    "so_number",
    "job_name",
    "vertical_market",
    *_PARTY_COLUMNS,
    "billto_cust_warehouse_id",
    "shipto_cust_warehouse_id",
    "sales_office_number",
    "sales_rep_key",
    "sales_rep_number",
    "order_info_key",
    "billto_addr_warehouse_id",
    "shipto_addr_warehouse_id",
    "job_addr_warehouse_id",
)
_ENRICHED_COLUMNS = (
    "go_number",
    "so_number",
    "job_name",
    "vertical_market",
    "warehouse_id",
    *_PARTY_COLUMNS,
    "billto_cust_warehouse_id",
    "billto_addr_warehouse_id",
    "job_addr_warehouse_id",
    "customer_po",
    "rep_po",
    "job_number",
    *_HISTORY_IDS,
    "order_entry_date",
    "sales_office_number",
    "sales_rep_key",
    "sales_rep_number",
    "source_system",
)
# The account foreign key must match the account's key, which is staged without escaping.
UNESCAPED_COLUMNS = ("billto_cust_warehouse_id",)
# LIKE patterns for placeholder rep keys: person 0, or a rep with an unknown office.
_PLACEHOLDER_REP_KEYS = ("0-%", f"%{UNKNOWN}")


def extracted_orders(sources: Sources, config: RunConfig) -> DataFrame:
    """Extract shipped order lines with their parties, without validating foreign keys.

    Columns from a site or job that is no longer current are null.
    """
    sources = filter_to_batch(sources, config, (*_LINE_TABLES, SHIPTO_SITES))
    shipto_key = "fs_customer_shipto_key"
    shipto_sites = filter_current_rows(
        get_dimension(sources, shipto_key), "dcb_current_row"
    )
    party_dims = [
        _site_keys(current_sites(sources), BILLTO_KEY, "billto"),
        _site_keys(shipto_sites, shipto_key, "shipto"),
        _job_parties(current_jobs(sources)),
    ]
    lines = _shipped_lines(sources, config, party_dims).select(*_EXTRACT_COLUMNS)
    return _blank_placeholders(distinct_rows(lines, config.comparison), config)


def build_linked_lines(
    sources: Sources,
    config: RunConfig,
    accounts: DataFrame | None = None,
    addresses: DataFrame | None = None,
    jobs: DataFrame | None = None,
    sites: DataFrame | None = None,
    combinations: DataFrame | None = None,
) -> DataFrame:
    """Build shipped order lines that reference only this run's accounts and addresses.

    Foreign keys are resolved once per site and job rather than once per line.

    Args:
        accounts: The run's stored accounts. If omitted, no lookup is needed: accounts derive from
            the same shipments, so every current site has a match.
        addresses: The run's stored addresses, handled like ``accounts``. Job keys must be looked
            up even if this is omitted, because the address table stores them with doubled quotes.
        jobs: Job attributes to join to the lines. Defaults to the address key and party columns.
        sites: Precomputed ``current_sites`` billed in this run.
        combinations: Precomputed distinct ``LINE_REFERENCES`` of the run's eligible shipments.
    """

    def resolve(df: DataFrame, column: str, parent_df: DataFrame) -> DataFrame:
        return resolve_reference(
            df, column, parent_df, "warehouse_id", compare=config.comparison
        )

    shipments = (
        eligible_shipments(sources, config) if combinations is None else combinations
    )
    parent_dfs = {
        "billto_cust_warehouse_id": accounts,
        "billto_addr_warehouse_id": addresses,
    }
    parent_dfs = {column: df for column, df in parent_dfs.items() if df is not None}
    if sites is None:
        sites = current_sites(sources, shipments if parent_dfs else None)
    sites = _site_keys(sites, BILLTO_KEY, "billto")
    for column, parent_df in parent_dfs.items():
        sites = resolve(sites, column, parent_df)

    addresses = job_addresses(sources, config) if addresses is None else addresses
    if config.consistent_job_keys:
        addresses = project(addresses, warehouse_id=undouble_quotes("warehouse_id"))
    jobs = _job_parties(current_jobs(sources, shipments)) if jobs is None else jobs
    jobs = resolve(jobs, "job_addr_warehouse_id", addresses)
    return _blank_placeholders(
        _shipped_lines(sources, config, [sites, jobs], combinations), config
    )


def enriched_orders(
    sources: Sources,
    config: RunConfig,
    accounts: DataFrame | None = None,
    addresses: DataFrame | None = None,
) -> DataFrame:
    """Return all order variants: one row per distinct line and combination of its headers."""
    sources = order_batch(sources, config)
    lines = build_linked_lines(sources, config, accounts, addresses)
    orders = _with_headers(lines, sources, config, _ENRICHED_COLUMNS, ())
    return orders.withColumns({name: to_text(name) for name in _HISTORY_IDS})


def order_rows(
    sources: Sources,
    config: RunConfig,
    accounts: DataFrame | None = None,
    addresses: DataFrame | None = None,
    sites: DataFrame | None = None,
    combinations: DataFrame | None = None,
    headers: DataFrame | None = None,
) -> DataFrame:
    """Build staged orders: the aggregate of ``enriched_orders``, without computing each variant.

    Party columns make up most of the row size. With exact string comparison, a hash replaces them
    until the final join, which restores them from any one of the group's jobs.

    Args:
        headers: Precomputed ``order_headers`` covering at least the run's orders. See
            ``build_linked_lines`` for the other arguments.
    """
    sources = order_batch(sources, config)
    if config.comparison is not EXACT:
        lines = build_linked_lines(
            sources, config, accounts, addresses, None, sites, combinations
        )
        return _with_headers(
            lines, sources, config, GROUP_BY_COLUMNS, MAX_AGG_COLUMNS, headers
        )

    # A job whose party columns are all null gets a null hash, so it groups with a missing job.
    party_hash = F.when(
        F.coalesce(*_PARTY_COLUMNS).isNotNull(), text_digest(_PARTY_COLUMNS)
    )
    jobs = _job_parties(current_jobs(sources)).withColumn("parties", party_hash)
    hashes = jobs.drop(*_PARTY_COLUMNS)
    lines = build_linked_lines(
        sources, config, accounts, addresses, hashes, sites, combinations
    )
    group_cols = [
        *(name for name in GROUP_BY_COLUMNS if name not in _PARTY_COLUMNS),
        "parties",
    ]
    orders = _with_headers(
        lines, sources, config, group_cols, [*MAX_AGG_COLUMNS, JOB_KEY], headers
    )
    duplicate_candidates, unique_jobs = split_duplicate_candidates(
        jobs.select(JOB_KEY, "parties", *_PARTY_COLUMNS), JOB_KEY
    )
    parties = escape_text(union_tables([duplicate_candidates.distinct(), unique_jobs]))
    # Join null-safely: optimizing a null check on the hash takes time exponential in its columns.
    orders = join_on(orders, parties, [JOB_KEY, "parties"], "left", null_safe=True)
    return orders.select(*GROUP_BY_COLUMNS, *MAX_AGG_COLUMNS)


def order_keys(sources: Sources, config: RunConfig) -> DataFrame:
    """Return the ``warehouse_id`` of each row in ``order_rows``, without resolving foreign keys."""
    sources = order_batch(sources, config)
    jobs = _job_parties(current_jobs(sources, eligible_shipments(sources, config)))
    lines = _blank_placeholders(_shipped_lines(sources, config, [jobs]), config)
    orders = _with_headers(lines, sources, config, GROUP_BY_COLUMNS, ["source_system"])
    return orders.select("warehouse_id")


def order_batch(sources: Sources, config: RunConfig) -> Sources:
    """Filter the source tables for staged orders to the run's batch."""
    return filter_to_batch(
        sources, config, (*_LINE_TABLES, "live_headers", "history_headers")
    )


def shipped_order_numbers(
    sources: Sources, config: RunConfig, shipped_lines: DataFrame | None = None
) -> DataFrame:
    """Return the ``so_number`` of each order line staged by the run.

    Args:
        shipped_lines: Precomputed ``order_lines`` for the run's shipments.
    """
    if shipped_lines is None:
        shipped_lines = order_lines(sources, eligible_shipments(sources, config))
    return shipped_lines.select("so_number")


def order_headers(
    order_numbers: DataFrame,
    sources: Sources,
    config: RunConfig,
    group_cols: Collection[str] = GROUP_BY_COLUMNS,
    max_cols: Collection[str] = MAX_AGG_COLUMNS,
) -> DataFrame:
    """Coalesce live and legacy headers into one row per given order and ``group_cols`` group."""
    legacy = history_headers(sources)
    legacy_only_types = {
        name: dict(legacy.dtypes)[name] for name in (*_HISTORY_IDS, "source_system")
    }
    live = add_null_columns(live_headers(sources), legacy_only_types)
    group_fields, max_fields = _restrict_column_lists(
        _HEADER_COLUMNS, group_cols, max_cols
    )
    return coalesce_records(
        order_numbers, live, legacy, group_fields, max_fields, config.comparison
    )


def collapse_case_insensitive(sources: Sources) -> DataFrame:
    """Aggregate and join all order lines and legacy headers with case-insensitive collation."""
    lines = (
        sources["order_info"]
        .groupBy(
            normalize_text("doi_sales_order_number").alias("so_number"),
            normalize_text("doi_go_number").alias("go_number"),
        )
        .agg(
            F.count("*").alias("line_count"),
            FOLDED.max("doi_job_name").alias("job_name"),
            FOLDED.max("doi_end_use").alias("vertical_market"),
        )
    )
    headers = (
        history_headers(sources)
        .groupBy(
            normalize_text("so_number").alias("so_number"),
            normalize_text("customer_po").alias("customer_po"),
        )
        .agg(FOLDED.max("job_number").alias("job_number"))
    )
    return left_join_many(lines, headers, "so_number").select(
        "so_number",
        "go_number",
        "customer_po",
        "line_count",
        "job_name",
        "vertical_market",
        "job_number",
    )


def _site_keys(sites: DataFrame, foreign_key: str, role: str) -> DataFrame:
    keys = {
        f"{role}_cust_warehouse_id": "dcb_customer_number",
        f"{role}_addr_warehouse_id": to_text("dcb_address_key"),
    }
    return project(sites, foreign_key, **keys)


def _job_parties(jobs: DataFrame) -> DataFrame:
    party_cols = {name: F.trim(f"dj_{name}") for name in _PARTY_COLUMNS}
    return project(jobs, JOB_KEY, job_addr_warehouse_id=job_key(), **party_cols)


def _shipped_lines(
    sources: Sources,
    config: RunConfig,
    party_dims: list[DataFrame],
    combinations: DataFrame | None = None,
) -> DataFrame:
    """Join line, office, rep and party dimensions for eligible shipments that have a line."""
    line_dim = get_dimension_attributes(
        sources,
        "fs_order_info_key",
        order_info_key="fs_order_info_key",
        go_number="doi_go_number",
        so_number="doi_sales_order_number",
        job_name="doi_job_name",
        vertical_market="doi_end_use",
    )
    rep_dim = get_dimension_attributes(
        sources,
        "fs_sales_channel_personnel_key",
        compare=config.comparison,
        sales_rep_key=concat_key("lk_person_id", "lk_value", separator="-"),
        sales_rep_number=to_text("lk_person_id"),
    )
    lookups = [sales_offices(sources, config.comparison), rep_dim]
    foreign_keys = [dim.columns[0] for dim in (line_dim, *lookups, *party_dims)]
    # A line's units mostly share foreign keys, so deduplicating greatly reduces the join input.
    if combinations is None:
        combinations = (
            eligible_shipments(sources, config).select(foreign_keys).distinct()
        )
    # Join text columns as late as possible: sites add only keys, and the lookups need no shuffle.
    *site_dims, job_dim = party_dims
    lines = join_on(star_join(combinations, site_dims), line_dim, "fs_order_info_key")
    return star_join(lines, [job_dim, *lookups])


def _blank_placeholders(lines: DataFrame, config: RunConfig) -> DataFrame:
    compare = config.comparison
    office = blank_sentinel("sales_office_number", equals=[UNKNOWN], compare=compare)
    rep = blank_sentinel("sales_rep_key", like=_PLACEHOLDER_REP_KEYS, compare=compare)
    return lines.withColumns({"sales_office_number": office, "sales_rep_key": rep})


def _restrict_column_lists(
    available: Collection[str], group_cols: Collection[str], max_cols: Collection[str]
) -> tuple[list[str], list[str]]:
    return [c for c in group_cols if c in available], [
        c for c in max_cols if c in available
    ]


def _with_headers(
    lines: DataFrame,
    sources: Sources,
    config: RunConfig,
    group_cols: Collection[str],
    max_cols: Collection[str],
    headers: DataFrame | None = None,
) -> DataFrame:
    """Join lines to headers and escape text, returning one row per ``group_cols`` group.

    Header fields use the live value and fall back to the legacy value when it is null. An order is
    attributed to the legacy system whenever it has a header there, even if live values were used.
    """
    compare = config.comparison
    lines = max_per_key(
        lines, *_restrict_column_lists(lines.columns, group_cols, max_cols), compare
    )
    if headers is None:
        order_numbers = shipped_order_numbers(sources, config)
        headers = order_headers(order_numbers, sources, config, group_cols, max_cols)

    orders = join_on(
        lines, headers, "so_number", compare=compare, null_safe=True
    ).withColumns(
        {
            "warehouse_id": F.col("so_number"),
            "order_entry_date": to_text("order_entry_date"),
            "source_system": source_system("source_system"),
        }
    )
    return escape_text(
        orders.select(*group_cols, *max_cols), except_for=UNESCAPED_COLUMNS
    )
