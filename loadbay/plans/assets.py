"""CRM assets: one row per eligible shipment, joined to all its dimensions.

Unlike orders, assets use the site or job version the shipment references, current or not.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.config import UNKNOWN, UNKNOWN_KEY, RunConfig
from loadbay.functions.text import QUOTE, blank_sentinel, remove_token, to_text
from loadbay.operators.joins import left_join_many, lookup, resolve_reference, star_join
from loadbay.operators.sifting import split_duplicate_candidates, sparse_lookup
from loadbay.operators.tables import union_tables, escape_text, project, update_where
from loadbay.plans.addresses import JOB_KEY, job_addresses, job_key
from loadbay.plans.batch import filter_to_batch
from loadbay.plans.run_dates import (
    RUN_DATES,
    run_date_if_in_lookback,
    filter_by_run_date,
)
from loadbay.plans.shipments import (
    DIMENSION_BY_FOREIGN_KEY,
    LOOKUP_KIND_BY_FOREIGN_KEY,
    SHIPMENT_KEY,
    get_dimension_attributes,
    code_strings,
    get_dimension,
    deduplicate_shipments,
    eligible_shipments,
    sales_offices,
    sales_reps,
    ship_dates,
    source_system,
)
from loadbay.plans.tags import history_tags, order_lines, preferred_tags
from loadbay.sources.catalog import SHIPTO_SITES, Sources
from loadbay.sources.scratch import materialize

_LINE_JOIN_KEYS = {"fs_order_info_key": "order_info_key"}
_EXTRACT_TABLES = (
    "order_info",
    SHIPTO_SITES,
    "job_sites",
    "equipment",
    "history_lines",
)
_STAGING_TABLES = (*_EXTRACT_TABLES, "live_headers", "live_lines")
_ORDER = "order_warehouse_id"
_ADDRESS = "job_address_warehouse_id"
_MEASURES = ("fs_serial_number", "fs_model", "fs_quantity", "fs_fact_source")
_UNIT_COLUMNS = (
    SHIPMENT_KEY,
    *DIMENSION_BY_FOREIGN_KEY,
    *LOOKUP_KIND_BY_FOREIGN_KEY,
    *_MEASURES,
)
_SITE_KEYS = ("customer_billto_key", "customer_shipto_key")
_FACT_KEYS = (
    "shipments_key",
    "product_key",
    "code_string_key",
    "sales_channel_office_key",
    "sales_channel_personnel_key",
    *_SITE_KEYS,
)
_SHIPTO_FIELDS = {
    f"shipto_{name}": f"dcb_{name}"
    for name in (
        "customer_name",
        *(f"address_line{line}" for line in (1, 2, 3, 4)),
        "postal_code",
        "city",
        "county",
        "state_province_code",
        "country_code",
    )
}


def extracted_assets(sources: Sources, config: RunConfig) -> DataFrame:
    """Return one row per eligible shipment and legacy tag, with references unresolved."""
    sources = filter_to_batch(sources, config, _EXTRACT_TABLES)
    shipments = eligible_shipments(sources, config)
    lines = _prepare_tagged_lines(
        history_tags(order_lines(sources, shipments), sources, config)
    )
    units = left_join_many(
        _distinct_units(shipments), materialize(lines), _LINE_JOIN_KEYS
    )
    return _join_dimensions(
        units, _prepare_jobs(get_dimension(sources, JOB_KEY), config), sources, config
    )


def asset_rows(
    sources: Sources,
    config: RunConfig,
    orders: DataFrame | None = None,
    addresses: DataFrame | None = None,
    unlinked: DataFrame | None = None,
    shipped_lines: DataFrame | None = None,
    references: DataFrame | None = None,
) -> DataFrame:
    """Build staged assets with one preferred tag each and references resolved within this run.

    Tags and references are resolved per order line and per job before the join to shipments, so
    the wide rows never fan out and need no aggregation.

    Args:
        orders: The run's stored orders. If omitted, orders are assumed to come from the same
            shipments, so every order line has a matching order.
        addresses: The run's stored addresses. Derived from the sources if omitted.
        unlinked: Stored ``build_unlinked_assets`` output for several run dates, including this
            one. If provided, only reference resolution remains to be done.
        shipped_lines: Precomputed ``order_lines`` for the run's shipments, if available.
        references: Precomputed ``asset_references`` for ``unlinked``, if available.
    """
    sources = filter_to_batch(sources, config, _STAGING_TABLES)
    parents = {
        _ADDRESS: job_addresses(sources, config) if addresses is None else addresses
    }
    if orders is not None:
        parents[_ORDER] = orders
    if unlinked is not None:
        return _resolve_asset_references(
            unlinked, unlinked if references is None else references, parents, config
        )
    units = _distinct_units(eligible_shipments(sources, config))
    return _build_staged_assets(units, parents, sources, config, shipped_lines)


def build_unlinked_assets(
    sources: Sources,
    config: RunConfig,
    run_dates: Sequence[date],
    shipped_lines: DataFrame | None = None,
) -> DataFrame:
    """Build deduplicated assets for several past runs, with a ``run_dates`` array on each row.

    References are left unresolved. The runs' lookback windows mostly overlap, and only an asset's
    references differ between runs.
    """
    range_config = config.covering(min(run_dates), max(run_dates))
    sources = filter_to_batch(sources, range_config, _STAGING_TABLES)
    date_exprs = [run_date_if_in_lookback(run_date, config) for run_date in run_dates]
    run_dates_projection = {RUN_DATES: F.array_compact(F.array(*date_exprs))}
    shipments = project(
        eligible_shipments(sources, range_config),
        *_UNIT_COLUMNS,
        **run_dates_projection,
    )
    duplicate_candidates, unique_rows = split_duplicate_candidates(
        shipments, SHIPMENT_KEY
    )
    deduplicated = duplicate_candidates.groupBy(*_UNIT_COLUMNS).agg(
        F.flatten(F.collect_set(RUN_DATES)).alias(RUN_DATES)
    )
    return _build_staged_assets(
        escape_text(union_tables([deduplicated, unique_rows])),
        {},
        sources,
        range_config,
        shipped_lines,
    )


def asset_references(unlinked: DataFrame) -> DataFrame:
    """Return the distinct address key, order key and ``run_dates`` combinations in ``unlinked``."""
    return unlinked.select(_ADDRESS, _ORDER, RUN_DATES).distinct()


def asset_keys(sources: Sources, config: RunConfig) -> DataFrame:
    """Return the ``shipments_key`` of each row in ``asset_rows``, using only the fact table."""
    shipments = deduplicate_shipments(eligible_shipments(sources, config))
    return project(shipments, shipments_key=to_text(SHIPMENT_KEY))


def _build_staged_assets(
    units: DataFrame,
    parents: Mapping[str, DataFrame],
    sources: Sources,
    config: RunConfig,
    lines: DataFrame | None = None,
) -> DataFrame:
    """Build assets from shipped units, resolving foreign keys that have a table in ``parents``."""
    comparison = config.comparison

    def resolve_foreign_key(df: DataFrame, column: str) -> DataFrame:
        if column not in parents:
            return df
        return resolve_reference(
            df, column, parents[column], "warehouse_id", compare=comparison
        )

    if lines is None:
        lines = materialize(order_lines(sources, eligible_shipments(sources, config)))
    lines = resolve_foreign_key(
        _prepare_tagged_lines(preferred_tags(lines, sources, config)), _ORDER
    )
    jobs = resolve_foreign_key(
        _prepare_jobs(get_dimension(sources, JOB_KEY), config), _ADDRESS
    )
    assets = _join_dimensions(
        lookup(units, lines, _LINE_JOIN_KEYS), jobs, sources, config
    )
    cleaned_columns = {
        # Every '-1' substring is removed, so the second placeholder key, -12, is staged as '2'.
        "equipment_key": remove_token("equipment_key", str(UNKNOWN_KEY)),
        "product_key": remove_token("product_key", str(UNKNOWN_KEY)),
        "source_system": source_system("source_system"),
        "sales_office_number": blank_sentinel(
            "sales_office_number", [UNKNOWN], compare=comparison
        ),
    }
    return assets.withColumns(cleaned_columns).drop(*_SITE_KEYS)


def _resolve_asset_references(
    unlinked: DataFrame,
    references: DataFrame,
    parents: Mapping[str, DataFrame],
    config: RunConfig,
) -> DataFrame:
    """Resolve references for one run's assets, shuffling only rows whose reference changes."""
    assets = filter_by_run_date(unlinked, config.run_date)
    references = filter_by_run_date(references, config.run_date)
    for column, parent_df in parents.items():
        key_mapping = (
            references.select(column)
            .dropna()
            .distinct()
            .withColumn("key", F.col(column))
        )
        key_mapping = resolve_reference(
            key_mapping, "key", parent_df, "warehouse_id", compare=config.comparison
        )
        changed_keys = project(
            key_mapping.filter(~F.equal_null("key", column)),
            column,
            _new=F.struct("key"),
        )
        assets = sparse_lookup(assets, materialize(changed_keys), column)
        assets = update_where(
            assets, F.isnotnull("_new"), **{column: F.col("_new.key")}
        )
        assets = assets.drop("_new")
    return assets


def _distinct_units(shipments: DataFrame) -> DataFrame:
    duplicate_candidates, unique_rows = split_duplicate_candidates(
        shipments.select(*_UNIT_COLUMNS), SHIPMENT_KEY
    )
    return escape_text(union_tables([duplicate_candidates.distinct(), unique_rows]))


def _prepare_tagged_lines(tagged_lines: DataFrame) -> DataFrame:
    return escape_text(tagged_lines).withColumn(
        "order_warehouse_id", F.col("so_number")
    )


def _prepare_jobs(job_sites: DataFrame, config: RunConfig) -> DataFrame:
    address_key = (
        job_key() if config.consistent_job_keys else remove_token(job_key(), QUOTE)
    )
    jobs = project(
        job_sites,
        JOB_KEY,
        job_address_warehouse_id=address_key,
        owner_contact=F.trim("dj_owner_contact"),
        owner_phone=F.trim("dj_owner_phone"),
        owner_name=F.trim("dj_owner_name"),
        general_contractor_name="dj_general_contractor_name",
    )
    return escape_text(jobs)


def _join_dimensions(
    units: DataFrame, jobs: DataFrame, sources: Sources, config: RunConfig
) -> DataFrame:
    """Build asset rows by adding the remaining dimensions to units joined to their order lines."""
    product = get_dimension_attributes(
        sources,
        "fs_product_key",
        equipment_key=to_text("fs_product_key"),
        equipment_description="dep_equipment_description",
        equipment_product_line="dep_equipment_product_line",
        equipment_product_family="dep_equipment_product_family",
    )
    shipto = get_dimension_attributes(
        sources, "fs_customer_shipto_key", **_SHIPTO_FIELDS
    )
    # Join the lookups last: they need no shuffle, and configuration codes can be very long.
    lookup_builders = (ship_dates, sales_reps, sales_offices, code_strings)
    lookups = [
        build_lookup(sources, config.comparison) for build_lookup in lookup_builders
    ]
    dimensions = [escape_text(product), jobs, *map(escape_text, [shipto, *lookups])]
    return star_join(units, dimensions).select(
        F.col("fs_serial_number").alias("serial_number"),
        "ship_date",
        F.lit(config.asset_account_id).alias("account_id"),
        "code_string",
        "sales_office_number",
        to_text("sales_rep_number").alias("sales_rep_number"),
        F.col("fs_model").alias("equipment_model"),
        "equipment_description",
        F.col("equipment_description").alias("asset_name"),
        "equipment_product_line",
        "equipment_product_family",
        "go_line_number",
        "so_line_number",
        "order_warehouse_id",
        to_text("fs_quantity").alias("quantity"),
        "equipment_key",
        *(to_text(f"fs_{name}").alias(name) for name in _FACT_KEYS),
        F.col("fs_fact_source").alias("source_system"),
        *_SHIPTO_FIELDS,
        *jobs.columns[1:],
        "so_number",
        "tag",
        *(name for name in units.columns if name == RUN_DATES),
    )
