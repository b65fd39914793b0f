"""Definitions and write logic for the eight staging tables loaded by the CRM."""

import logging
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.config import RunConfig
from loadbay.functions.comparison import EXACT, Comparison
from loadbay.functions.text import to_text
from loadbay.operators.identity import add_identity
from loadbay.operators.tables import union_tables, project, too_wide_values
from loadbay.plans.accounts import account_rows
from loadbay.plans.addresses import address_rows, finish_addresses
from loadbay.plans.assets import asset_keys, asset_rows
from loadbay.plans.channels import channel_accounts, channel_addresses, channel_contacts
from loadbay.plans.orders import order_keys, order_rows
from loadbay.plans.products import product_rows
from loadbay.session import run_concurrently
from loadbay.sources.catalog import Sources
from loadbay.sources.stored import Audit, StoredTable

log = logging.getLogger(__name__)


class ColumnWidthError(ValueError):
    """Raised when a staged value exceeds its CRM column width."""


@dataclass(frozen=True)
class Deliverable:
    """The definition of a staging table.

    Attributes:
        plan: Builds the DataFrame from the sources, the config and optional parent tables.
        key: The name of the external key column.
        parents: Maps plan argument names to the upstream deliverables passed to them.
        widths: CRM width limits for columns whose values could exceed them.
        finish: Adds columns needed only in the stored table, such as row IDs.
        key_plan: Builds only the key column, where that is much cheaper than the full plan.
    """

    plan: Callable[..., DataFrame]
    key: str = "warehouse_id"
    parents: Mapping[str, str] = field(default_factory=dict)
    widths: Mapping[str, int] = field(default_factory=dict)
    finish: Callable[[DataFrame], DataFrame] | None = None
    key_plan: Callable[[Sources, RunConfig], DataFrame] | None = None


CHANNEL_DELIVERABLES = {
    "channel_accounts": Deliverable(
        channel_accounts, "dc_id_no", widths={"dc_parent_id_no": 10}
    ),
    "channel_addresses": Deliverable(channel_addresses),
    "channel_contacts": Deliverable(channel_contacts),
}
SHIPMENT_DELIVERABLES = {
    "stage_accounts": Deliverable(
        account_rows, widths={"warehouse_id": 244}, finish=add_identity
    ),
    "stage_addresses": Deliverable(
        address_rows,
        widths={"address_key": 32, "warehouse_id": 255},
        finish=finish_addresses,
    ),
    "stage_orders": Deliverable(
        order_rows,
        parents={"accounts": "stage_accounts", "addresses": "stage_addresses"},
        key_plan=order_keys,
    ),
    "stage_products": Deliverable(product_rows),
    "stage_assets": Deliverable(
        asset_rows,
        "shipments_key",
        parents={"orders": "stage_orders", "addresses": "stage_addresses"},
        key_plan=asset_keys,
    ),
}
DELIVERABLES = CHANNEL_DELIVERABLES | SHIPMENT_DELIVERABLES


def plan_deliverables(
    sources: Sources,
    config: RunConfig,
    table_names: Iterable[str] = tuple(DELIVERABLES),
) -> dict[str, DataFrame]:
    """Build the DataFrames a run would stage, without row IDs, for pre-run validation."""
    table_names = list(table_names)
    dfs = run_concurrently(
        sources.spark,
        lambda name: DELIVERABLES[name].plan(sources, config),
        table_names,
    )
    return dict(zip(table_names, dfs))


def plan_keys(sources: Sources, config: RunConfig) -> dict[str, DataFrame]:
    """Build only the external key column of each deliverable, for key validation."""
    return {
        name: (deliverable.key_plan or deliverable.plan)(sources, config).select(
            deliverable.key
        )
        for name, deliverable in DELIVERABLES.items()
    }


def store_deliverable(
    name: str,
    sources: Sources,
    config: RunConfig,
    folder: str,
    parents: Mapping[str, DataFrame] | None = None,
    validate: Audit | None = None,
    **metadata: object,
) -> DataFrame:
    """Overwrite ``<folder>/<name>``, record the config in its metadata and return its rows.

    Column width violations are logged and written to ``<folder>/too_wide/<name>``. With
    ``strict_widths``, they raise ``ColumnWidthError`` and the table is not committed. Values are
    never truncated.

    Args:
        parents: Stored tables used to resolve references, keyed by plan argument name.
        validate: An additional check on the written rows. If it raises, the table is unchanged.
    """
    deliverable = DELIVERABLES[name]
    df = deliverable.plan(sources, config, **(parents or {}))
    if deliverable.finish:
        df = deliverable.finish(df)

    def audit(written_df: DataFrame) -> None:
        if deliverable.widths:
            _report_width_violations(
                name, written_df, config, f"{folder}/too_wide/{name}"
            )
        if validate:
            validate(written_df)

    table = StoredTable(sources.spark, f"{folder}/{name}")
    return table.replace(df, audit, settings=repr(config), **metadata)


def external_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name`` and a string ``external_key`` for every row in the given tables."""
    return union_tables(
        project(
            df, table_name=F.lit(name), external_key=to_text(DELIVERABLES[name].key)
        )
        for name, df in tables.items()
    )


def count_rows_and_keys(
    tables: Mapping[str, DataFrame], comparison: Comparison = EXACT
) -> DataFrame:
    """Count rows and distinct keys per deliverable in a single job, including empty tables."""
    keys = external_keys(tables).withColumns(
        {"key": comparison.key("external_key"), "rows": F.lit(1)}
    )
    zero_counts = project(
        keys.sparkSession.range(1),
        table_name=F.explode(F.lit(list(tables))),
        rows=F.lit(0),
    )
    return (
        union_tables([keys, zero_counts])
        .groupBy("table_name")
        .agg(
            F.sum("rows").alias("row_count"), F.countDistinct("key").alias("key_count")
        )
    )


def _report_width_violations(
    name: str, df: DataFrame, config: RunConfig, path: str
) -> None:
    report = StoredTable(df.sparkSession, path)
    violations = too_wide_values(df, DELIVERABLES[name].widths)
    violation_count = violations.count()
    if violation_count or report.version:
        report.replace(violations)
    if violation_count:
        message = f"{violation_count} values of {name} exceed their column's width, see {path}"
        if config.strict_widths:
            raise ColumnWidthError(message)
        log.warning(message)
