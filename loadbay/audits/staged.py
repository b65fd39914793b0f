"""Data quality audits for the deliverables.

Audits take a mapping of table name to DataFrame, either planned (``plan_deliverables``) or
published (``StagedRun.tables``).
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.config import UNKNOWN
from loadbay.functions.codes import first_match
from loadbay.functions.comparison import normalize_text
from loadbay.functions.text import is_blank, text_length, to_text
from loadbay.operators.joins import join_on, lookup
from loadbay.operators.tables import union_tables, expand_rows, project, too_wide_values
from loadbay.plans.accounts import ACCOUNT_DETAILS
from loadbay.plans.deliverables import DELIVERABLES, external_keys
from loadbay.session import run_concurrently
from loadbay.sources.scratch import materialize
from loadbay.sources.stored import StoredTable


class ForeignKey(NamedTuple):
    """A column that should reference the external key of a target deliverable."""

    table: str
    column: str
    target: str


# Foreign keys that rely only on naming conventions. The load resolves all others.
UNCHECKED_FOREIGN_KEYS = {
    "channel_parent": ForeignKey(
        "channel_accounts", "dc_parent_id_no", "channel_accounts"
    ),
    "address_channel": ForeignKey("channel_addresses", "dc_id_no", "channel_accounts"),
    "contact_channel": ForeignKey("channel_contacts", "dc_id_no", "channel_accounts"),
    "order_office": ForeignKey(
        "stage_orders", "sales_office_number", "channel_accounts"
    ),
    "order_rep": ForeignKey("stage_orders", "sales_rep_key", "channel_contacts"),
    "address_account": ForeignKey(
        "stage_addresses", "entity_warehouse_key", "stage_accounts"
    ),
    "asset_product": ForeignKey("stage_assets", "product_key", "stage_products"),
}


def find_invalid_external_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find external keys that an upsert would reject (null, empty) or overwrite (duplicate)."""
    problem = first_match(
        {
            "null": F.isnull("external_key"),
            "empty": F.col("external_key") == "",
            "repeated": F.count("*") > 1,
        }
    )
    return (
        external_keys(tables)
        .groupBy("table_name", "external_key")
        .agg(problem.alias("problem"), F.count("*").alias("row_count"))
        .dropna(subset="problem")
    )


def find_normalized_key_collisions(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find external keys that differ from each other only in case or trailing spaces.

    A CRM that ignores these differences when matching keys would merge them into one record.
    """
    key_variants = (
        external_keys(tables)
        .groupBy("table_name", "external_key")
        .agg(F.count("*").alias("row_count"))
        .withColumn("folded_key", normalize_text("external_key"))
    )
    key_variants = materialize(key_variants)
    variant_counts = key_variants.groupBy("table_name", "folded_key").agg(
        F.min("external_key").alias("first_spelling"),
        F.count("*").alias("spelling_count"),
    )
    collisions = join_on(
        key_variants,
        variant_counts.filter("spelling_count > 1"),
        ["table_name", "folded_key"],
    )
    return collisions.select(
        "table_name", "external_key", "first_spelling", "spelling_count", "row_count"
    )


def find_orphaned_references(
    tables: Mapping[str, DataFrame],
    foreign_keys: Mapping[str, ForeignKey] = UNCHECKED_FOREIGN_KEYS,
) -> DataFrame:
    """Find foreign key values missing from their target table, ignoring nulls and empty strings.

    Each table is scanned once for both its external and foreign keys. A single aggregation by
    target and value avoids a separate join for each foreign key.
    """
    targets = {fk.target for fk in foreign_keys.values()}

    def unpivot_keys(table: str) -> DataFrame:
        table_keys = {
            name: fk for name, fk in foreign_keys.items() if fk.table == table
        }
        if table in targets:
            table_keys[None] = ForeignKey(table, DELIVERABLES[table].key, table)
        return expand_rows(
            tables[table],
            (
                {
                    "link": F.lit(name),
                    "target": F.lit(fk.target),
                    "key": to_text(fk.column),
                }
                for name, fk in table_keys.items()
            ),
        )

    table_names = sorted(targets | {fk.table for fk in foreign_keys.values()})
    reference_counts = F.array(
        *(F.count_if(F.col("link") == name) for name in foreign_keys)
    )
    key_stats = (
        union_tables(map(unpivot_keys, table_names))
        .filter("key != ''")
        .groupBy("target", "key")
        .agg(
            F.bool_or(F.isnull("link")).alias("is_known"),
            reference_counts.alias("rows"),
        )
    )
    exploded_counts = F.explode(F.map_from_arrays(F.lit(list(foreign_keys)), "rows"))
    orphans = key_stats.filter("NOT is_known").select(
        F.col("key").alias("missing_key"),
        exploded_counts.alias("link_name", "row_count"),
    )
    return orphans.filter("row_count > 0").select(
        "link_name", "missing_key", "row_count"
    )


def find_width_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find staged values that exceed their CRM column width."""
    return union_tables(
        too_wide_values(df, widths).select(F.lit(name).alias("table_name"), "*")
        for name, df in tables.items()
        if (widths := DELIVERABLES[name].widths)
    )


def validate_accounts(accounts: DataFrame) -> DataFrame:
    """Flag whether each account is valid for upsert and list any failed checks in ``reasons``."""
    key = "warehouse_id"
    duplicate_keys = (
        accounts.groupBy(key).agg(F.count("*").alias("holders")).filter("holders > 1")
    )
    rejection_rules = {
        "no_key": is_blank(key),
        "unknown_member": F.col(key) == UNKNOWN,
        "key_too_long": text_length(key) > DELIVERABLES["stage_accounts"].widths[key],
        "repeated_key": F.isnotnull("holders"),
        "no_name": is_blank("name"),
    }
    reasons = F.concat_ws(
        ";",
        *(F.when(condition, reason) for reason, condition in rejection_rules.items()),
    )
    return project(
        lookup(accounts, duplicate_keys, key),
        key,
        *ACCOUNT_DETAILS,
        accepted=reasons == "",
        reasons=F.nullif(reasons, F.lit("")),
    )


def split_accounts(accounts: DataFrame, target: str) -> DataFrame:
    """Write accounts to ``<target>/load_ready`` or ``<target>/quarantine`` and return the union."""
    spark = accounts.sparkSession
    validated = materialize(validate_accounts(accounts))
    splits = {
        "load_ready": validated.filter("accepted"),
        "quarantine": validated.filter("NOT accepted"),
    }

    def write_split(name: str) -> DataFrame:
        return StoredTable(spark, f"{target}/{name}").replace(splits[name])

    return union_tables(run_concurrently(spark, write_split, splits))
