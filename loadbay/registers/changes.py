"""Change detection between the staged tables of consecutive runs.

Consecutive lookback windows overlap by all but one day, so most staged rows are already in the
CRM and do not need to be uploaded again.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.config import RunConfig
from loadbay.functions.codes import first_match
from loadbay.functions.text import text_digest, to_text
from loadbay.operators.joins import referenced_rows
from loadbay.operators.sifting import split_candidates
from loadbay.operators.tables import union_tables, text_columns
from loadbay.plans.daily import StagedRun
from loadbay.plans.deliverables import DELIVERABLES, store_deliverable
from loadbay.session import run_concurrently
from loadbay.sources.catalog import Sources


def diff_rows(before_df: DataFrame, after_df: DataFrame, key: str) -> DataFrame:
    """Return the change type and row counts for each key, comparing rows on all columns.

    String columns are hashed into one digest before the shuffle. Hash collisions only matter
    between rows with the same key.
    """
    combined_df = union_tables(
        [before_df.withColumn("was", F.lit(1)), after_df.withColumn("now", F.lit(1))]
    )
    string_cols = [name for name in text_columns(after_df) if name != key]
    compare_cols = [
        *after_df.drop(*string_cols).columns,
        text_digest(string_cols).alias("_texts"),
    ]
    row_counts_df = combined_df.groupBy(compare_cols).agg(
        F.count("was").alias("was"), F.count("now").alias("now")
    )
    count_exprs = {
        "rows_before": F.sum("was"),
        "rows_after": F.sum("now"),
        "rows_added": F.sum(F.expr("if(was = 0, now, 0)")),
        "rows_removed": F.sum(F.expr("if(now = 0, was, 0)")),
    }
    change_type = first_match(
        {
            "added": count_exprs["rows_before"] == 0,
            "expired": count_exprs["rows_after"] == 0,
            "unchanged": count_exprs["rows_added"] + count_exprs["rows_removed"] == 0,
        },
        default="changed",
    )
    return row_counts_df.groupBy(key).agg(
        change_type.alias("change_type"),
        *(expr.alias(name) for name, expr in count_exprs.items()),
    )


def rows_to_upload(after_df: DataFrame, changes_df: DataFrame, key: str) -> DataFrame:
    """Return all current rows for added or changed keys."""
    changed_keys_df = changes_df.filter("change_type IN ('added', 'changed')")
    candidates_df, _ = split_candidates(after_df, key, changed_keys_df.select(key))
    return referenced_rows(candidates_df, changed_keys_df, key, null_safe=True)


def store_run_changes(previous_run: StagedRun, current_run: StagedRun) -> DataFrame:
    """Diff two published runs by key, for every table in the current run.

    Each table's diff and rows to upload are written under the current run as
    ``changes/<table>`` and ``upload/<table>``.
    """
    previous_tables = previous_run.tables()
    current_tables = current_run.tables()

    def store_table_changes(name: str) -> DataFrame:
        key = DELIVERABLES[name].key
        before_df = previous_tables.get(name, current_tables[name].filter("false"))
        changes_df = _store_changes(name, before_df, current_tables[name], current_run)
        id_cols = F.lit(name).alias("table_name"), to_text(key).alias("external_key")
        return changes_df.select(*id_cols, *changes_df.columns[1:])

    return union_tables(
        run_concurrently(current_run.spark, store_table_changes, current_tables)
    )


def store_order_changes(sources: Sources, config: RunConfig, target: str) -> DataFrame:
    """Stage only the run's orders and diff them against the previous day's stored orders.

    The baseline is that day's published orders or this job's own snapshot, provided it was staged
    with the same settings from the data loaded by the end of that day. Otherwise it is restaged.
    Writes the same outputs as ``store_run_changes`` and does not modify any daily run's tables.
    """
    spark, name = sources.spark, "stage_orders"
    previous_config = config.days_earlier(1)
    current_config = config.days_earlier(0)

    def read_or_stage_orders(run_config: RunConfig) -> DataFrame:
        run = StagedRun(spark, target, run_config.run_date)
        if run_config is previous_config:
            snapshot = run.stored(f"compared/{name}")
            if snapshot.notes().get("settings") == repr(run_config):
                return snapshot.read()
            if (published_df := run.published_with(name, run_config)) is not None:
                return published_df
        return store_deliverable(name, sources, run_config, f"{run.folder}/compared")

    before_df, after_df = run_concurrently(
        spark, read_or_stage_orders, [previous_config, current_config]
    )
    return _store_changes(
        name, before_df, after_df, StagedRun(spark, target, config.run_date)
    )


def _store_changes(
    name: str, before_df: DataFrame, after_df: DataFrame, run: StagedRun
) -> DataFrame:
    key = DELIVERABLES[name].key
    # Row IDs are regenerated on every run, so exclude them from the comparison.
    changes_df = diff_rows(before_df.drop("id"), after_df.drop("id"), key)
    changes_df = run.stored(f"changes/{name}").replace(changes_df)
    run.stored(f"upload/{name}").replace(rows_to_upload(after_df, changes_df, key))
    return changes_df
