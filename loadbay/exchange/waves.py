"""Dependency-ordered upload planning: parent records are uploaded before their children.

A record is identified by its table and external key. Records whose key an upsert would reject are
quarantined, along with every record that depends on one of them or on a cycle of parent references.
"""

from collections.abc import Mapping
from graphlib import TopologicalSorter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.audits.staged import UNCHECKED_FOREIGN_KEYS, ForeignKey
from loadbay.functions.codes import first_match
from loadbay.functions.text import to_text
from loadbay.operators.hierarchy import resolve_roots
from loadbay.operators.joins import join_on, join_one_to_one
from loadbay.operators.sifting import mark_candidates, split_candidates
from loadbay.operators.tables import union_tables, project
from loadbay.plans.deliverables import DELIVERABLES, external_keys
from loadbay.session import run_concurrently
from loadbay.sources.scratch import materialize
from loadbay.sources.stored import StoredFiles

FOREIGN_KEYS = (
    *UNCHECKED_FOREIGN_KEYS.values(),
    ForeignKey("stage_orders", "billto_cust_warehouse_id", "stage_accounts"),
    ForeignKey("stage_orders", "billto_addr_warehouse_id", "stage_addresses"),
    ForeignKey("stage_orders", "job_addr_warehouse_id", "stage_addresses"),
    ForeignKey("stage_assets", "order_warehouse_id", "stage_orders"),
    ForeignKey("stage_assets", "job_address_warehouse_id", "stage_addresses"),
)
READY = "ready"
_KEY = "external_key"
# When a table is written, each of its most common waves or statuses needs a broadcast filter.
_NUM_COMMON_PARTITIONS = 3
_MAX_CONCURRENT_TABLES = 2


def plan_upload(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Return an upload plan for each deliverable, with one row per record.

    The columns are ``table_name``, ``external_key``, ``row_count``, ``parent_count``, ``status``
    and ``wave``. The status is 'bad_key' (null, empty or duplicate key), 'blocked' or 'ready'. A
    ready record's wave is its parents' maximum wave plus one; other records have a null wave. A
    foreign key with no match in its target table does not count as a parent.

    Tables are planned in topological order, so each needs one join with its parent tables. Only
    the distributor table is self-referencing, which pointer jumping resolves to any depth.
    """
    spark = next(iter(tables.values())).sparkSession
    dependencies = {
        name: {fk.target for fk in FOREIGN_KEYS if fk.table == name} for name in tables
    }
    plans: dict[str, DataFrame] = {}

    def plan_table(name: str) -> DataFrame:
        keys_df = external_keys({name: tables[name]})
        records_df = keys_df.groupBy(_KEY).agg(F.count("*").alias("row_count"))
        if not dependencies[name]:
            parents = {
                "parent_count": F.lit(0),
                "blocked": F.lit(False),
                "last_wave": F.lit(0),
            }
            records_df = records_df.withColumns(parents)
        elif name in dependencies[name]:
            records_df = materialize(records_df)
            records_df = _resolve_self_references(
                records_df, _get_references(name, tables[name], records_df)
            )
        else:
            parents = union_tables(
                plans[target] for target in sorted(dependencies[name])
            )
            records_df = materialize(records_df)
            records_df = _below(
                records_df, _get_references(name, tables[name], records_df), parents
            )
        return materialize(
            _with_status(records_df.withColumn("table_name", F.lit(name)))
        )

    sorter = TopologicalSorter(
        {name: parents - {name} for name, parents in dependencies.items()}
    )
    sorter.prepare()
    while sorter.is_active():
        ready_tables = sorter.get_ready()
        plans.update(
            zip(ready_tables, run_concurrently(spark, plan_table, ready_tables))
        )
        sorter.done(*ready_tables)
    return plans


def write_upload(tables: Mapping[str, DataFrame], path: str) -> DataFrame:
    """Write the staged rows according to ``plan_upload`` and return the plan.

    The output in ``path`` is fully replaced. It contains ``ready/<table>/wave=<n>`` and
    ``quarantine/<table>``; quarantined rows include their ``upload_status``.
    """
    spark = next(iter(tables.values())).sparkSession
    plans = plan_upload(tables)

    def write_table(name: str, folder: str) -> None:
        keyed_df = tables[name].withColumn(_KEY, to_text(DELIVERABLES[name].key))
        df = _with_upload_plan(keyed_df, plans[name]).drop(_KEY)
        is_ready = F.col("upload_status") == READY
        ready_df = df.filter(is_ready)
        quarantine_df = df.filter(~is_ready)
        ready_df.drop("upload_status").write.partitionBy("wave").parquet(
            f"{folder}/ready/{name}"
        )
        quarantine_df.drop("wave").write.parquet(f"{folder}/quarantine/{name}")

    def write_tables(folder: str) -> None:
        run_concurrently(
            spark,
            lambda name: write_table(name, folder),
            tables,
            _MAX_CONCURRENT_TABLES,
        )

    StoredFiles(spark, path).replace(write_tables)
    return union_tables(plans.values())


def _with_upload_plan(df: DataFrame, plan_df: DataFrame) -> DataFrame:
    """Add the planned ``upload_status`` and ``wave`` to each row.

    Every row has a record in the plan, so a row that is a candidate for only one output partition
    (a wave or a quarantine status) must belong to it. Only the few unresolved rows are shuffled.
    """
    partitions_df = project(plan_df, _KEY, _place=F.coalesce(to_text("wave"), "status"))
    sizes_df = (
        partitions_df.groupBy("_place").count().orderBy(F.desc("count"), "_place")
    )
    top_partitions = [
        partition for partition, _ in sizes_df.take(_NUM_COMMON_PARTITIONS)
    ]
    conditions = {
        f"_in_{partition}": F.col("_place") == partition for partition in top_partitions
    }
    marked_df = df
    for flag, condition in {
        **conditions,
        "_elsewhere": ~F.col("_place").isin(top_partitions),
    }.items():
        marked_df = mark_candidates(
            marked_df, _KEY, partitions_df.filter(condition).select(_KEY), flag
        )
    candidates = F.concat_ws(
        ",",
        *(F.when(F.col(f"_in_{partition}"), partition) for partition in top_partitions),
    )
    is_resolved = candidates.isin(top_partitions) & ~F.col("_elsewhere")
    joined_df = join_on(
        marked_df.filter(~is_resolved).select(df.columns),
        partitions_df,
        _KEY,
        null_safe=True,
    )
    resolved_df = project(marked_df.filter(is_resolved), *df.columns, _place=candidates)
    wave = F.col("_place").try_cast("int")
    status = F.when(wave.isNull(), F.col("_place")).otherwise(READY)
    assigned_df = union_tables([resolved_df, materialize(joined_df)])
    return project(assigned_df, *df.columns, upload_status=status, wave=wave)


def _has_invalid_key() -> Column:
    return F.isnull(_KEY) | (F.col(_KEY) == "") | (F.col("row_count") > 1)


def _get_references(table_name: str, df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Return each record's distinct references as a ``target`` table and a ``parent`` key."""
    fk_structs = (
        F.struct(F.lit(fk.target).alias("target"), to_text(fk.column).alias("parent"))
        for fk in FOREIGN_KEYS
        if fk.table == table_name
    )
    keyed_df = df.withColumn(_KEY, to_text(DELIVERABLES[table_name].key))
    refs_df = keyed_df.select(
        _KEY, F.inline(F.array_distinct(F.array(*fk_structs)))
    ).filter("parent != ''")
    duplicates_df, unique_df = split_candidates(
        refs_df, _KEY, records_df.filter("row_count > 1").select(_KEY)
    )
    return union_tables([duplicates_df.distinct(), unique_df])


def _below(
    records_df: DataFrame, refs_df: DataFrame, parents_df: DataFrame
) -> DataFrame:
    """Add ``parent_count``, ``blocked`` and ``last_wave`` from each record's planned parents."""
    parents_df = parents_df.select("table_name", _KEY, "status", "wave")
    matched_df = join_on(refs_df, parents_df, {"target": "table_name", "parent": _KEY})
    parent_summary_df = matched_df.groupBy(_KEY).agg(
        F.count("*").alias("parent_count"),
        F.bool_or(F.col("status") != READY).alias("blocked"),
        F.max("wave").alias("last_wave"),
    )
    return join_on(records_df, parent_summary_df, _KEY, "left", null_safe=True)


def _resolve_self_references(records_df: DataFrame, refs_df: DataFrame) -> DataFrame:
    """Add the same columns as ``_below`` for a table whose only foreign key references itself.

    A valid record has one row and therefore at most one parent. An ancestor chain that hits an
    invalid key stops there and never reaches a root, just like a chain that enters a cycle.
    """
    matched_df = join_on(refs_df, records_df.select(_KEY), {"parent": _KEY})
    parents_df = matched_df.groupBy(_KEY).agg(
        F.count("*").alias("parent_count"), F.max("parent").alias("parent")
    )
    records_df = materialize(
        join_on(records_df, parents_df, _KEY, "left", null_safe=True)
    )
    is_traversable = ~_has_invalid_key() & ~F.equal_null("parent", _KEY)
    nodes_df = project(
        records_df, node=_KEY, parent=F.when(is_traversable, F.coalesce("parent", _KEY))
    )
    hierarchy_df = resolve_roots(nodes_df.dropna(subset="node"))
    hierarchy_df = project(
        hierarchy_df, "node", blocked=F.col("status") != "rooted", last_wave="depth"
    )
    return join_one_to_one(records_df, hierarchy_df, {_KEY: "node"}, "left")


def _with_status(records_df: DataFrame) -> DataFrame:
    status = first_match(
        {"bad_key": _has_invalid_key(), "blocked": F.col("blocked")}, default=READY
    )
    return project(
        records_df,
        "table_name",
        _KEY,
        "row_count",
        parent_count=F.coalesce("parent_count", F.lit(0)).cast("long"),
        status=status,
        wave=F.when(status == READY, F.coalesce("last_wave", F.lit(0)) + 1),
    )
