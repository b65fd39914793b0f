"""File exports for the CRM loader."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadbay.operators.joins import lookup
from loadbay.operators.tables import unescape_text
from loadbay.plans.daily import StagedRun
from loadbay.plans.orders import UNESCAPED_COLUMNS
from loadbay.session import run_concurrently
from loadbay.sources.delimited import write_csv
from loadbay.sources.stored import StoredFiles

_ORDER_KEY = "order_warehouse_id"
_BATCHES_PER_BUCKET = 32
# Deliverables staged with escaped (doubled) quotes, mapped to the columns exempt from escaping.
_ESCAPED_TABLES = {
    "stage_addresses": (),
    "stage_orders": UNESCAPED_COLUMNS,
    "stage_assets": (),
}


def export_csv(table_name: str, df: DataFrame, target: str) -> str:
    """Overwrite a deliverable's CSV export in ``target`` and return the output folder.

    The CSV writer escapes quotes by doubling them, but some tables are staged already escaped.
    Those are unescaped first, so each original quote is escaped exactly once in the output.
    """
    if table_name in _ESCAPED_TABLES:
        df = unescape_text(df, except_for=_ESCAPED_TABLES[table_name])
    return StoredFiles(df.sparkSession, target).replace(
        lambda folder: write_csv(df, folder)
    )


def export_run(run: StagedRun, target: str) -> dict[str, str]:
    """Export every table of a published run and return the output folders by table name."""
    tables = run.tables()

    def export_table(name: str) -> str:
        return export_csv(name, tables[name], f"{target}/{name}")

    return dict(zip(tables, run_concurrently(run.spark, export_table, tables)))


def build_order_documents(assets_df: DataFrame) -> DataFrame:
    """Return one row per order with the serial numbers and tags of all its staged assets.

    A document lists every serial number of its order, so the largest order must fit into one row.
    Only these two short fields are collected; ``build_order_batches`` has no such limit.
    """
    return (
        assets_df.dropna(subset=_ORDER_KEY)
        .groupBy(_ORDER_KEY)
        .agg(
            F.count("*").alias("asset_count"),
            F.min("ship_date").alias("first_ship_date"),
            F.max("ship_date").alias("last_ship_date"),
            F.sort_array(F.collect_list("serial_number")).alias("serial_numbers"),
            F.sort_array(F.collect_set("tag")).alias("tags"),
        )
    )


def build_order_batches(assets_df: DataFrame, batch_size: int) -> DataFrame:
    """Nest each order's full asset rows into numbered batches of at most ``batch_size``.

    An order within ``batch_size`` gets one batch. To handle skew, large orders are salted into hash
    buckets of a few dozen batches each. Buckets are batched in parallel, so no task holds or sorts
    the whole order. Batch numbers of salted orders can have gaps.
    """
    assets_df = assets_df.dropna(subset=_ORDER_KEY)
    num_buckets = F.ceil(F.count("*") / (batch_size * _BATCHES_PER_BUCKET)).alias(
        "piles"
    )
    large_orders_df = assets_df.groupBy(_ORDER_KEY).agg(num_buckets).filter("piles > 1")
    salted_df = lookup(assets_df, large_orders_df, _ORDER_KEY).fillna({"piles": 1})
    salted_df = salted_df.withColumn(
        "pile", F.pmod(F.xxhash64("shipments_key"), "piles")
    )
    row_index = (
        F.row_number().over(
            Window.partitionBy(_ORDER_KEY, "pile").orderBy("shipments_key")
        )
        - 1
    )
    batch_number = F.floor(row_index / batch_size) * F.col("piles") + F.col("pile") + 1
    nested_assets = F.sort_array(
        F.collect_list(F.struct(*assets_df.drop(_ORDER_KEY).columns))
    )
    return (
        salted_df.withColumn("batch", batch_number)
        .groupBy(_ORDER_KEY, "pile", "batch")
        .agg(F.count("*").alias("asset_count"), nested_assets.alias("assets"))
        .drop("pile")
    )


def export_documents(
    documents_df: DataFrame, assets_df: DataFrame, target: str
) -> DataFrame:
    """Overwrite the JSON documents in ``<target>/orders`` and read them back.

    Assets with a null order key are written to ``<target>/assets_without_order``.
    """
    spark = assets_df.sparkSession
    orphans_df = assets_df.filter(F.isnull(_ORDER_KEY))
    StoredFiles(spark, f"{target}/assets_without_order").replace(orphans_df.write.json)
    writer = documents_df.write.option("ignoreNullFields", False)
    folder = StoredFiles(spark, f"{target}/orders").replace(writer.json)
    return (
        spark.read.schema(documents_df.schema).option("mode", "FAILFAST").json(folder)
    )
