"""Entry points that train each model on a directory of source tables and return predictions."""

from pyspark.sql import DataFrame, SparkSession

from loadbay.models.account_matches import score_site_pairs
from loadbay.models.families import predict_families
from loadbay.models.lead_times import predict_lead_times
from loadbay.models.markets import predict_markets
from loadbay.sources.catalog import Sources
from loadbay.sources.scratch import new_scratch_path


def vertical_market_model(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Predict an order's vertical market from its job name to impute missing markets."""
    order_info = Sources.from_folder(spark, data_dir)["order_info"]
    return predict_markets(
        order_info, target or new_scratch_path(spark, "market-model")
    )


def product_family_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the product family from a unit's codes to classify units of unknown products."""
    return predict_families(Sources.from_folder(spark, data_dir))


def account_match_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score site pairs that share a phone number or email to rank likely duplicate customers."""
    return score_site_pairs(Sources.from_folder(spark, data_dir)["customer_sites"])


def lead_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the days from order entry to first shipment, for use where a date is missing."""
    return predict_lead_times(Sources.from_folder(spark, data_dir))
