"""Predict an order's vertical market from its job name."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.config import UNKNOWN
from loadbay.functions.text import null_if_in
from loadbay.models.classifier import classify, normalise_text, train, words
from loadbay.models.splits import assign_split, filter_training_rows
from loadbay.operators.tables import project
from loadbay.sources.scratch import materialize
from loadbay.sources.stored import StoredFiles


def predict_markets(order_info: DataFrame, model_path: str) -> DataFrame:
    """Return each order with its known and predicted market, based on its first order line.

    The model is saved to ``model_path`` and the orders are scored with the saved copy, so later
    jobs that load it get the same predictions.
    """
    line = F.struct("doi_order_info_key", "doi_job_name", "doi_end_use")
    first_lines = (
        order_info.dropna(subset="doi_sales_order_number")
        .groupBy(F.col("doi_sales_order_number").alias("so_number"))
        .agg(F.min(line).alias("line"))
        .withColumn("known_market", null_if_in("line.doi_end_use", ["", UNKNOWN]))
    )
    orders = materialize(
        project(
            first_lines,
            "so_number",
            "known_market",
            split=assign_split("line.doi_order_info_key", "known_market"),
            tokens=words(normalise_text("line.doi_job_name")),
        )
    )
    model = train(
        project(
            filter_training_rows(orders),
            "tokens",
            label="known_market",
            weight=F.lit(1),
        )
    )
    if model is not None:
        saved_path = StoredFiles(order_info.sparkSession, model_path).replace(
            model.save
        )
        model = PipelineModel.load(saved_path)
    return classify(model, orders).withColumnRenamed("predicted", "predicted_market")
