"""Predict the days from order entry to first shipment, based on the order's contents."""

from pyspark.ml import Pipeline
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.analytics.shipments import (
    compute_order_lead_times,
    join_shipments_to_orders,
)
from loadbay.config import UNKNOWN
from loadbay.functions.text import null_if_in, to_text
from loadbay.models.splits import assign_split, filter_training_rows
from loadbay.operators.joins import join_on, star_join
from loadbay.operators.tables import project
from loadbay.plans.shipments import (
    get_dimension_attributes,
    order_numbers,
    sales_offices,
    total_quantity,
)
from loadbay.sources.catalog import Sources
from loadbay.sources.scratch import materialize

# Features are hashed, so none are dropped regardless of cardinality.
_NUM_HASH_FEATURES = 2**15


def predict_lead_times(sources: Sources) -> DataFrame:
    """Return each shipped order's actual and predicted lead time. No date is used as a feature."""
    actuals = project(
        compute_order_lead_times(sources), "so_number", actual_days="days_to_first"
    )
    first_line = F.min("fs_order_info_key").alias("first_line")
    first_lines = order_numbers(sources).groupBy("so_number").agg(first_line)
    order_features = materialize(
        join_on(_build_order_features(sources), first_lines, "so_number")
    )
    orders = join_on(actuals, order_features, "so_number")
    orders = orders.withColumn("split", assign_split("first_line", "actual_days"))
    # Sort so that the solver's floating-point summation order is deterministic.
    orders = materialize(orders.sortWithinPartitions("so_number"))

    output_columns = ("so_number", "actual_days", "split")
    training = filter_training_rows(orders)
    min_days, max_days = training.agg(
        F.min("actual_days"), F.max("actual_days")
    ).first()
    if min_days == max_days:
        return project(
            orders, *output_columns, predicted_days=F.lit(min_days).cast("double")
        )
    # Huber loss is robust to outliers such as a mistyped year, so labels need no cleaning.
    regression = LinearRegression(
        labelCol="actual_days",
        loss="huber",
        regParam=1e-4,
        standardization=False,
        maxIter=60,
    )
    hashing = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=_NUM_HASH_FEATURES
    )
    model = Pipeline(stages=[hashing, regression]).fit(training)
    return project(
        model.transform(orders), *output_columns, predicted_days="prediction"
    )


def _build_order_features(sources: Sources) -> DataFrame:
    """Build order features: size, all families, offices and systems, and the main one of each."""
    shipments = join_shipments_to_orders(
        sources,
        "fs_product_key",
        "fs_sales_channel_office_key",
        "fs_fact_source",
        "fs_quantity",
    )
    family = null_if_in("dep_equipment_product_family", ["", UNKNOWN])
    products = get_dimension_attributes(sources, "fs_product_key", family=family)
    shipment_groups = (
        star_join(shipments, [products, sales_offices(sources)])
        .groupBy("so_number", "family", "sales_office_number", "fs_fact_source")
        .agg(F.count("*").alias("shipments"), total_quantity().alias("quantity"))
    )

    def format_feature(name: str, value: Column | str) -> Column:
        return F.concat_ws("=", F.lit(name), to_text(value))

    def get_largest_group_value(name: str) -> Column:
        return F.max(F.when(F.isnotnull(name), F.struct("shipments", name)))[name]

    main_features = F.array(
        format_feature("main family", get_largest_group_value("family")),
        format_feature("office", get_largest_group_value("sales_office_number")),
        format_feature("system", get_largest_group_value("fs_fact_source")),
        format_feature("size", F.floor(F.log2(F.sum("quantity")))),
    )
    columns = ("family", "sales_office_number", "fs_fact_source")
    features = F.concat(
        main_features, *(F.collect_set(format_feature(name, name)) for name in columns)
    )
    return shipment_groups.groupBy("so_number").agg(features.alias("traits"))
