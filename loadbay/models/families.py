"""Predict a unit's product family from its model code and configuration code."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.config import UNKNOWN
from loadbay.functions.text import null_if_in
from loadbay.models.classifier import (
    predict_from_partial_scores,
    normalise_text,
    add_partial_scores,
    train,
)
from loadbay.models.splits import assign_split, filter_training_rows
from loadbay.operators.joins import join_on, star_join
from loadbay.operators.tables import add_null_columns, project
from loadbay.plans.shipments import (
    SHIPMENT_KEY,
    get_dimension_attributes,
    deduplicate_shipments,
)
from loadbay.sources.catalog import Sources
from loadbay.sources.scratch import materialize

_PRODUCT = "fs_product_key"
_CODE = "fs_code_string_key"


def predict_families(sources: Sources) -> DataFrame:
    """Return each shipment with its known and predicted product family.

    The train/test split is by product, so the test rows measure performance on unseen products.
    """
    family = null_if_in("dep_equipment_product_family", ["", UNKNOWN])
    labelled = star_join(
        deduplicate_shipments(sources["shipments"], _PRODUCT, _CODE, "fs_model"),
        [get_dimension_attributes(sources, _PRODUCT, known_family=family)],
    )
    derived = {
        "split": assign_split(_PRODUCT, "known_family"),
        "model": normalise_text("fs_model"),
    }
    shipments = materialize(
        project(labelled, SHIPMENT_KEY, "known_family", _CODE, **derived)
    )

    # Many shipments share the same codes, so tokenise and score each code only once.
    input_columns = ["model", _CODE]
    codes = materialize(
        get_dimension_attributes(
            sources, _CODE, grams=_char_trigrams(normalise_text("lk_value"), "code")
        )
    )
    model_tokens = _char_trigrams(F.col("model"), "model")
    code_tokens = F.coalesce("grams", _char_trigrams(F.lit(""), "code"))

    def with_tokens(df: DataFrame, tokens: Column) -> DataFrame:
        return star_join(df, [codes]).withColumn("tokens", tokens).drop("grams")

    training_groups = filter_training_rows(shipments).groupBy(
        *input_columns, F.col("known_family").alias("label")
    )
    examples = materialize(training_groups.agg(F.count("*").alias("weight")))
    model = train(
        with_tokens(examples, F.concat(model_tokens, code_tokens)), overlapping=True
    )
    output_columns = (SHIPMENT_KEY, "known_family", "split")
    if model is None:
        return add_null_columns(
            shipments.select(*output_columns), {"predicted_family": "string"}
        )

    # Code pairs far outnumber distinct codes, so score model and configuration codes separately.
    tokens_by_key = {
        "model": shipments.select("model")
        .distinct()
        .withColumn("tokens", model_tokens),
        _CODE: with_tokens(shipments.select(_CODE).distinct(), code_tokens),
    }
    for key, tokens_df in tokens_by_key.items():
        scores = materialize(add_partial_scores(model, tokens_df, f"{key}_scores"))
        shipments = join_on(shipments, scores, key, null_safe=True)
    predicted = predict_from_partial_scores(
        model, *(f"{key}_scores" for key in tokens_by_key)
    )
    return project(shipments, *output_columns, predicted_family=predicted)


def _char_trigrams(code: Column, prefix: str) -> Column:
    """Return a code's distinct, prefixed character trigrams, with and without punctuation.

    The code is padded with start and end markers. The model is left to learn which trigrams
    identify a product series and which only encode sizes and options.
    """
    alphanumeric = F.regexp_replace(code, r"[^\p{L}\p{N}]+", "")
    trigram_arrays = (
        F.regexp_extract_all(
            F.concat(F.lit("^^"), variant, F.lit("$$")), F.lit("(?s)(?=(...))")
        )
        for variant in (code, alphanumeric)
    )
    trigrams = F.array_distinct(F.concat(*trigram_arrays))
    return F.transform(trigrams, lambda trigram: F.concat(F.lit(f"{prefix}:"), trigram))
