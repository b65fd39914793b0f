"""Test that models label rows as specified, beat baselines on held-out data and avoid leakage."""

from bisect import bisect_left, bisect_right
from math import isfinite
from statistics import fmean, median, mode

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from loadbay.expected import load_expected_sql
from loadbay.models import classifier, queries
from loadbay.models.families import predict_families
from loadbay.models.lead_times import predict_lead_times
from loadbay.models.markets import predict_markets
from loadbay.operators.tables import update_where
from loadbay.sources.catalog import Sources
from loadbay.sources.stored import StoredFiles
from tests.physical_plans import plans_that_scale
from tests.support import (
    assert_matches_sql,
    to_multiset,
    collect_as_dict,
    line,
    make_lookup_row,
    make_shipment,
    site,
)

OUTPUTS = {
    "vertical_market_model": ("labelled_markets", ["predicted_market", "confidence"]),
    "product_family_model": ("labelled_families", ["predicted_family"]),
    "account_match_model": ("labelled_site_pairs", ["score"]),
    "lead_time_model": ("labelled_lead_times", ["predicted_days"]),
}


def get_train_test_rows(result_df, *columns):
    rows = result_df.select("split", *columns).collect()
    return (
        [row[1:] for row in rows if row.split == split] for split in ("train", "test")
    )


def compute_gain_over_majority_baseline(result_df, label_column, prediction_column):
    train, test = get_train_test_rows(result_df, label_column, prediction_column)
    majority_label = mode(label for label, _ in train)
    assert {prediction for _, prediction in test} <= {label for label, _ in train}
    return fmean(
        (prediction == label) - (majority_label == label) for label, prediction in test
    )


@pytest.mark.parametrize("name", OUTPUTS)
def test_model_assigns_label_split_and_prediction_to_every_messy_row(
    spark, messy_dir, name
):
    sql_name, output_columns = OUTPUTS[name]
    with plans_that_scale(spark):
        result_df = getattr(queries, name)(spark, messy_dir)
    assert_matches_sql(
        result_df.drop(*output_columns), messy_dir, load_expected_sql(sql_name)
    )
    values = [
        value for row in result_df.select(output_columns).collect() for value in row
    ]
    assert values and all(isinstance(value, str) or isfinite(value) for value in values)


@pytest.mark.parametrize(
    ("key", "expected"),
    [
        (5, [(None, None), (None,), (0.5,), (None,)]),
        (1, [("Retail", 1.0), ("Fan",), (0.5,), (3.0,)]),
    ],
    ids=["no training row", "one training row"],
)
def test_models_handle_empty_or_single_row_training_set(
    spark, folder_with, key, expected
):
    entry_date = make_shipment(0, "2024-06-01")["fs_etl_load_date"]
    source_dir = folder_with(
        shipments=[
            make_shipment(1, order_info_key=key, product_key=key, shipdate_key=1)
        ],
        order_info=[line(key, "7", end_use="Retail")],
        equipment=[
            {"dep_equipment_product_key": key, "dep_equipment_product_family": "Fan"}
        ],
        lookups=[make_lookup_row("date", 1, "6/4/2024")],
        history_headers=[
            {
                "soh_header_key": 1,
                "soh_sales_order_number": "7",
                "soh_order_entry_date": entry_date,
            }
        ],
        # The email address is synthetic.
        customer_sites=[
            site(site_key, "42", email="a@x.example") for site_key in (key, 9)
        ],
    )
    for (name, (_, output_columns)), expected_row in zip(OUTPUTS.items(), expected):
        assert to_multiset(
            getattr(queries, name)(spark, source_dir), *output_columns
        ) == to_multiset([expected_row]), name


def test_market_model_learns_only_from_training_job_names(spark, medium_dir, target):
    result_df = queries.vertical_market_model(spark, medium_dir, target)
    assert (
        compute_gain_over_majority_baseline(
            result_df, "known_market", "predicted_market"
        )
        >= 0.3
    )
    assert result_df.filter("NOT confidence BETWEEN 0 AND 1").isEmpty()
    assert PipelineModel.load(StoredFiles(spark, target).current()).stages

    lines_df = Sources.from_folder(spark, medium_dir)["order_info"]
    lines_df = update_where(
        lines_df, F.expr("doi_order_info_key % 5 = 0"), doi_end_use=F.lit("Other")
    )
    uppercased_df = lines_df.withColumn(
        "doi_job_name", F.concat(F.lit(" "), F.upper("doi_job_name"))
    )
    rerun_df = predict_markets(uppercased_df, target)
    columns = ("so_number", "predicted_market")
    assert collect_as_dict(rerun_df, *columns) == collect_as_dict(result_df, *columns)


def test_family_model_generalizes_to_unseen_products_and_ignores_case_and_padding(
    spark, medium_dir
):
    sources = Sources.from_folder(spark, medium_dir)
    result_df = predict_families(sources)
    assert (
        compute_gain_over_majority_baseline(
            result_df, "known_family", "predicted_family"
        )
        >= 0.4
    )

    padded_df = sources["shipments"].withColumn(
        "fs_model", F.concat(F.lit(" "), F.lower("fs_model"))
    )
    rerun_df = predict_families(sources.with_tables(shipments=padded_df))
    assert to_multiset(rerun_df) == to_multiset(result_df)


def in_single_letters(code):
    return F.regexp_replace(code, "([A-Z])", "$1.")


def in_digits(code):
    return F.array_join(
        F.transform(F.split(code, ""), lambda c: F.ascii(c).cast("string")), ""
    )


@pytest.mark.parametrize("respell", [in_single_letters, in_digits])
def test_family_model_learns_from_single_letter_and_numeric_tokens(
    spark, medium_dir, respell
):
    sources = Sources.from_folder(spark, medium_dir)
    null_key = F.lit(None).cast("long")
    shipments_df = sources["shipments"].withColumns(
        {
            "fs_model": respell(F.upper(F.trim("fs_model"))),
            "fs_code_string_key": null_key,
        }
    )
    result_df = predict_families(sources.with_tables(shipments=shipments_df))
    assert (
        compute_gain_over_majority_baseline(
            result_df, "known_family", "predicted_family"
        )
        >= 0.4
    )


def test_train_raises_on_too_many_labels(spark):
    train_df = spark.range(300).selectExpr(
        "array('a') tokens", "string(id) label", "1 weight"
    )
    with pytest.raises(ValueError, match="300 labels"):
        classifier.train(train_df)


def test_account_match_model_ranks_matches_above_non_matches(spark, medium_dir):
    _, test = get_train_test_rows(
        queries.account_match_model(spark, medium_dir), "same_customer", "score"
    )
    negative_scores = sorted(score for is_match, score in test if not is_match)
    doubled_ranks = [
        bisect_left(negative_scores, s) + bisect_right(negative_scores, s)
        for is_match, s in test
        if is_match
    ]
    assert fmean(doubled_ranks) / (2 * len(negative_scores)) >= 0.8
    assert all(0 <= score <= 1 for _, score in test)


def test_lead_time_model_beats_median_baseline_without_label_leakage(spark, medium_dir):
    sources = Sources.from_folder(spark, medium_dir)
    result_df = predict_lead_times(sources)
    train, test = get_train_test_rows(
        result_df, "actual_days", "predicted_days", "so_number"
    )
    median_days = median(actual for actual, *_ in train)
    mae = fmean(abs(actual - predicted) for actual, predicted, _ in test)
    assert mae <= 0.75 * fmean(abs(actual - median_days) for actual, *_ in test)

    is_test = (
        F.col("soh_order_number")
        .cast("string")
        .isin([order_number for *_, order_number in test])
    )
    shifted_date = F.col("soh_entered_date") - F.expr("INTERVAL 500 DAYS")
    headers_df = update_where(
        sources["live_headers"], is_test, soh_entered_date=shifted_date
    )
    rerun_df = predict_lead_times(sources.with_tables(live_headers=headers_df))
    columns = ("so_number", "predicted_days")
    assert collect_as_dict(rerun_df, *columns) == pytest.approx(
        collect_as_dict(result_df, *columns), abs=1e-6
    )


def test_prediction_from_partial_scores_matches_full_classification(spark):
    tokens_expr = "array(concat('a', id % 5), concat('b', id % 7)) AS tokens"
    train_df = spark.range(0, 35, 1, 1).selectExpr(
        "id",
        tokens_expr,
        "string(int(sqrt(id % 5 + id % 7))) AS label",
        "1 + id % 2 AS weight",
    )
    model = classifier.train(train_df, overlapping=True)
    tokens_df = train_df.select("id", "tokens")
    scored_df = tokens_df.withColumnRenamed("tokens", "both")
    for position, score_column in enumerate(["one", "other"], start=1):
        single_token_df = scored_df.withColumn("tokens", F.slice("both", position, 1))
        scored_df = classifier.add_partial_scores(model, single_token_df, score_column)
    expected = collect_as_dict(classifier.classify(model, tokens_df), "id", "predicted")
    assert (
        collect_as_dict(
            scored_df,
            "id",
            classifier.predict_from_partial_scores(model, "one", "other"),
        )
        == expected
    )
    assert len(set(expected.values())) > 2
