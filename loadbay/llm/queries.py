"""Predefined jobs for the text operators, each taking a Spark session and a data directory.

Jobs return counts and digests instead of full text, so results are cheap to store and compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.llm.decontamination import find_contamination
from loadbay.llm.jaccard_join import find_similarity_components
from loadbay.llm.language_id import train_language_profiles
from loadbay.llm.language_model import train_class_model
from loadbay.llm.mixing import Mixture, mix_sources
from loadbay.llm.pii import find_pii
from loadbay.llm.quality import evaluate_quality
from loadbay.llm.substring_dedup import remove_repeated_passages
from loadbay.llm.url_filter import classify_urls

# Crawl filter rules as (host, path prefix, verdict).
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]
# PII types that get their own count column in the report.
COUNTED_KINDS = ("email", "ip", "card", "phone")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def training_mix(docs: DataFrame) -> Mixture:
    """Mix sources with cyclic weights 5, 2 and 1, a 150% word budget and at most two epochs."""
    return mix_sources(docs, weights=(5, 2, 1), budget_share=1.5, max_epochs=2)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow/block verdict and matching rule for each crawled page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    classified = classify_urls(read_table(spark, data_dir, "pages"), rules.coalesce(1))
    return classified.select("page_id", "host", "path", "rule", "verdict")


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a class-based language model trained on six of seven folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(folds=7)
    model = train_class_model(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose four-word shingles have a Jaccard similarity of at least 0.85."""
    docs = read_table(spark, data_dir, "documents")
    return find_similarity_components(docs, shingle_words=4, threshold=0.85)


def source_mix_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document adds to the mix, along with its source's target."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return (
        training_mix(docs)
        .usage()
        .select("doc_id", "size", "source_size", "target", "taken")
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans as ``kind:start:end``, without the matched values."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return find_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in COUNTED_KINDS
        ),
        F.sha2(format_spans(filter_spans(*COUNTED_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("pii")).alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by 10-grams from benchmark items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(
        docs.select("doc_id", "text"), benchmark, window_words=10
    ).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language using profiles trained on three of four folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(folds=4)
    predictions = train_language_profiles(docs.filter(~held_out)).identify(docs)
    n_spans = F.size("lang_spans").cast("long").alias("n_spans")
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", n_spans
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and pass/fail result after per-source boilerplate removal."""
    verdicts = evaluate_quality(read_table(spark, data_dir, "documents"), host="source")
    with_counts = verdicts.withColumn(
        "n_removed_lines", F.size("removed_lines").cast("long")
    )
    return with_counts.drop("removed_lines")


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 35-word passages and return each document's word counts and text digest."""
    deduped = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window_words=35
    )
    return deduped.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def _is_held_out(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds == 2
