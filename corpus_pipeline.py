"""Five-stage pipeline that turns raw documents into a training mix.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
Its result is checkpointed as Parquet in the shared directory, so losing an executor recomputes at
most part of one stage.

Every stage except the last preserves its input columns, including extra ones, and every stage
returns an empty DataFrame for empty input. The first stage drops rows with null or blank text or a
missing id, and deduplicates by id. Each operator documents how it handles such rows when used alone.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.llm.corpus import settle
from loadbay.llm.decontamination import drop_contaminated
from loadbay.llm.jaccard_join import drop_near_duplicates
from loadbay.llm.pii import redact_pii
from loadbay.llm.quality import apply_quality_rules
from loadbay.llm.queries import read_table, training_mix
from loadbay.session import build_session


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate and drop short, repetitive and boilerplate-heavy documents."""
    return _recompute_n_chars(apply_quality_rules(docs, host="source"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (Jaccard similarity >= 0.8 on five-word shingles), keeping the first."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram of a benchmark item, or a whole shorter item."""
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), window_words=10
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII, such as emails, addresses, and card and phone numbers, with placeholders."""
    return _recompute_n_chars(redact_pii(docs))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per occurrence of a document in the mix, with ``epoch`` and ``position``."""
    return training_mix(docs).documents()


STAGES = [
    ("quality_rules", keep_quality),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("pii", mask_personal_data),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from the ``documents`` table. Callers should sort by ``position``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Write the training mix of a corpus as Parquet files, in order."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "corpus", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("target", help="new folder to write to")
    args = parser.parse_args(argv)
    mixed_docs = run(build_session("corpus-pipeline"), args.corpus)
    mixed_docs.orderBy("position").write.parquet(args.target)


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


if __name__ == "__main__":
    main()
