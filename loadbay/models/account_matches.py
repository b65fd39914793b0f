"""Predict whether two sites that share a phone number or email belong to the same customer."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.functions.contacts import mailbox, phone_digits
from loadbay.functions.text import character_grams, jaccard
from loadbay.matching.customers import contact_points, filter_known_customers
from loadbay.models.classifier import normalise_text, words
from loadbay.models.splits import assign_split, filter_training_rows
from loadbay.operators.filters import filter_current_rows
from loadbay.operators.joins import join_on, referenced_rows
from loadbay.operators.tables import project
from loadbay.sources.scratch import materialize

_PAIR_KEYS = ("site_key_a", "site_key_b")


def score_site_pairs(sites: DataFrame, max_sites_per_point: int = 25) -> DataFrame:
    """Score the match probability of each pair of current sites that share a contact point.

    Customer numbers define the label and are not used as features, so a high score on a pair with
    different numbers suggests a duplicate account.

    Args:
        max_sites_per_point: Contact points shared by more sites belong to agents or are
            placeholders, and generate no candidate pairs.
    """
    sites = filter_known_customers(filter_current_rows(sites, "dcb_current_row"))
    pairs = materialize(_find_candidate_pairs(sites, max_sites_per_point))
    paired_site_keys = project(pairs, dcb_site_key=F.explode(F.array(*_PAIR_KEYS)))
    sites = referenced_rows(sites, paired_site_keys, "dcb_site_key")
    # Profiles are much larger than their source columns. Materialize so Spark knows their size.
    profiles = materialize(
        project(sites, "dcb_site_key", "dcb_customer_number", site=_site_profile())
    )
    for side in "ab":
        side_profiles = profiles.toDF(f"site_key_{side}", f"customer_{side}", side)
        pairs = join_on(pairs, side_profiles, f"site_key_{side}")
    pairs = pairs.withColumn(
        "same_customer", F.col("customer_a") == F.col("customer_b")
    )
    split = assign_split("site_key_a", "same_customer")
    pairs = materialize(
        project(
            pairs, *_PAIR_KEYS, "same_customer", split=split, evidence=_pair_features()
        )
    )

    output_columns = (*_PAIR_KEYS, "same_customer", "split")
    if filter_training_rows(pairs).select("same_customer").distinct().count() < 2:
        return project(pairs, *output_columns, score=F.lit(0.5))
    examples = pairs.withColumns(
        {
            "features": array_to_vector(F.col("evidence")),
            "label": F.col("same_customer").cast("double"),
        }
    )
    model = LogisticRegression(regParam=0.01, tol=1e-4).fit(
        filter_training_rows(examples)
    )
    score = vector_to_array(F.col("probability"))[1]
    return project(model.transform(examples), *output_columns, score=score)


def _find_candidate_pairs(sites: DataFrame, max_sites_per_point: int) -> DataFrame:
    """Return site pairs with their shared contact point count and the rarest one's frequency."""
    site_points = project(sites, site="dcb_site_key", point=F.explode(contact_points()))
    point_counts = site_points.groupBy("point").agg(F.count("*").alias("holders"))
    shared_points = join_on(
        site_points,
        point_counts.filter(F.col("holders").between(2, max_sites_per_point)),
        "point",
    )
    # Each collected list is bounded by max_sites_per_point.
    groups = shared_points.groupBy("point", "holders").agg(
        F.collect_list("site").alias("sites")
    )
    for name in _PAIR_KEYS:
        groups = groups.withColumn(name, F.explode("sites"))
    return (
        groups.filter("site_key_a < site_key_b")
        .groupBy(*_PAIR_KEYS)
        .agg(
            F.count("*").alias("shared_points"),
            F.min("holders").alias("fewest_holders"),
        )
    )


def _site_profile() -> Column:
    """Build a struct of a site's exact-match values and hashed trigrams for fuzzy matching."""
    name = words(normalise_text("dcb_customer_name"))
    street = words(normalise_text("dcb_address_line1"))
    exact_values = F.array(
        F.get(name, 0),
        phone_digits("dcb_phone"),
        mailbox("dcb_email"),
        F.substring_index(mailbox("dcb_email"), "@", -1),
        normalise_text("dcb_postal_code"),
        normalise_text("dcb_city"),
        normalise_text("dcb_state_province_code"),
        normalise_text("dcb_source_orig"),
    )
    trigram_arrays = (
        character_grams(F.array_join(tokens, " "), 3) for tokens in (name, street)
    )
    hashed = F.array(
        *(
            F.transform(trigrams, lambda trigram: F.xxhash64(trigram))
            for trigrams in trigram_arrays
        )
    )
    return F.struct(exact_values.alias("values"), hashed.alias("grams"))


def _pair_features() -> Column:
    """Build the feature array for the site profiles ``a`` and ``b``."""

    def exact_match(left: Column, right: Column) -> Column:
        return F.when((left == right) & (left != ""), 1.0).otherwise(0.0)

    similarities = F.zip_with("a.grams", "b.grams", jaccard)
    return F.concat(
        F.zip_with("a.values", "b.values", exact_match),
        similarities,
        F.transform(similarities, lambda similarity: (similarity == 1).cast("double")),
        F.array(F.col("shared_points").cast("double"), F.log("fewest_holders")),
    )
