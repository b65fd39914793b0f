"""Detect duplicate contacts, job addresses and units."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.config import UNKNOWN
from loadbay.functions.contacts import mailbox
from loadbay.functions.text import character_grams, null_if_in
from loadbay.operators.joins import join_on
from loadbay.operators.ordering import with_previous
from loadbay.operators.similarity import similar_pairs
from loadbay.operators.tables import project
from loadbay.plans.accounts import BILLTO_KEY
from loadbay.plans.addresses import JOB_KEY, current_jobs
from loadbay.plans.shipments import LOAD_TIME, SHIPMENT_KEY, filter_equipment_movements
from loadbay.sources.catalog import Sources
from loadbay.sources.scratch import materialize

_GRAM_LENGTH = 3


def find_duplicate_contacts(contacts: DataFrame) -> DataFrame:
    """Find staged contacts that share an email, and pick a survivor: active first, then min id."""
    email_contacts = (
        project(
            contacts,
            email=mailbox("per_email"),
            warehouse_id="warehouse_id",
            status="status",
        )
        .dropna()
        .groupBy("email", "warehouse_id")
        .agg(F.bool_or(F.col("status") == "Active").alias("is_active"))
    )
    min_active_id = F.min(F.when(F.col("is_active"), F.col("warehouse_id")))
    email_stats = email_contacts.groupBy("email").agg(
        F.count("*").alias("contact_count"),
        F.coalesce(min_active_id, F.min("warehouse_id")).alias("kept_warehouse_id"),
    )
    return join_on(
        email_contacts, email_stats.filter("contact_count > 1"), "email"
    ).select("email", "warehouse_id", "contact_count", "is_active", "kept_warehouse_id")


def find_duplicate_serials(shipments: DataFrame) -> DataFrame:
    """Find repeat shipments of a serial number with no return in between."""
    serial = null_if_in(F.upper(F.trim("fs_serial_number")), ["", UNKNOWN.upper()])
    movements = project(
        filter_equipment_movements(shipments),
        SHIPMENT_KEY,
        LOAD_TIME,
        BILLTO_KEY,
        "fs_returned",
        serial_number=serial,
    ).dropna(subset=[LOAD_TIME, "serial_number"])
    # Nearly every unit ships once, so only sort the serial numbers with multiple shipments.
    shipped_by_serial = movements.filter("fs_returned = 0").groupBy("serial_number")
    reshipped = shipped_by_serial.agg(
        (F.min(SHIPMENT_KEY) < F.max(SHIPMENT_KEY)).alias("again")
    ).filter("again")
    candidates = materialize(
        join_on(movements, reshipped, "serial_number", "left_semi").distinct()
    )

    ordered = with_previous(
        candidates,
        keys=["serial_number"],
        order_by=[LOAD_TIME, SHIPMENT_KEY],
        columns=[SHIPMENT_KEY, BILLTO_KEY, "fs_returned"],
    )
    previous = F.col("previous")
    return project(
        ordered.filter("fs_returned = 0 AND previous.fs_returned = 0"),
        SHIPMENT_KEY,
        "serial_number",
        previous_shipments_key=previous[SHIPMENT_KEY],
        same_billto=F.coalesce(previous[BILLTO_KEY] == F.col(BILLTO_KEY), F.lit(False)),
    )


def find_similar_job_addresses(sources: Sources, threshold: float = 0.7) -> DataFrame:
    """Find near-duplicate pairs of current job addresses by alphanumeric trigram similarity.

    Jobs with the same normalised address are deduplicated and identified by their minimum key.
    """
    jobs = current_jobs(sources).dropna(subset="dj_job_address_line1")
    raw_address = F.concat_ws(
        "", "dj_job_address_line1", "dj_job_city", "dj_job_postal_code"
    )
    normalised_address = F.lower(F.regexp_replace(raw_address, "[^A-Za-z0-9]", ""))
    addresses = jobs.groupBy(normalised_address.alias("text")).agg(
        F.min(JOB_KEY).alias("id")
    )
    eligible_addresses = addresses.filter(F.length("text") >= _GRAM_LENGTH)
    # Parse each alphanumeric trigram as a base-36 integer to get collision-free tokens.
    trigrams = character_grams("text", _GRAM_LENGTH)
    tokens = F.transform(trigrams, lambda trigram: F.conv(trigram, 36, 10).cast("int"))
    token_sets = project(eligible_addresses, "id", tokens=tokens)
    return similar_pairs(token_sets, threshold).toDF(
        "job_key_a", "job_key_b", "similarity"
    )
