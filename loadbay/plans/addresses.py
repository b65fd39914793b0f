"""CRM billing and installation addresses for a run's shipments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.config import RunConfig
from loadbay.functions.comparison import normalize_text
from loadbay.functions.keys import LINKED_ID_WIDTH, job_address_key
from loadbay.functions.text import QUOTE, double_quotes, remove_token, to_text
from loadbay.operators.aggregates import distinct_rows
from loadbay.operators.filters import filter_current_rows
from loadbay.operators.identity import add_identity
from loadbay.operators.joins import lookup, resolve_reference
from loadbay.operators.tables import (
    add_null_columns,
    union_tables,
    escape_text,
    project,
)
from loadbay.plans.accounts import current_sites, source_system_code
from loadbay.plans.shipments import (
    get_dimension,
    deduplicate_shipments,
    eligible_shipments,
)
from loadbay.sources.catalog import Sources

JOB_KEY = "fs_job_key"
# Values of the equipment_address column.
BILLING, INSTALLATION = "0", "1"
# Job address columns, in the order they are concatenated to form the address key.
JOB_ADDRESS_PARTS = {
    "address_1": "dj_job_address_line1",
    "address_2": "dj_job_address_line2",
    "city": "dj_job_city",
    "county": "dj_job_county",
    "state": "dj_job_state_province_code",
    "country": "dj_job_country_code",
    "postal_code": "dj_job_postal_code",
}
_JOB_FIELDS = (
    "address_1",
    "address_2",
    "postal_code",
    "city",
    "county",
    "state",
    "country",
)


def job_key() -> Column:
    """Build the job site address key, leaving quotes unescaped."""
    return job_address_key(list(JOB_ADDRESS_PARTS.values()))


def current_jobs(sources: Sources, shipments: DataFrame | None = None) -> DataFrame:
    """Return the current job sites, optionally limited to those referenced by ``shipments``."""
    return filter_current_rows(
        get_dimension(sources, JOB_KEY, shipments), "dj_current_row"
    )


def billto_addresses(
    sources: Sources, config: RunConfig, sites: DataFrame | None = None
) -> DataFrame:
    """Return billing addresses for the run's accounts, escaped but not trimmed or uppercased."""
    if sites is None:
        sites = current_sites(sources, eligible_shipments(sources, config))
    addresses = project(
        sites,
        address_key=to_text("dcb_address_key"),
        warehouse_id=to_text("dcb_address_key"),
        source_system=source_system_code("dcb_source_orig", config),
        **{f"address_{line}": f"dcb_address_line{line}" for line in (1, 2, 3, 4)},
        postal_code="dcb_postal_code",
        city="dcb_city",
        county="dcb_county",
        state="dcb_state_province_code",
        country="dcb_country_code",
        customer_number="dcb_customer_number",
        entity_warehouse_key=to_text("dcb_customer_number", LINKED_ID_WIDTH),
        is_primary_bill_to=to_text("dcb_is_primary_billto"),
        equipment_address=F.lit(BILLING),
    )
    return distinct_rows(escape_text(addresses), config.comparison)


def job_addresses(
    sources: Sources, config: RunConfig, jobs: DataFrame | None = None
) -> DataFrame:
    """Return installation addresses, trimmed, uppercased and escaped. The key preserves case."""
    if jobs is None:
        jobs = current_jobs(sources, eligible_shipments(sources, config))
    addresses = project(
        jobs,
        warehouse_id=job_key(),
        source_system=source_system_code("dj_source", config),
        **{name: F.upper(F.trim(JOB_ADDRESS_PARTS[name])) for name in _JOB_FIELDS},
        equipment_address=F.lit(INSTALLATION),
    )
    return distinct_rows(escape_text(addresses), config.comparison)


def address_rows(
    sources: Sources,
    config: RunConfig,
    sites: DataFrame | None = None,
    jobs: DataFrame | None = None,
) -> DataFrame:
    """Union the run's billing and installation addresses, without assigning IDs.

    Args:
        sites: Precomputed ``current_sites`` for the run's shipments, if available.
        jobs: Precomputed ``current_jobs`` for the run's shipments, if available.
    """
    billing_addresses = billto_addresses(sources, config, sites)
    return union_tables([billing_addresses, job_addresses(sources, config, jobs)])


def assign_address_ids(addresses: DataFrame, start: int = 1) -> DataFrame:
    """Add a sequential ``id``, numbering billing addresses before installation addresses."""
    return add_identity(
        addresses, start=start, last=F.col("equipment_address") == INSTALLATION
    )


def finish_addresses(addresses: DataFrame) -> DataFrame:
    """Assign address IDs and add three null owner columns that are populated in the CRM."""
    owner_column, *job_owner_columns = (
        "owner_account_name",
        "job_owner_key",
        "job_contractor_owner_key",
    )
    null_column_types = dict.fromkeys([owner_column, *job_owner_columns], "string")
    result = add_null_columns(assign_address_ids(addresses), null_column_types)
    return result.select(*addresses.columns, owner_column, "id", *job_owner_columns)


def deduplicate_job_addresses(addresses: DataFrame) -> DataFrame:
    """Deduplicate job addresses, ignoring case and trailing spaces, and count the variants."""
    group_columns = ("warehouse_id", "source_system", *_JOB_FIELDS)
    normalized = project(
        addresses,
        spelling="warehouse_id",
        **{name: normalize_text(name) for name in group_columns},
    )
    return normalized.groupBy(*group_columns).agg(
        F.count("*").alias("variant_count"),
        F.min("spelling").alias("kept_warehouse_id"),
    )


def job_references(sources: Sources, config: RunConfig) -> DataFrame:
    """Resolve each eligible shipment's job address using all three join key variants.

    Addresses store the key with quotes doubled, while orders join on the raw key and assets strip
    the quotes. The result shows which links ``RunConfig.consistent_job_keys`` would add or correct.
    """
    shipments = eligible_shipments(sources, config)
    addresses = job_addresses(sources, config)
    key_variants = {
        "consistent_reference": double_quotes("job_key"),
        "raw_reference": F.col("job_key"),
        "stripped_reference": remove_token("job_key", QUOTE),
    }
    jobs = project(
        get_dimension(sources, JOB_KEY, shipments), JOB_KEY, job_key=job_key()
    )
    jobs = jobs.withColumns(key_variants)
    for key_column in key_variants:
        jobs = resolve_reference(
            jobs, key_column, addresses, "warehouse_id", compare=config.comparison
        )
    return lookup(deduplicate_shipments(shipments, JOB_KEY), jobs, JOB_KEY).drop(
        JOB_KEY
    )
