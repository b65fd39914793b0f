"""CRM accounts for the run's job owners and contractors, and their links to job addresses.

The staged addresses have three columns for these parties, which the main load leaves empty.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.config import UNKNOWN, RunConfig
from loadbay.functions.text import double_quotes
from loadbay.operators.aggregates import top_row_per_key
from loadbay.operators.joins import join_on
from loadbay.operators.tables import expand_rows, project
from loadbay.plans.addresses import JOB_KEY, current_jobs, job_key
from loadbay.plans.shipments import eligible_shipments
from loadbay.sources.catalog import Sources
from loadbay.sources.scratch import materialize
from loadbay.sources.stored import StoredTable

OWNER, CONTRACTOR = "owner", "contractor"
_PREFIX_BY_ROLE = {OWNER: "dj_owner_", CONTRACTOR: "dj_general_contractor_"}
_KEY_COLUMN_BY_ROLE = {OWNER: "job_owner_key", CONTRACTOR: "job_contractor_owner_key"}
_ADDRESS_FIELDS = (
    "address_line1",
    "address_line2",
    "city",
    "state_province_code",
    "postal_code",
)
_DETAIL_FIELDS = ("name", "phone", *_ADDRESS_FIELDS)


def stage_job_parties(sources: Sources, config: RunConfig, target: str) -> DataFrame:
    """Write ``<target>/party_accounts`` and ``<target>/address_parties``, and return the links.

    Parties are deduplicated across roles by case-insensitive name and postal code, keeping the
    attributes from the latest job. For each address and role, the latest job's party is primary.
    Returns one row per job address, role and party.
    """
    mentions = materialize(_extract_party_mentions(sources, config))
    valid_mentions = mentions.dropna(subset="party_key")

    candidates = valid_mentions.withColumn("is_owner", F.col("role") == OWNER)
    address_count = F.countDistinct("warehouse_id").alias("address_count")
    accounts = top_row_per_key(
        candidates, ["party_key"], [JOB_KEY, "is_owner", *_DETAIL_FIELDS], address_count
    )
    accounts = accounts.drop(JOB_KEY, "is_owner").withColumnRenamed(
        "name", "account_name"
    )
    accounts = StoredTable(sources.spark, f"{target}/party_accounts").replace(accounts)

    def get_primary_party_key(role: str) -> Column:
        is_candidate = (F.col("role") == role) & F.isnotnull("party_key")
        latest = F.max(F.when(is_candidate, F.struct(JOB_KEY, "party_key")))
        return latest["party_key"].alias(_KEY_COLUMN_BY_ROLE[role])

    primary_parties = mentions.groupBy("warehouse_id").agg(
        *map(get_primary_party_key, _KEY_COLUMN_BY_ROLE)
    )
    owners = project(
        accounts, job_owner_key="party_key", owner_account_name="account_name"
    )
    primary_parties = join_on(primary_parties, owners, "job_owner_key", "left").select(
        "warehouse_id", "owner_account_name", *_KEY_COLUMN_BY_ROLE.values()
    )
    primary_parties = StoredTable(sources.spark, f"{target}/address_parties").replace(
        primary_parties
    )

    links = valid_mentions.select("warehouse_id", "role", "party_key").distinct()
    primary_party_key = F.expr(
        f"if(role = '{OWNER}', job_owner_key, job_contractor_owner_key)"
    )
    return project(
        join_on(join_on(links, accounts, "party_key"), primary_parties, "warehouse_id"),
        *links.columns,
        "account_name",
        "phone",
        "postal_code",
        is_primary=F.col("party_key") == primary_party_key,
        address_count="address_count",
    )


def _extract_party_mentions(sources: Sources, config: RunConfig) -> DataFrame:
    """Unpivot jobs that have an address key into one row per role.

    ``party_key`` is null if the name is null, empty or a placeholder.
    """
    jobs = current_jobs(sources, eligible_shipments(sources, config))
    jobs = jobs.withColumn("warehouse_id", double_quotes(job_key())).dropna(
        subset="warehouse_id"
    )
    roles = (
        {
            "role": F.lit(role),
            **{name: F.trim(prefix + name) for name in _DETAIL_FIELDS},
        }
        for role, prefix in _PREFIX_BY_ROLE.items()
    )
    # Length-prefix the name so the key is unambiguous even if either field contains the delimiter.
    name = F.lower("name")
    postal_code = F.lower(F.coalesce("postal_code", F.lit("")))
    natural_key = F.concat_ws(":", F.length(name), name, postal_code)
    key = F.when(
        ~F.col("name").isin("", UNKNOWN),
        F.concat(F.lit("P-"), F.sha2(natural_key, 256)),
    )
    return expand_rows(jobs, roles, keep=["warehouse_id", JOB_KEY]).withColumn(
        "party_key", key
    )
