"""Duplicate detection queries over a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from loadbay.config import DEFAULT_RUN, RunConfig
from loadbay.matching import customers, duplicates
from loadbay.plans.channels import channel_contacts
from loadbay.sources.catalog import Sources


def account_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer numbers linked by shared phone numbers or email addresses."""
    return customers.cluster_accounts(
        Sources.from_folder(spark, data_dir)["customer_sites"]
    )


def duplicate_contacts(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Find staged contacts that share an email address, and identify the surviving record."""
    contacts = channel_contacts(Sources.from_folder(spark, data_dir), config)
    return duplicates.find_duplicate_contacts(contacts)


def duplicate_serials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the serial numbers that were shipped again without a return in between."""
    return duplicates.find_duplicate_serials(
        Sources.from_folder(spark, data_dir)["shipments"]
    )


def similar_job_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of job addresses that are likely spelling variants of the same address."""
    return duplicates.find_similar_job_addresses(Sources.from_folder(spark, data_dir))
