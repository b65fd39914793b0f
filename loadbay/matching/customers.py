"""Match customers that share a phone number or email address."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.config import UNKNOWN
from loadbay.functions.contacts import mailbox, phone_digits
from loadbay.operators.components import connected_components
from loadbay.operators.joins import join_on
from loadbay.operators.tables import project


def filter_known_customers(sites: DataFrame) -> DataFrame:
    """Return the sites with a known customer number."""
    return sites.filter(F.col("dcb_customer_number") != UNKNOWN)


def contact_points() -> Column:
    """Return a site's valid phone numbers and email address, normalised and deduplicated."""
    points = F.array(
        phone_digits("dcb_phone"), phone_digits("dcb_phone2"), mailbox("dcb_email")
    )
    return F.array_distinct(F.array_compact(points))


def cluster_accounts(sites: DataFrame, max_customers_per_point: int = 10) -> DataFrame:
    """Cluster customer numbers that are transitively linked by shared contact points.

    Args:
        max_customers_per_point: Contact points shared by more customers are ignored. They belong
            to agents or are placeholders, so they do not indicate the same company.
    """
    sites = filter_known_customers(sites).withColumnRenamed(
        "dcb_customer_number", "customer_number"
    )
    customer_points = project(
        sites, "customer_number", point=F.explode(contact_points())
    ).distinct()
    point_stats = customer_points.groupBy("point").agg(
        F.count("*").alias("holders"), F.min("customer_number").alias("first_holder")
    )
    # Edges to each point's minimum customer number give the same components as all-pairs edges.
    edges = join_on(
        customer_points,
        point_stats.filter(F.col("holders").between(2, max_customers_per_point)),
        "point",
    )
    clustered = connected_components(
        sites.select("customer_number").distinct(),
        edges.select("customer_number", "first_holder"),
        name="cluster_id",
    )
    sizes = clustered.groupBy("cluster_id").agg(F.count("*").alias("cluster_size"))
    return join_on(clustered, sizes, "cluster_id")
