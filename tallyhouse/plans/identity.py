"""Identity resolution for customer ids that share email addresses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.fields import normalize_email
from tallyhouse.operators.components import connected_components, build_shared_key_edges
from tallyhouse.operators.lookup import salted_lookup_join
from tallyhouse.plans.cleaning import parse_records
from tallyhouse.schema import CUSTOMERS
from tallyhouse.session import checkpoint


def resolve_identity_groups(customers: DataFrame) -> DataFrame:
    """Assign each customer id to its connected component in the graph of shared email addresses."""
    records = parse_records(customers, CUSTOMERS).select(
        "customer_id", normalize_email(F.col("customer_email")).alias("address")
    )
    customer_emails = checkpoint(records.distinct())
    edges = build_shared_key_edges(customer_emails.dropna(), "customer_id", "address")
    members = connected_components(edges).toDF("customer_id", "group_id")

    group_sizes = members.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    roots = group_sizes.withColumn("customer_id", F.col("group_id"))
    assignments = salted_lookup_join(
        members, group_sizes, ["group_id"], spread_by="customer_id"
    ).unionByName(roots)
    return (
        customer_emails.select("customer_id")
        .distinct()
        .join(assignments, "customer_id", "left")
        .withColumn("group_id", F.coalesce("group_id", "customer_id"))
        .fillna({"group_size": 1})
    )
