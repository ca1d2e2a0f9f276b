"""Identity resolution: find customer accounts that likely belong to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, lower

from orderloom.functions.text import clean_email
from orderloom.operators.components import connected_components
from orderloom.operators.edits import one_edit_pairs
from orderloom.operators.frames import with_pushdown_barrier, union_all
from orderloom.operators.joins import lookup


def near_duplicate_emails(customers: DataFrame) -> DataFrame:
    """Find email pairs at edit distance 1, ignoring case, with the lowest customer id for each email."""
    by_email = customers.filter(col("email").isNotNull()).groupBy(
        lower("email").alias("text")
    )
    pairs = one_edit_pairs(by_email.agg(F.min("customer_id").alias("id")))
    return pairs.toDF("email_a", "email_b", "customer_id_a", "customer_id_b")


def identity_clusters(*customers: DataFrame) -> DataFrame:
    """Cluster raw or loaded customer ids into connected components linked by shared valid emails.

    Returns each id with its ``cluster_id`` (the lowest id in the cluster) and ``cluster_size``. Customers
    sharing an email are linked to the lowest id with that email rather than pairwise, so a placeholder
    address shared by millions adds only one edge per customer.
    """
    records = union_all(df.select("customer_id", "email") for df in customers)
    records = records.filter(col("customer_id").isNotNull())
    cleaned = with_pushdown_barrier(
        records.withColumn("email", clean_email(col("email"))), "email"
    )
    valid_emails = cleaned.filter(col("email").isNotNull())
    id_ranges = valid_emails.groupBy("email").agg(
        F.min("customer_id").alias("lowest"), F.max("customer_id").alias("highest")
    )
    edges = lookup(
        valid_emails, id_ranges.filter(col("lowest") < col("highest")), "email"
    ).select("customer_id", "lowest")

    members = connected_components(edges).withColumnRenamed("node", "customer_id")
    clusters = members.groupBy("component").agg(
        F.min("customer_id").alias("lowest"), count("*").alias("size")
    )
    customer_ids = records.select("customer_id").distinct()
    return customer_ids.join(
        lookup(members, clusters, "component"), "customer_id", "left"
    ).select(
        "customer_id",
        coalesce("lowest", "customer_id").alias("cluster_id"),
        coalesce("size", lit(1)).alias("cluster_size"),
    )
