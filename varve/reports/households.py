"""Group customer accounts that share a credit card or billing address."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.functions.columns import UNKNOWN_KEY
from varve.operators.components import connected_components
from varve.operators.joins import lookup_join

LINKING_COLUMNS = ("creditcardid", "billtoaddressid")


def customer_groups(orders: DataFrame) -> DataFrame:
    """Return each customer in ``orders`` with the minimum customer id and size of its connected component.

    Customers who share a card or address are linked to the lowest id among them rather than pairwise, so
    the number of edges grows linearly even for a card with a million users.
    """
    link_keys = ["kind", "id"]
    customer_links = (
        orders.select(
            F.col("customerid").alias("a"),
            F.posexplode(F.array(*LINKING_COLUMNS)).alias(*link_keys),
        )
        .filter(f"id != {UNKNOWN_KEY}")
        .distinct()
    )
    min_customers = (
        customer_links.groupBy(link_keys)
        .agg(F.min("a").alias("b"), F.count("*").alias("users"))
        .filter("users > 1")
    )
    edges = (
        lookup_join(customer_links, min_customers, link_keys, how="inner")
        .filter("a != b")
        .select("a", "b")
    )

    components = connected_components(edges)
    component_stats = components.groupBy("component").agg(
        F.min("node").alias("smallest"), F.count("*").alias("size")
    )
    linked_customers = lookup_join(components, component_stats, "component")
    return lookup_join(
        orders.select("customerid").distinct(), linked_customers, "customerid", "node"
    ).selectExpr(
        "customerid",
        "coalesce(smallest, customerid) AS group_id",
        "coalesce(size, 1) AS group_size",
    )
