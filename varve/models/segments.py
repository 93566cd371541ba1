"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from varve.functions.columns import round_to_cents
from varve.functions.sales import SALES_TOTAL_TYPE
from varve.reports.current import get_active_orders
from varve.storage import materialize

RFM_COLUMNS = ("recency_days", "order_count", "total_sales")


def build_rfm_profiles(orders: DataFrame) -> DataFrame:
    """Aggregate active orders per customer: days since the last order, order count and sum of positive subtotals.

    Recency is relative to the latest order of any customer, so that the result does not depend on the run date.
    """
    totals = (
        get_active_orders(orders)
        .groupBy("customerid")
        .agg(
            F.max(F.to_date("orderdate")).alias("last_order"),
            F.count("*").alias("order_count"),
            F.sum(F.greatest(round_to_cents("subtotal"), F.lit(0)))
            .cast(SALES_TOTAL_TYPE)
            .alias("total_sales"),
        )
    )
    totals = materialize(totals, "buying-profiles")
    reference_date = F.lit(totals.agg(F.max("last_order")).first()[0])
    return totals.withColumn(
        "recency_days", F.datediff(reference_date, "last_order")
    ).select("customerid", *RFM_COLUMNS)


def segment_customers(
    profiles: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Add a ``segment`` column by running k-means on the log-transformed, standardised RFM features.

    Segments are numbered by ascending centroid sales, so 0 is always the least valuable.
    """
    log_cols = [F.log1p(F.col(name).cast("double")) for name in RFM_COLUMNS]
    stat_exprs = [
        F.struct(F.avg(col).alias("mean"), F.stddev_pop(col).alias("spread"))
        for col in log_cols
    ]
    feature_stats = profiles.agg(*stat_exprs).first()
    if not any(stats.spread for stats in feature_stats):
        return profiles.withColumn("segment", F.lit(0))

    feature_vector = array_to_vector(
        F.array(*map(_standardise, log_cols, feature_stats))
    )
    features_df = profiles.withColumn("features", feature_vector)
    model = KMeans(k=num_segments, seed=seed, maxIter=100, tol=0.01).fit(features_df)
    centroid_sales = [
        centroid[RFM_COLUMNS.index("total_sales")]
        for centroid in model.clusterCenters()
    ]
    clusters_by_sales = sorted(
        range(len(centroid_sales)), key=centroid_sales.__getitem__
    )
    segment = F.array_position(F.lit(clusters_by_sales), F.col("prediction")) - 1
    return model.transform(features_df).select(
        *profiles.columns, segment.cast("int").alias("segment")
    )


def _standardise(value: Column, stats: Row) -> Column:
    return (value - stats.mean) / stats.spread if stats.spread > 1e-12 else F.lit(0.0)
