"""Predict delivery delays from the features available when an order is placed."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.functions.sales import is_delayed
from varve.operators.latest import earliest_per_key
from varve.reports.current import ORDER_KEY, ORDER_REVISION
from varve.sources.literal import create_literal_df
from varve.storage import materialize

# All predictors are low-cardinality categoricals; the order value is bucketed on a natural log scale.
PREDICTORS = {
    "ship_method": "shipmethodid",
    "territory": "territoryid",
    "is_online": "onlineorderflag",
    "has_salesperson": "salespersonid IS NOT NULL",
    "has_card": "creditcardid IS NOT NULL",
    "is_foreign_currency": "currencyrateid IS NOT NULL",
    "value_band": "floor(ln(least(greatest(subtotal, 25), 25000)))",
}

_NUM_HASH_FEATURES = 2**14
# L2 regularisation strength, in orders: it stabilises rare categories and has less effect as the data grows.
_PRIOR_ORDERS = 20.0


def build_labelled_orders(orders: DataFrame) -> DataFrame:
    """Return the earliest revision of each order, with the label ``is_delayed`` (null without a due date)."""
    return earliest_per_key(orders, ORDER_KEY, ORDER_REVISION).withColumn(
        "is_delayed", is_delayed()
    )


def train_delay_model(labelled_orders: DataFrame, path: str) -> None:
    """Fit a logistic regression on the orders with a non-null label, and save it to ``path``, which must not exist.

    The orders are read once and counted per combination of predictors and label. The optimiser iterates
    over those weighted combinations, which gives the same fit as iterating over the orders.
    """
    training_df = (
        labelled_orders.filter("is_delayed IS NOT NULL")
        .selectExpr(*_predictor_columns(), "CAST(is_delayed AS DOUBLE) AS label")
        .groupBy(*PREDICTORS, "label")
        .agg(F.count("*").cast("double").alias("weight"))
    )
    # A pseudo-count of 0.5 per class keeps the fit defined when the training data has one class or is empty.
    pseudo_counts = create_literal_df(
        labelled_orders.sparkSession,
        [(0.0, 0.5), (1.0, 0.5)],
        "label double, weight double",
    )
    training_df = materialize(
        training_df.unionByName(pseudo_counts, allowMissingColumns=True),
        "delay-training",
    )
    order_count = training_df.agg(F.sum("weight")).first()[0]

    regression = LogisticRegression(
        weightCol="weight", regParam=_PRIOR_ORDERS / order_count, tol=1e-3
    )
    regression.fit(_with_features(training_df)).save(path)


def score_orders(model_path: str, orders: DataFrame) -> DataFrame:
    """Add ``delay_probability`` using a saved model. Null or unseen predictor values have no effect."""
    model = LogisticRegressionModel.load(model_path)
    scored = model.transform(
        _with_features(orders.selectExpr("*", *_predictor_columns()))
    )
    return scored.select(
        *orders.columns,
        vector_to_array(F.col("probability"))[1].alias("delay_probability"),
    )


def _with_features(df: DataFrame) -> DataFrame:
    return FeatureHasher(
        inputCols=list(PREDICTORS), outputCol="features", numFeatures=_NUM_HASH_FEATURES
    ).transform(df)


def _predictor_columns() -> list[str]:
    return [f"CAST({expr} AS STRING) AS {name}" for name, expr in PREDICTORS.items()]
