"""Model-based rating fill: hierarchical shrunk means learned from rated orders.

A missing rating is predicted from rated orders with the same restaurant, dish, price band and
hour of day. Each level's mean is shrunk toward the level above it in proportion to how few
ratings back it:

    global -> restaurant -> (restaurant, dish) -> (restaurant, dish, band) -> (..., hour)

    estimate(level) = (sum + k * estimate(parent)) / (count + k)

so a combination seen once barely moves away from its restaurant's mean, and a busy one is
trusted. Every level is one aggregate over the rated rows and one join back, all in the JVM;
the level tables have at most one row per combination that occurs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEVELS = (
    ("restaurant_name",),
    ("restaurant_name", "food_item"),
    ("restaurant_name", "food_item", "price_bucket"),
    ("restaurant_name", "food_item", "price_bucket", "order_hour"),
)
DEFAULT_STRENGTH = 5.0


def _key(cols: tuple) -> list:
    # Null group values join like values (a null dish is its own group).
    return [F.coalesce(F.col(c).cast("string"), F.lit("\u0000")).alias(f"_k{i}") for i, c in enumerate(cols)]


def fit_shrunk_means(rated: DataFrame, strength: float = DEFAULT_STRENGTH) -> list[DataFrame]:
    """Per level: keys and the shrunk estimate. ``rated`` rows all have a rating."""
    overall = rated.agg(F.avg("rating").alias("_est"))
    tables = []
    parent = None
    for depth, cols in enumerate(LEVELS):
        g = rated.select(*_key(cols), "rating").groupBy(*[f"_k{i}" for i in range(len(cols))]).agg(
            F.sum("rating").alias("_sum"), F.count("*").alias("_n")
        )
        if parent is None:
            g = g.withColumn("_parent", overall.scalar())
        else:
            keys = [f"_k{i}" for i in range(depth)]
            g = g.join(parent.withColumnRenamed("_est", "_parent"), keys, "left")
        g = g.withColumn("_est", (F.col("_sum") + strength * F.col("_parent")) / (F.col("_n") + strength))
        table = g.select(*[f"_k{i}" for i in range(len(cols))], "_est")
        tables.append(table)
        parent = table
    return tables


def predict(rows: DataFrame, tables: list[DataFrame], fallback: DataFrame) -> DataFrame:
    """Add ``predicted_rating``: the deepest level that has the row's combination."""
    out = rows
    for depth, (cols, table) in enumerate(zip(LEVELS, tables)):
        keyed = out.select("*", *_key(cols))
        names = [f"_k{i}" for i in range(len(cols))]
        out = keyed.join(table.withColumnRenamed("_est", f"_est{depth}"), names, "left").drop(*names)
    est = [F.col(f"_est{d}") for d in range(len(LEVELS) - 1, -1, -1)]
    out = out.withColumn("predicted_rating", F.coalesce(*est, fallback.scalar()))
    return out.drop(*[f"_est{d}" for d in range(len(LEVELS))])


def rating_model_impute(rows: DataFrame, strength: float = DEFAULT_STRENGTH) -> DataFrame:
    """Fill null ratings of order rows with the model's prediction.

    ``rows`` are deduplicated order rows with a nullable ``rating`` (before median filling).
    Returns batch_id, order_id, the filled rating, the prediction and whether it was filled.
    """
    # Fitting reads the rows once per level; a reliable checkpoint in the shared folder
    # computes them once and cuts the lineage.
    rows = rows.checkpoint()
    rated = rows.where(F.col("rating").isNotNull())
    tables = fit_shrunk_means(rated, strength)
    overall = rated.agg(F.avg("rating"))
    scored = predict(rows, tables, overall)
    return scored.select(
        "batch_id",
        "order_id",
        F.coalesce("rating", "predicted_rating").alias("rating"),
        "predicted_rating",
        F.col("rating").isNull().alias("imputed"),
    )


def holdout_error(rows: DataFrame, every: int = 10, strength: float = DEFAULT_STRENGTH) -> DataFrame:
    """Mean absolute error on held-out rated rows: the model against the batch median.

    One rated row in ``every`` (chosen by a hash of its key, so the split is repeatable) is
    hidden from both the model and the median; each then predicts it.
    """
    from dabba.operators.cleaning import batch_medians

    rated = rows.checkpoint().where(F.col("rating").isNotNull())
    held = F.pmod(F.xxhash64("batch_id", "order_id"), F.lit(every)) == 0
    train = rated.where(~held)
    test = rated.where(held)
    tables = fit_shrunk_means(train, strength)
    scored = predict(test, tables, train.agg(F.avg("rating")))
    scored = scored.join(batch_medians(train), "batch_id", "left")
    return scored.agg(
        F.count("*").alias("held_out_rows"),
        F.avg(F.abs(F.col("predicted_rating") - F.col("rating"))).alias("model_mae"),
        F.avg(F.abs(F.col("batch_median") - F.col("rating"))).alias("median_mae"),
    )
