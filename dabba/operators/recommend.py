"""Restaurant recommendations from what customers with the same restaurants order.

Customers who tried the same restaurants get the same recommendations, so all joins run over distinct
sets of restaurants ("tastes") with their number of customers, not over customers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MOST = 5
SCORE_DECIMALS = 6


def _similarities(tried: DataFrame) -> DataFrame:
    """(restaurant_name, other, similarity): shared customers over the root of both customer counts.

    ``tried`` has a row for each taste and restaurant, with the taste's number of customers.
    """
    counts = tried.groupBy("restaurant_name").agg(F.sum("customers").alias("customers"))
    other = tried.select("taste", F.col("restaurant_name").alias("other"))
    shared = (
        tried.join(other, "taste")
        .where(F.col("restaurant_name") != F.col("other"))
        .groupBy("restaurant_name", "other")
        .agg(F.sum("customers").alias("shared"))
    )
    own = counts.withColumnRenamed("customers", "_own")
    others = counts.select(F.col("restaurant_name").alias("other"), F.col("customers").alias("_others"))
    similarity = F.col("shared") / F.sqrt(F.col("_own").cast("double") * F.col("_others"))
    # Decimals add up to the same score in any order.
    return (
        shared.join(own, "restaurant_name")
        .join(others, "other")
        .select("restaurant_name", "other", similarity.cast("decimal(18,16)").alias("similarity"))
    )


def recommend_restaurants(table: DataFrame, most: int = MOST) -> DataFrame:
    """Up to ``most`` restaurants that each customer (phone token) hasn't completed an order from.

    A restaurant's score is the sum of its similarities to the customer's restaurants. Equal scores go
    by restaurant name. Customers for whom no restaurant scores above 0 get no row.
    """
    orders = table.where("order_status = 'completed' and restaurant_name is not null and phone is not null")
    customers = orders.groupBy("phone").agg(F.array_sort(F.collect_set("restaurant_name")).alias("_names"))
    customers = customers.withColumn("taste", F.sha2(F.to_json("_names"), 256))
    tastes = customers.groupBy("taste").agg(F.count(F.lit(1)).alias("customers"), F.first("_names").alias("_names"))
    tried = tastes.select("taste", "customers", F.explode("_names").alias("restaurant_name"))

    scored = (
        tried.join(_similarities(tried), "restaurant_name")
        .groupBy("taste", F.col("other").alias("restaurant_name"))
        .agg(F.round(F.sum("similarity").cast("double"), SCORE_DECIMALS).alias("score"))
        .where("score > 0")
        .join(tried.select("taste", "restaurant_name"), ["taste", "restaurant_name"], "left_anti")
    )
    best = Window.partitionBy("taste").orderBy(F.desc("score"), "restaurant_name")
    top = scored.withColumn("position", F.row_number().over(best)).where(F.col("position") <= most)
    return customers.select("phone", "taste").join(top, "taste").select("phone", "position", "restaurant_name", "score")
