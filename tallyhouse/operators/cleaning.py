"""Cleaning steps: zero dates, one review per order, zip-prefix centroids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.exact import ratio
from tallyhouse.functions.times import ZERO_DATE
from tallyhouse.model import SCHEMAS, TEXT_TIME_COLUMNS


def clean_zero_dates(orders: DataFrame, columns=TEXT_TIME_COLUMNS) -> DataFrame:
    """Turn the zero date into NULL in the given text columns; every row and value else stays."""
    return orders.withColumns({c: F.nullif(F.col(c), F.lit(ZERO_DATE)) for c in columns})


REVIEW_COLUMNS = SCHEMAS["order_reviews"].fieldNames()


def dedup_latest_review(reviews: DataFrame, *columns: str) -> DataFrame:
    """Keep one review per order: latest answered, then latest created, then greatest id.

    With ``columns`` the result has order_id and these only, so texts that a
    report doesn't use are neither read nor shuffled.

    NULL times rank below any time.  Written as a per-order ``max`` of a struct
    whose leading fields are the ranking keys, so the choice is made by a
    partial and a final aggregate: a busy order never gathers all its reviews
    in one place before the reduction.
    """
    ranked = F.struct(
        F.col("review_answer_timestamp").alias("a"),
        F.col("review_creation_date").alias("c"),
        F.col("review_id").alias("r"),
        *[F.col(c) for c in columns or REVIEW_COLUMNS if c not in ("review_id", "order_id")],
    )
    best = reviews.groupBy("order_id").agg(F.max(ranked).alias("best"))
    if columns:
        return best.select("order_id", *[F.col(f"best.{c}").alias(c) for c in columns])
    return best.select(
        F.col("best.r").alias("review_id"),
        "order_id",
        *[F.col(f"best.{c}").alias(c) for c in REVIEW_COLUMNS if c not in ("review_id", "order_id")],
    )


def zip_centroids(geo: DataFrame) -> DataFrame:
    """Mean coordinates per zip prefix (every sample counts), with the sample count."""
    agg = (geo.where(F.col("geolocation_zip_code_prefix").isNotNull())
           .groupBy(F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"))
           .agg(F.sum("geolocation_lat").alias("slat"), F.count("geolocation_lat").alias("nlat"),
                F.sum("geolocation_lng").alias("slng"), F.count("geolocation_lng").alias("nlng"),
                F.count(F.lit(1)).alias("samples")))
    return agg.select(
        "zip_code_prefix",
        ratio("slat", "nlat", 6, num_scale=6, out=(10, 6)).alias("lat"),
        ratio("slng", "nlng", 6, num_scale=6, out=(10, 6)).alias("lng"),
        "samples",
    )
