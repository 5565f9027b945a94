"""Buyer segments learned from recency, frequency and spend."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimloom.functions.times import utc_day
from dimloom.workspace import cached, materialize

_MEASURES = ("row_count", "amount", "idle_days")
# Grid lines per standard deviation around the mean; they thin out logarithmically towards the tails.
_GRID_DENSITY = 8


def buyer_profiles(sales: DataFrame) -> DataFrame:
    """Per buyer, the number and sum of their purchases, and the days from their last one to anyone's."""
    purchases = sales.where(
        F.col("userid").isNotNull()
        & F.col("ts").isNotNull()
        & (F.col("sale_amount") > 0)
    )
    buyers = purchases.groupBy("userid").agg(
        F.count("*").alias("row_count"),
        F.sum("sale_amount").alias("amount"),
        utc_day(F.max("ts")).alias("last_day"),
    )
    buyers = materialize(buyers, "buyers")
    today = F.lit(buyers.agg(F.max(F.unix_date("last_day"))).first()[0]).cast("int")
    return buyers.withColumn("idle_days", today - F.unix_date("last_day")).drop(
        "last_day"
    )


def _standardized_features(profiles: DataFrame) -> list[Column]:
    """The measures' logarithms, scaled to mean 0 and variance 1; a constant one is 0."""
    logs = [F.log1p(F.col(name).cast("double")) for name in _MEASURES]
    # Rounding hides the last digits, which depend on the order in which partial sums meet.
    moments = profiles.agg(
        *[F.array(F.round(F.avg(x), 10), F.round(F.stddev_pop(x), 10)) for x in logs]
    ).first()
    return [
        (x - mean) / spread if spread else F.lit(0.0)
        for x, (mean, spread) in zip(logs, moments, strict=True)
    ]


def _fit_centroids(
    profiles: DataFrame, features: list[Column], segments: int
) -> list[list[float]]:
    """Run k-means on a weighted grid of the buyers, so that its passes don't grow with their number.

    Sorting the grid into one partition makes the outcome independent of the cluster's size.
    """
    snapped = F.array(
        *[F.sinh(F.round(F.asinh(x) * _GRID_DENSITY) / _GRID_DENSITY) for x in features]
    )
    grid = profiles.groupBy(snapped.alias("point")).agg(F.count("*").alias("buyers"))
    ordered = (
        grid.repartition(1)
        .sortWithinPartitions("point")
        .withColumn("features", array_to_vector(F.col("point")))
    )
    with cached(ordered) as points:
        few = points.select("point").take(segments + 1)
        if len(few) <= segments:
            return [row.point for row in few]
        model = KMeans(
            k=segments, weightCol="buyers", seed=0, maxIter=30, tol=0.01
        ).fit(points)
    return sorted(centre.tolist() for centre in model.clusterCenters())


def segment_buyers(sales: DataFrame, segments: int = 5) -> DataFrame:
    """Each buyer's profile and `segment`, numbered from the least to the most frequent buyers."""
    profiles = buyer_profiles(sales)
    features = _standardized_features(profiles)
    distances = F.array(
        *[
            sum((x - at) * (x - at) for x, at in zip(features, centre, strict=True))
            for centre in _fit_centroids(profiles, features, segments)
        ]
    ).cast("array<double>")
    return profiles.withColumn(
        "segment", (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
    )
