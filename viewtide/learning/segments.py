"""User segmentation by clustering on event type distributions."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, count_if, lit

from viewtide.session import materialize
from viewtide.sources.schemas import EVENT_TYPES

SHARE_COLUMNS = tuple(f"{event_type}_share" for event_type in EVENT_TYPES)


def event_type_shares(events: DataFrame) -> DataFrame:
    """Compute the share of each known event type per user."""
    valid_df = events.filter(
        col("user_id_token").isNotNull() & col("event_type").isin(*EVENT_TYPES)
    )
    shares = [
        count_if(col("event_type") == event_type) / count("*")
        for event_type in EVENT_TYPES
    ]
    return valid_df.groupBy("user_id_token").agg(
        *(share.alias(name) for share, name in zip(shares, SHARE_COLUMNS))
    )


def assign_segments(
    user_shares: DataFrame, num_segments: int = 4, num_runs: int = 3
) -> DataFrame:
    """Add ``segment`` using the lowest-cost k-means model out of ``num_runs`` seeded runs.

    Many users have identical shares, so the training points are deduplicated and weighted by user count.
    """
    features = array_to_vector(array(*SHARE_COLUMNS))
    users = materialize(user_shares)
    points = materialize(users.groupBy(*SHARE_COLUMNS).count()).withColumn(
        "features", features
    )
    num_clusters = min(num_segments, points.count())
    if num_clusters < 2:
        return users.withColumn("segment", lit(0))
    k_means = KMeans(
        k=num_clusters, weightCol="count", predictionCol="segment", maxIter=100
    )
    models = [k_means.fit(points, {k_means.seed: seed}) for seed in range(num_runs)]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(users.withColumn("features", features)).drop("features")


def segment_profiles(users: DataFrame) -> DataFrame:
    """Return each segment's size and mean event type shares. The result has no user IDs, so it can be shared."""
    return users.groupBy("segment").agg(
        count("*").alias("users"), *(avg(name).alias(name) for name in SHARE_COLUMNS)
    )
