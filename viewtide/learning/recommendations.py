"""Personalized top-N recommendations based on transitions between consecutively played items."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    log1p,
    monotonically_increasing_id,
    sequence,
)

from viewtide.functions.columns import or_zero, explode_rows
from viewtide.functions.times import DAY, window_start
from viewtide.operators.content_flow import count_transitions
from viewtide.operators.events import latest_arrival_time, filter_plays
from viewtide.operators.joins import lookup_join
from viewtide.operators.ordered import with_global_row_number
from viewtide.operators.ranking import top_n_per_group
from viewtide.session import materialize

_USER_COLUMN = "user_id_token"
_CANDIDATE_KEYS = ["viewer", "content_id"]

# Popularity is mainly a tie-breaker, and a fallback for users with too few personalized candidates.
_POPULARITY_WEIGHT = 0.001


def split_at_last_day(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split identified users' plays into train (before the day of the latest arrival) and test (on that day)."""
    user_plays = filter_plays(events).filter(col(_USER_COLUMN).isNotNull())
    day = window_start("event_time", DAY)
    last_day = window_start(latest_arrival_time(events), DAY)
    return user_plays.filter(day < last_day), user_plays.filter(day == last_day)


class Recommender:
    """An item-to-item recommender, fitted to ``train_plays`` on construction.

    Two items are neighbours if a user plays them consecutively. This needs one pass over the plays and avoids
    generating all pairs in a user's history. A neighbour is *related* if it has at least ``min_transitions``
    transitions and at least ``min_share`` of the item's total. Rarer pairs are treated as noise.
    """

    def __init__(
        self, train_plays: DataFrame, min_transitions: int = 2, min_share: float = 0.02
    ):
        # Candidates far outnumber plays, so they use a numeric surrogate key instead of the long user token.
        seen = materialize(
            train_plays.groupBy(_USER_COLUMN, "content_id").agg(
                count("*").alias("plays")
            )
        )
        users = seen.groupBy(_USER_COLUMN).agg(count("*").alias("contents_seen"))
        self._users = materialize(
            users.withColumn("viewer", monotonically_increasing_id())
        )
        self._seen = materialize(
            lookup_join(seen, self._users, [_USER_COLUMN]).select(
                *_CANDIDATE_KEYS, "plays"
            )
        )

        viewer_counts = seen.groupBy("content_id").agg(count("*").alias("viewers"))
        ranked = with_global_row_number(
            viewer_counts, [desc("viewers"), desc("content_id")]
        )
        popularity = col("viewers") / viewer_counts.agg(F.max("viewers")).scalar()
        self._popular = materialize(
            ranked.select("content_id", "position", popularity.alias("popularity"))
        )
        self._related = _item_neighbours(train_plays, min_transitions, min_share)

    def recommend(self, n: int = 10) -> DataFrame:
        """Return each user's top ``n`` unplayed items, with their ``position`` and ``score``.

        The score is a weighted sum of the item's transition shares from the items the user played, plus a small
        popularity term. Unrelated items are ranked by popularity alone, so scoring only related and popular
        candidates gives exactly the same result as scoring the whole catalogue.
        """
        related_items = lookup_join(
            self._seen, self._related, ["content_id"], "inner"
        ).select(
            "viewer",
            col("related_id").alias("content_id"),
            (col("share") * log1p("plays")).alias("affinity"),
        )
        candidates = (
            related_items.unionByName(
                self._leading_contents(n), allowMissingColumns=True
            )
            .unionByName(self._seen, allowMissingColumns=True)
            .groupBy(*_CANDIDATE_KEYS)
            .agg(
                or_zero(F.sum("affinity")).alias("affinity"),
                F.max("plays").alias("plays"),
            )
            .filter(col("plays").isNull())
        )
        score = F.round(col("affinity"), 9) + _POPULARITY_WEIGHT * col("popularity")
        return self._lists(candidates.join(self._popular, "content_id"), score, n)

    def most_popular(self, n: int = 10) -> DataFrame:
        """Return the popularity baseline: each user's top ``n`` unplayed items by viewer count."""
        unseen = self._leading_contents(n).join(
            self._seen, _CANDIDATE_KEYS, "left_anti"
        )
        return self._lists(unseen, col("popularity"), n)

    def _leading_contents(self, n: int) -> DataFrame:
        """Return enough of the most popular items per user to include ``n`` unplayed ones."""
        positions = explode(sequence(lit(1), col("contents_seen") + n))
        return lookup_join(
            self._users.select("viewer", positions.alias("position")),
            self._popular,
            ["position"],
            "inner",
        )

    def _lists(self, candidates: DataFrame, score: Column, n: int) -> DataFrame:
        scored = candidates.select(*_CANDIDATE_KEYS, score.alias("score"))
        top_items = top_n_per_group(
            scored, ["viewer"], n, [desc("score"), desc("content_id")]
        )
        return top_items.join(self._users, "viewer").select(
            _USER_COLUMN, "position", "content_id", "score"
        )


def hit_counts(
    model_recs: DataFrame, popular_recs: DataFrame, test_plays: DataFrame
) -> DataFrame:
    """Return one row counting users who played a recommended item, for the model and the popularity baseline."""
    join_keys = [_USER_COLUMN, "content_id"]
    recs = model_recs.withColumn("by_model", lit(True)).unionByName(
        popular_recs.withColumn("by_model", lit(False))
    )
    hits = (
        recs.join(test_plays.select(*join_keys).distinct(), join_keys)
        .select(_USER_COLUMN, "by_model")
        .distinct()
    )
    return hits.agg(
        count_if("by_model").alias("model_hits"),
        count_if(~col("by_model")).alias("popularity_hits"),
    )


def _item_neighbours(
    train_plays: DataFrame, min_transitions: int, min_share: float
) -> DataFrame:
    symmetric_pairs = explode_rows(
        {"content_id": col("source"), "related_id": col("target")},
        {"content_id": col("target"), "related_id": col("source")},
    )
    transitions = (
        count_transitions(train_plays, longest_gap=None)
        .dropna()
        .select(symmetric_pairs, "weight")
    )
    neighbours = materialize(
        transitions.groupBy("content_id", "related_id").agg(
            F.sum("weight").alias("weight")
        )
    )
    totals = neighbours.groupBy("content_id").agg(F.sum("weight").alias("total"))
    shares = lookup_join(neighbours, totals, ["content_id"]).withColumn(
        "share", col("weight") / col("total")
    )
    return shares.filter(
        (col("weight") >= min_transitions) & (col("share") >= min_share)
    )
