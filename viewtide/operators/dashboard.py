"""Per-minute dashboard metrics: trending content and active user counts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, struct

from viewtide.functions.columns import or_zero
from viewtide.operators.ranking import collect_ranked_list
from viewtide.operators.trending import get_top_n_per_window


def build_live_metrics(
    counts: DataFrame, active_users: DataFrame, n: int = 10
) -> DataFrame:
    """Return one row per ``tick`` in either input, with the top ``n`` content list and the active user count."""
    entry = struct("content_id", "play_count")
    trending = (
        get_top_n_per_window(counts, n)
        .groupBy("window_end")
        .agg(collect_ranked_list(entry).alias("trending"))
    )
    return active_users.join(trending, "window_end", "full").select(
        col("window_end").alias("tick"),
        coalesce("trending", array()).alias("trending"),
        or_zero("active_users").alias("active_users"),
    )
