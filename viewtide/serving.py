"""Serve queries from the leaderboard maintained by the trending job, without reading the feed or the history."""

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from viewtide.operators.latency import TARGET_S
from viewtide.operators.metric_requests import query_leaderboard
from viewtide.sources.stores import leaderboard_table

logger = logging.getLogger(__name__)


def read_live_board(
    spark: SparkSession,
    leaderboard_path: str,
    titles_df: DataFrame | None = None,
    n: int = 10,
) -> DataFrame:
    """Return the leaderboard's top ``n`` and the scores of the titles in ``titles_df``.

    Safe to call while the job is writing. A leaderboard that has not been written yet is treated as empty.
    """
    return query_leaderboard(
        leaderboard_table(spark, leaderboard_path).read(), titles_df, n
    )


@contextmanager
def timed_read(target_s: float = TARGET_S) -> Iterator[None]:
    """Log the block's elapsed time, as a warning if it misses the latency target for live reads."""
    start_time = time.perf_counter()
    yield
    elapsed_s = time.perf_counter() - start_time
    level = logging.INFO if elapsed_s < target_s else logging.WARNING
    logger.log(
        level, "The read took %.3f s against a target of %.3f s", elapsed_s, target_s
    )
