"""Hour-ahead play count forecasts per content item, evaluated on the archive's last day."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    explode,
    expm1,
    get,
    greatest,
    lag,
    lit,
    log1p,
    pmod,
    sequence,
    when,
)

from viewtide.functions.columns import or_zero
from viewtide.functions.times import DAY, HOUR, time_bucket, time_bucket_start
from viewtide.operators.events import filter_plays
from viewtide.operators.ordered import preceding_rows_window
from viewtide.session import materialize

_HOURS_PER_DAY = DAY // HOUR

# Lookback windows for the rolling features, in hours. None uses the full history.
_HORIZONS = (1, 4, _HOURS_PER_DAY, None)


def forecast_last_day(events: DataFrame) -> DataFrame:
    """Forecast hourly plays on the last day for every content item played before that day.

    A single linear model is fitted to log plays across all items, so long-tail items benefit from the
    pooled data. It is trained on all days before the last, and each prediction uses only earlier
    hours. ``previous_plays`` is returned as a naive baseline.
    """
    day = time_bucket("received_at", DAY)
    first_day, test_day = events.agg(or_zero(F.min(day)), or_zero(F.max(day))).first()
    test_start = test_day * _HOURS_PER_DAY
    first_hour = test_start - max(test_day - first_day, 1) * _HOURS_PER_DAY

    counts = filter_plays(events).groupBy(
        "content_id", time_bucket("event_time", HOUR).alias("hour")
    )
    counts = materialize(counts.agg(count("*").alias("plays")))
    seasonality = _daily_seasonality(
        counts.filter(F.col("hour").between(first_hour, test_start - 1))
    )
    series = materialize(
        _with_features(_hourly_series(counts, first_hour, test_start), seasonality)
    )
    test_df = series.filter(F.col("hour") >= test_start)
    if test_df.isEmpty():
        predictions = test_df.withColumn("prediction", lit(0.0))
    else:
        features = array_to_vector(F.col("signals"))
        train_df = series.filter(F.col("hour").between(first_hour + 1, test_start - 1))
        model = LinearRegression(solver="normal", regParam=1e-3).fit(
            train_df.select(features.alias("features"), log1p("plays").alias("label"))
        )
        predictions = model.transform(test_df.withColumn("features", features))
    return predictions.select(
        "content_id",
        time_bucket_start("hour", HOUR).alias("hour_start"),
        F.col("plays").alias("actual_plays"),
        F.round(expm1(greatest("prediction", lit(0.0))), 6).alias("predicted_plays"),
        "previous_plays",
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Return one row with the total squared log error of the model and the zero and previous-hour baselines."""

    def sum_squared_log_error(prediction: Column) -> Column:
        return or_zero(F.sum((log1p(prediction) - log1p("actual_plays")) ** 2))

    return forecasts.agg(
        sum_squared_log_error(F.col("predicted_plays")).alias("model_error"),
        sum_squared_log_error(lit(0)).alias("zero_error"),
        sum_squared_log_error(F.col("previous_plays")).alias("previous_hour_error"),
    )


def _daily_seasonality(counts: DataFrame) -> Column:
    """Return the service-wide hour-of-day seasonal factor for a row's ``hour``. It is always positive."""
    hour_of_day = pmod("hour", lit(_HOURS_PER_DAY)).cast("int")
    totals = [
        F.sum(when(hour_of_day == hour, log1p("plays")))
        for hour in range(_HOURS_PER_DAY)
    ]
    return get(
        lit([1.0 + (total or 0) for total in counts.agg(*totals).first()]), hour_of_day
    )


def _hourly_series(counts: DataFrame, first_hour: int, test_start: int) -> DataFrame:
    """Return zero-filled hourly ``plays`` through the end of the test day, for items played before that day."""
    hours = sequence(lit(first_hour).cast("long"), lit(test_start + _HOURS_PER_DAY - 1))
    # Use a fixed partition count because the small input explodes into a much larger series.
    counts = counts.repartition(
        counts.sparkSession.sparkContext.defaultParallelism, "content_id"
    )
    known_ids = (
        counts.filter(F.col("hour") < test_start).select("content_id").distinct()
    )
    return (
        known_ids.withColumn("hour", explode(hours))
        .join(counts, ["content_id", "hour"], "left")
        .fillna(0)
    )


def _with_features(series: DataFrame, seasonality: Column) -> DataFrame:
    """Add ``signals``: the item's raw and seasonally scaled averages over each lookback window."""
    time_window = Window.partitionBy("content_id").orderBy("hour")
    metrics = {
        "hours": lit(1),
        "plays": F.col("plays"),
        "logs": log1p("plays"),
        "busyness": seasonality,
    }
    preceding = preceding_rows_window(["content_id"], ["hour"])
    cumulative = series.withColumns(
        {
            f"past_{name}": F.sum(metric).over(preceding)
            for name, metric in metrics.items()
        }
    )

    def rolling_features(lookback: int | None) -> list[Column]:
        def rolling_sum(name: str) -> Column:
            lagged_sum = (
                or_zero(lag(f"past_{name}", lookback).over(time_window))
                if lookback
                else 0
            )
            return F.col(f"past_{name}") - lagged_sum

        log_sum = rolling_sum("logs")
        scale = seasonality / rolling_sum("busyness")
        return [
            log_sum / rolling_sum("hours"),
            log_sum * scale,
            log1p(rolling_sum("plays") * scale),
        ]

    return cumulative.select(
        "content_id",
        "hour",
        "plays",
        lag("plays", 1, 0).over(time_window).alias("previous_plays"),
        array(
            *(
                or_zero(col)
                for lookback in _HORIZONS
                for col in rolling_features(lookback)
            )
        ).alias("signals"),
    )
