from datetime import datetime, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import timestamp_micros, unix_micros

from tests.support import create_df
from viewtide.functions import times

EPOCH = datetime(1970, 1, 1)
DST_START_MICROS = 1_710_037_800_000_000


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.integers(-(10**15), times.LAST_VALID_MS * 1000), min_size=50))
def test_time_formatting_and_windows_use_utc(spark, epoch_micros):
    epoch_micros = [*epoch_micros, -1, 0, 59_999_999, 60_000_000, DST_START_MICROS]
    timestamp_col = timestamp_micros("us")
    result_df = create_df(spark, "us bigint", zip(epoch_micros)).select(
        "us",
        times.utc_day(timestamp_col),
        times.date_hour(timestamp_col),
        times.format_iso_timestamp(timestamp_col),
        unix_micros(times.window_end(timestamp_col, times.MINUTE)),
        unix_micros(times.shift_timestamp(timestamp_col, times.DAY)),
    )
    for us, day, hour, iso_timestamp, minute_end, next_day in result_df.collect():
        expected = EPOCH + timedelta(microseconds=us)
        assert (day, hour, iso_timestamp) == (
            expected.date(),
            expected.strftime("%Y-%m-%d-%H"),
            expected.isoformat(),
        )
        assert minute_end == (us // 60_000_000 + 1) * 60_000_000
        assert next_day == us + 86_400_000_000


def test_out_of_range_epoch_ms_returns_null_instead_of_overflowing(spark):
    input_df = create_df(
        spark,
        "ms bigint",
        zip([-1, 0, times.LAST_VALID_MS, times.LAST_VALID_MS + 1, 2**63 - 1]),
    )
    valid_df = input_df.filter(times.from_epoch_ms("ms").isNotNull())
    assert sorted(row.ms for row in valid_df.collect()) == [0, times.LAST_VALID_MS]
