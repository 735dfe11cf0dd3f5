"""Tests that text is parsed strictly and timestamps use UTC, even if the session time zone observes DST."""

import datetime as dt

from pyspark.sql import functions as F

from restframe.functions.text import epoch_micros, from_epoch_micros, to_time
from restframe.operators.records import parse_csv_records
from tests.support import assert_rows_equal


def test_timestamps_round_trip_through_epoch_micros(spark):
    timestamps = [dt.datetime(2025, 3, 9, hour, 30, 0, 1) for hour in range(8)]
    timestamps += [
        dt.datetime(1969, 12, 31, 23, 59, 59),
        dt.datetime(9999, 12, 31, 23, 59, 59, 999999),
    ]
    text_df = spark.createDataFrame(
        [(f"{ts.isoformat()}Z",) for ts in timestamps], "text string"
    )
    micros_df = text_df.select(epoch_micros(to_time("text")).alias("micros"))
    assert_rows_equal(
        micros_df.select("micros", from_epoch_micros(F.col("micros"))),
        [
            ((ts - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1), ts)
            for ts in timestamps
        ],
    )


def test_csv_fields_are_parsed_strictly(spark):
    csv_text = "at,day,n\n2025-03-09T02:30:00Z,2024-02-29,+7\n2025-03-09 02:30:00,2025-02-29,2147483648"
    parsed_df = parse_csv_records(
        spark.createDataFrame([(csv_text,)], "value string"),
        "n int, day date, at timestamp_ntz",
    )
    expected = [
        (7, dt.date(2024, 2, 29), dt.datetime(2025, 3, 9, 2, 30)),
        (None, None, None),
    ]
    assert_rows_equal(parsed_df.select("n", "day", "at"), expected)
