"""Test column expressions against hard-coded values and pure Python reference implementations."""

import random
from datetime import date, datetime, timezone

from pyspark.sql.functions import col, lit, transform

from shelflife.functions import days
from shelflife.functions.draws import random_int_below, random_uniform
from shelflife.functions.text import (
    CATALOGUE_PLACEHOLDERS,
    LOG_PLACEHOLDERS,
    clean_text,
    whole_number,
)
from shelflife.functions.times import parse_date
from shelflife.panel.logs import clean_clicks
from shelflife.sources.inputs import literal_table


def apply_column_function(spark, function, texts):
    df = literal_table(spark, [(text,) for text in texts], "text STRING")
    return dict(df.select("text", function(col("text"))).collect())


def test_placeholders_differ_between_catalogue_and_logs(spark):
    common = {
        " a\t": "a",
        "": None,
        " NA ": None,
        "na": "na",
        "-": None,
        None: None,
        "\nx": "\nx",
    }
    for placeholders, expected_unknown in (
        (CATALOGUE_PLACEHOLDERS, "U"),
        (LOG_PLACEHOLDERS, None),
    ):
        expected = {**common, "U": expected_unknown}
        assert (
            apply_column_function(
                spark,
                lambda text, tokens=placeholders: clean_text(text, tokens),
                expected,
            )
            == expected
        )


def test_integer_parsing_truncates_toward_zero(spark):
    expected = {
        "2.7": 2,
        "-2.7": -2,
        " 040\t": 40,
        "2147483647.9": 2**31 - 1,
        "-2147483648": -(2**31),
    }
    expected |= dict.fromkeys(
        ["2147483648", "1e1", "+2", "2.", ".5", "large", "1\n", "٣", None]
    )
    assert apply_column_function(spark, whole_number, expected) == expected


def test_parses_only_valid_iso_dates(spark):
    expected = {" 2024-02-29\t": date(2024, 2, 29)}
    expected |= dict.fromkeys(
        [
            "2023-02-29",
            "0000-01-01",
            "2023-3-5",
            "2023-03-05 10:00:00",
            "2023-03-05\n",
            "2023",
        ]
    )
    assert apply_column_function(spark, parse_date, expected) == expected


def test_timestamps_parse_as_utc_even_in_session_timezone_dst_gap(spark):
    texts = [
        "2023-03-12 02:30:00",
        " 2023-03-31 23:59:59.999999999\t",
        "1969-12-31 23:59:59.9",
    ]
    raw_df = literal_table(spark, [(text,) for text in texts], "request_time STRING")
    actual = (
        clean_clicks(raw_df)
        .select("request_epoch", "day_of_week", "day_of_month", "hour_of_day")
        .collect()
    )
    times = [
        datetime.fromisoformat(text.strip()[:19]).replace(tzinfo=timezone.utc)
        for text in texts
    ]
    assert actual == [
        (time.timestamp(), time.isoweekday() % 7 + 1, time.day, time.hour)
        for time in times
    ]


def test_day_mask_run_lengths_match_python_reference(spark):
    rng = random.Random(1)
    day_sets = [[], list(range(1, 32)), [31]] + [
        rng.sample(range(1, 32), rng.randint(1, 30)) for _ in range(60)
    ]
    day_mask = days.to_day_mask(col("members"))
    run_lengths = transform(
        days.all_days(), lambda day: days.run_length_ending_on(day_mask, day)
    )
    df = literal_table(
        spark, [(day_set,) for day_set in day_sets], "members ARRAY<INT>"
    )
    result_df = df.select(
        "*",
        run_lengths,
        days.longest_run_length(day_mask),
        days.last_day_in_mask(day_mask),
    )
    for day_set, actual, longest_run, last_day in result_df.collect():
        expected = [0]
        for day in range(1, 32):
            expected.append(expected[-1] + 1 if day in day_set else 0)
        assert (actual, longest_run, last_day) == (
            expected[1:],
            max(expected),
            max(day_set, default=None),
        )


def test_random_values_are_uniform_and_independent_across_salts(spark):
    samples = spark.range(40_000).select(
        random_uniform("a", 1, "id").alias("a"),
        random_uniform("b", 1, "id").alias("b"),
        random_int_below(lit(5), "c", 1, "id").alias("c"),
    )
    low, high, mean, correlation = samples.selectExpr(
        "MIN(a)", "MAX(a)", "AVG(a)", "CORR(a, b)"
    ).first()
    assert 0 <= low < high < 1 and abs(mean - 0.5) < 0.01 and abs(correlation) < 0.02
    assert all(
        abs(count - 8_000) < 400 for _, count in samples.groupBy("c").count().collect()
    )
