"""Tests for column expressions."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from factorlake.functions import dates, finance, identifiers, numeric
from tests.builders import INF, NAN, day, utc_timestamp, setting, table


def evaluate(expression, schema, values):
    records = [value if isinstance(value, tuple) else (value,) for value in values]
    return [row[0] for row in table(schema, records).select(expression).collect()]


def test_normalize_cik_pads_without_truncating():
    values = ["7", "000000000007", "12345678901", "012345678901", "0", None]
    expected = [
        "0000000007",
        "0000000007",
        "12345678901",
        "12345678901",
        "0000000000",
        None,
    ]
    assert evaluate(identifiers.normalize_cik("x"), "x string", values) == expected


def test_only_ascii_digits_are_classified_as_cik():
    values = ["42", "42\n", " 42", "٤٢", "BRK.B", "", None]
    expected = ["cik", "ticker", "ticker", "ticker", "ticker", None, None]
    assert (
        evaluate(identifiers.classify_identifier("x"), "x string", values) == expected
    )


def test_parse_iso_date_returns_null_for_invalid_dates():
    invalid = [
        "2021-02-29",
        "2020-2-3",
        "2020-02-03T00:00",
        " 2020-02-03",
        "2020",
        "0000-01-01",
        "",
        None,
    ]
    parsed = evaluate(dates.parse_iso_date("x"), "x string", ["2020-02-29", *invalid])
    assert parsed == [date(2020, 2, 29)] + [None] * len(invalid)


def test_to_utc_date_ignores_session_time_zone():
    with setting("spark.sql.session.timeZone", "Asia/Tokyo"):
        assert evaluate(
            dates.to_utc_date("x"),
            "x timestamp",
            [utc_timestamp(23.9), utc_timestamp(24)],
        ) == [day(0), day(1)]


def test_nanos_to_utc_date_rounds_down():
    values = [-1, 0, 86_400 * 10**9 - 1, 86_400 * 10**9, None]
    expected = [
        date(1969, 12, 31),
        date(1970, 1, 1),
        date(1970, 1, 1),
        date(1970, 1, 2),
        None,
    ]
    assert evaluate(dates.nanos_to_utc_date("x"), "x bigint", values) == expected


def test_availability_date_is_later_of_lagged_date_and_filing_date():
    values = [(day(0), day(30)), (day(0), day(60)), (day(0), None)]
    assert evaluate(
        dates.availability_date("a", 45, "b"), "a date, b date", values
    ) == [day(45), day(60), day(45)]


def test_non_finite_values_are_detected_and_nulled():
    values = [1.5, NAN, INF, -INF, None]
    assert evaluate(numeric.is_finite("x"), "x double", values) == [
        True,
        False,
        False,
        False,
        False,
    ]
    assert evaluate(numeric.finite_or_null("x"), "x float", values) == [
        1.5,
        None,
        None,
        None,
        None,
    ]


def test_clip_preserves_nulls():
    assert evaluate(
        numeric.clip(F.col("x"), 1.0, 2.0), "x double", [0, 1.5, 3, None]
    ) == [1, 1.5, 2, None]


def test_share_count_falls_back_on_zero_or_null():
    values = [(5, 6, 7), (0, 6, 7), (None, 0, 7), (None, None, 0), (0, 0, None)]
    counts = evaluate(
        finance.share_count("a", "b", "c"), "a bigint, b bigint, c bigint", values
    )
    assert counts == [5, 6, 7, 0, None]


def test_market_cap_log_is_null_where_undefined():
    log_market_cap = finance.market_cap_log(finance.market_cap("a", "b"))
    values = [(10, 100), (10, None), (0, 5), (-1, 1)]
    assert evaluate(log_market_cap, "a double, b bigint", values) == [
        pytest.approx(6.908755),
        None,
        0,
        None,
    ]


def test_ratios_add_epsilon_to_denominator():
    schema = "a double, b double"
    assert evaluate(finance.debt_equity("a", "b", 1e-9), schema, [(200, 100)]) == [
        200 / (100 + 1e-9)
    ]
    assert evaluate(finance.gross_margin("a", "b", 1e-9), schema, [(60, 0)]) == [
        pytest.approx(1 - 6e10)
    ]
    assert evaluate(
        finance.gross_margin("a", "b", 0), schema, [(60, 100), (60, 0)]
    ) == [0.4, None]


@pytest.mark.parametrize("unknown", [None, 0])
def test_direction_label(unknown):
    assert evaluate(
        finance.label_up("x", unknown), "x double", [0.1, 0, -0.1, None]
    ) == [1, 0, 0, unknown]
