"""Boundary-value tests for column expressions. The malformed strings are synthetic."""

import math
from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from duebook.functions import aging, dates, money, text
from duebook.sources.tables import create_literal_df


def evaluate(spark, column_fn, values, kind="string"):
    """Apply a column function to each value and return a mapping of inputs to results."""
    df = create_literal_df(
        spark, [{"value": value} for value in values], f"value {kind}"
    )
    return dict(df.select("value", column_fn(F.col("value"))).collect())


def test_parse_date_supports_three_formats(spark):
    expected = {
        "2024-02-29": date(2024, 2, 29),
        " 03/04/2026  ": date(2026, 3, 4),
        "05-SEP-2025": date(2025, 9, 5),
        "31-dEc-9999": date(9999, 12, 31),
        "0001-01-01": date(1, 1, 1),
        "1582-10-10": date(1582, 10, 10),
    }
    assert evaluate(spark, dates.parse_date, expected) == expected


def test_parse_date_returns_null_for_invalid_or_malformed_dates(spark):
    values = [
        *(
            None,
            "",
            "TBD",
            "2025-02-29",
            "31-APR-2026",
            "13/01/2026",
            "0000-01-01",
            "01/01/0000",
        ),
        *(
            "2026-1-5",
            "2026-01",
            "2026-01-05 10:00",
            "2026-01-05\n",
            "\t2026-01-05",
            "20260105",
        ),
        *("5-SEP-2025", "05-SEPT-2025", "05-ANF-2025", "05.09.2025", "٢٠٢٦-٠١-٠٥"),
    ]
    assert evaluate(spark, dates.parse_date, values) == dict.fromkeys(values)


def test_parse_date_round_trips_every_day_of_leap_year_in_each_format(spark):
    days = [date(2024, 1, 1) + timedelta(offset) for offset in range(366)]
    date_formats = ("%Y-%m-%d", "%m/%d/%Y", "%d-%b-%Y")
    expected = {
        day.strftime(date_format): day for day in days for date_format in date_formats
    }
    assert evaluate(spark, dates.parse_date, expected) == expected


def test_fiscal_year_starts_on_april_first(spark):
    def get_fiscal_fields(day):
        return F.array(
            dates.fiscal_year(day), dates.fiscal_quarter(day), dates.fiscal_period(day)
        )

    expected = {
        date(2026, 3, 31): [2026, 4, 12],
        date(2026, 4, 1): [2027, 1, 1],
        date(2026, 12, 31): [2027, 3, 9],
        date(2027, 1, 1): [2027, 4, 10],
    }
    assert evaluate(spark, get_fiscal_fields, expected, "date") == expected


def test_amounts_round_half_away_from_zero(spark):
    expected = {
        " +7 ": Decimal("7.00"),
        "0.005": Decimal("0.01"),
        "-0.005": Decimal("-0.01"),
        "0" * 50 + "1.994" + "9" * 50: Decimal("1.99"),
        "9999999999999.994": Decimal("9999999999999.99"),
    }
    assert evaluate(spark, money.parse_amount, expected) == expected


def test_parse_amount_returns_null_for_malformed_or_out_of_range_values(spark):
    values = [None, "", "$5", "1,000", "(5)", "1e3", ".5", "5.", "5\n"]
    values += ["9999999999999.995", "9" * 60]
    assert evaluate(spark, money.parse_amount, values) == dict.fromkeys(values)


def test_to_usd_rounds_per_row_and_returns_null_on_overflow(spark):
    expected = {Decimal("1.00"): Decimal("1.12"), Decimal("9999999999999.99"): None}
    rate = F.lit(Decimal("1.115000"))
    converted = evaluate(
        spark, lambda value: money.to_usd(value, rate), expected, money.MONEY
    )
    assert converted == expected


_CENTS = st.integers(-(10**24), 10**24) | st.integers(-2000, 2000)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(_CENTS, _CENTS), min_size=50, max_size=100))
def test_percentages_equal_exact_arithmetic(spark, cents):
    rounding_edge_case = (5 * 10**19 - 1, 10**24)
    cases = [
        pair
        for pair in (*cents, rounding_edge_case)
        if abs(pair[0]) <= 10**20 * abs(pair[1])
    ]
    rows = [
        {"part": Decimal(a).scaleb(-2), "whole": Decimal(b).scaleb(-2)}
        for a, b in cases
    ]
    df = create_literal_df(spark, rows, f"part {money.TOTAL}, whole {money.TOTAL}")
    for numerator, denominator, result in df.select(
        "*", money.percentage("part", "whole")
    ).collect():
        if denominator == 0:
            assert result is None
        else:
            exact = Fraction(numerator) / Fraction(denominator) * 10_000
            rounded = math.floor(abs(exact) + Fraction(1, 2)) * (
                1 if exact >= 0 else -1
            )
            assert Fraction(result) * 100 == rounded


def test_company_name_title_cases_only_all_upper_or_all_lower_names(spark):
    expected = {
        "ASH-BIRCH LLC": "Ash-Birch Llc",
        " elm, oak and yew ": "Elm, Oak And Yew",
        "o'dell=sons `co`": "O'dell=sons `co`",
        'ÉLAN "ØST" A/S (4X4)': 'Élan "Øst" A/S (4x4)',
        "a\\b[c]d^e_f": "A\\B[C]D^E_F",
        "McCoy LLC": "McCoy LLC",
        "商会": "商会",
        "  ": None,
    }
    assert evaluate(spark, text.company_name, expected) == expected


def test_to_label_ignores_case_and_padding(spark):
    expected = {
        " it SERVICES ": "IT Services",
        "IT  Services": "Unknown",
        None: "Unknown",
    }
    labels = evaluate(
        spark, lambda value: text.to_label(value, ["IT Services"]), expected
    )
    assert labels == expected


@pytest.mark.parametrize(
    ("days", "band"),
    [
        ((-1, 0), "Not Due"),
        ((1, 30), "0-30 Days"),
        ((31, 60), "31-60 Days"),
        ((61, 90), "61-90 Days"),
        ((91, 4000), "90+ Days"),
    ],
)
def test_aging_band_boundaries(spark, days, band):
    bands = evaluate(
        spark, lambda value: aging.aging_label(aging.aging_rank(value)), days, "int"
    )
    assert bands == dict.fromkeys(days, band)
