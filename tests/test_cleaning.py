"""Tests for the ETL and analysis cleaning rules on bucket boundaries and synthetic edge-case text."""

from datetime import date

import pytest
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit

from blotter.functions import text
from blotter.functions.convert import try_cast_string
from blotter.operators.cleaning import ANALYSIS_RULES, ETL_RULES, clean_reports
from blotter.schema import CLEANED_SCHEMA, DATE, DOUBLE, INT
from tests.factories import report, make_staged_df


def clean_with_both_rule_sets(spark, column, reports):
    df = make_staged_df(spark, reports).orderBy("id")
    return list(
        map(
            tuple,
            df.select(
                ETL_RULES.column(column), ANALYSIS_RULES.column(column)
            ).collect(),
        )
    )


def apply_to_texts(spark, column_fn, texts):
    df = spark.range(1).select(explode(lit(texts)).alias("text"))
    return [value for (value,) in df.select(column_fn(F.col("text"))).collect()]


@pytest.mark.parametrize(
    "source, column, cases",
    [
        (
            "time_occ",
            "time_slot",
            {
                "5": ("0-2", "0-2"),
                "135": ("0-2", "0-2"),
                "136": ("2-4", "0-2"),
                "200": ("2-4", "2-4"),
                "2136": ("22-24", "20-22"),
                "2359": ("22-24", "22-24"),
                "2400": (None, None),
                None: (None, None),
            },
        ),
        (
            "vict_sex",
            "victim_gender",
            {
                "M": ("Male", "Male"),
                "H": ("Unknown", "Unknown"),
                "-": ("-", "Unknown"),
                "m": ("m", "m"),
                None: ("Unknown", "Data Missing"),
            },
        ),
        (
            "vict_descent",
            "victim_descent",
            {
                "K": ("Korean", "Korean"),
                "Q": ("Q", "Q"),
                None: ("Data Missing", "Data Missing"),
            },
        ),
        (
            "crm_cd_desc",
            "crime_description",
            {
                "THEFT, PETTY (UNDER $950)": ("Theft- Petty", "Theft- Petty"),
                "A (X) B (Y)": ("A  B", "A  B"),
                "A (X (Y) Z)": ("A  Z)", "A  Z)"),
                "CLUB/BAT (OPEN\t": ("Club/bat (open\t", "Club/Bat (Open"),
                None: (None, "Data Missing"),
            },
        ),
        (
            "premis_desc",
            "crime_location",
            {
                "*BUS STOP": ("bus Stop", "Bus Stop"),
                " CAFÉ (A) *": ("Café (a) ", "Café (A) "),
            },
        ),
        (
            "location",
            "street_address",
            {" 100 W  7TH   ST": ("100 W 7th St", "100 W 7Th St")},
        ),
        (
            "lat",
            "latitude",
            {0.0: (None, None), float("nan"): (None, None), 1.5: (1.5, 1.5)},
        ),
    ],
)
def test_cleaned_values_by_rule_set(spark, source, column, cases):
    reports = [report(**{source: raw}) for raw in cases]
    assert clean_with_both_rule_sets(spark, column, reports) == list(cases.values())


def test_delay_category_boundaries(spark):
    cases = {
        -2: ("More than 1 year", None),
        -1: ("Same day", None),
        0: ("1 day", "Same day"),
        1: ("2 days", "1 day"),
        2: ("3-7 days", "2 days"),
        7: ("8-30 days", "3-7 days"),
        30: ("1 month-1 year", "8-30 days"),
        365: ("More than 1 year", "1 month-1 year"),
        366: ("More than 1 year", "More than 1 year"),
    }
    occurred_ordinal = report()["date_occ"].toordinal()
    reports = [
        report(date_rptd=date.fromordinal(occurred_ordinal + delay)) for delay in cases
    ]
    assert clean_with_both_rule_sets(spark, "delay_category", reports) == list(
        cases.values()
    )


def test_age_group_boundaries(spark):
    ages = [None, -1, 0, 1, 12, 13, 17, 18, 64, 65, 120]
    expected = (
        ["Unknown"] * 3 + ["Child"] * 2 + ["Teenager"] * 2 + ["Adult"] * 2 + ["Old"] * 2
    )
    actual = clean_with_both_rule_sets(
        spark, "age_group", [report(vict_age=age) for age in ages]
    )
    assert actual == list(zip(expected, expected))


def test_up_to_four_digits_parse_as_time_only_if_valid_hhmm(spark):
    texts = [
        f"{number:0{width}d}" for width in (1, 2, 3, 4) for number in range(10**width)
    ]
    hour_minute_pairs = [divmod(int(digits), 100) for digits in texts]
    expected = [
        f"{h:02d}:{m:02d}" if h < 24 and m < 60 else None for h, m in hour_minute_pairs
    ]
    actual = clean_with_both_rule_sets(
        spark, "time_occurred", [report(time_occ=t) for t in texts]
    )
    assert actual == list(zip(expected, expected))


@pytest.mark.parametrize("rules", [ETL_RULES, ANALYSIS_RULES])
def test_all_null_row_produces_full_cleaned_schema(spark, rules):
    cleaned_df = clean_reports(make_staged_df(spark, [dict.fromkeys(report())]), rules)
    assert cleaned_df.schema.simpleString() == CLEANED_SCHEMA.simpleString()


@settings(max_examples=10, deadline=None, derandomize=True)
@given(
    strategies.lists(
        strategies.text("aZéÑж7 \t\n\xa0-/'*($\\"), min_size=40, max_size=40
    )
)
def test_title_case_matches_python_str_title(spark, texts):
    assert apply_to_texts(spark, text.title_letter_runs, texts) == [
        t.strip().title() for t in texts
    ]


@pytest.mark.parametrize(
    "data_type, convertible, unconvertible",
    [
        (
            INT,
            {"7": 7, "+007": 7, "-2147483648": -(2**31)},
            ["", " 7", "7\n", "7.0", "2147483648", "٧", "unk"],
        ),
        (
            DOUBLE,
            {"0": 0.0, "-37.59": -37.59},
            ["", "41,35", "NaN", "Infinity", "1d", "0x1p3"],
        ),
        (
            DATE,
            {
                "2024-02-29": date(2024, 2, 29),
                "2023-01-05T23:59:59.999": date(2023, 1, 5),
            },
            [
                "2023-02-30",
                "2023",
                "2023-1-5",
                "01/05/2023",
                "2023-01-05 10:00",
                "2023-01-05T",
            ]
            + ["2023-01-05T99:99", "2023-01-05T24:01", "2023-01-05T10:00:61"],
        ),
    ],
)
def test_try_cast_string_accepts_only_strict_formats(
    spark, data_type, convertible, unconvertible
):
    actual = apply_to_texts(
        spark,
        lambda col: try_cast_string(col, data_type),
        [*convertible, *unconvertible],
    )
    assert actual == [*convertible.values()] + [None] * len(unconvertible)
