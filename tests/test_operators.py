"""DataFrame operators checked against plain Python and NumPy reference results."""

import itertools
import random
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import desc, expr

from blotter.operators import columns, grids, ordering, profiling, ranking, sampling
from blotter.operators.incidents import deduplicate_reports, incidents
from blotter.runs import ReportWindow, monthly_run_dates
from blotter.schema import DATE, INT, TEXT, make_schema
from tests.comparison import values
from tests.factories import report, make_staged_df

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

NAN = float("nan")


def counts(spark, **incidents_by_label):
    return spark.createDataFrame(
        list(incidents_by_label.items()), "label string, incidents long"
    )


def test_report_window_starts_one_calendar_month_before_run_date():
    assert ReportWindow.of_run("2023-03-31").start == date(2023, 2, 28)
    assert ReportWindow.of_run("2024-01-01T00:00:00+00:00").start == date(2023, 12, 1)
    assert monthly_run_dates("2023-11-02", "2024-01-01") == [
        date(2023, 12, 1),
        date(2024, 1, 1),
    ]
    assert monthly_run_dates("2024-02-01", "2024-01-01") == []


def test_fingerprint_deduplication_matches_full_row_comparison(spark):
    strings = [None, "", "8", "88"]
    integers = [None, 0, 8]
    reports = [
        report(crm_cd_2=a, crm_cd_3=b, part_1_2=c, crm_cd=d, lat=lat)
        for a, b, c, d in itertools.product(strings, strings, integers, integers)
        for lat in (None, 0.0, -0.0, NAN, -NAN)
    ]
    staged_df = make_staged_df(spark, reports * 2)
    assert (
        incidents(staged_df).count()
        == deduplicate_reports(staged_df).count()
        == 16 * 9 * 3
    )


def test_conform_to_schema_matches_by_name_and_nulls_invalid_or_missing_values(spark):
    df = spark.createDataFrame(
        [("x", "unk", 7, NAN)], "extra string, a string, b int, c double"
    )
    conformed_df = columns.conform_to_schema(
        df, make_schema(b=TEXT, a=INT, c=INT, absent=DATE)
    )
    assert conformed_df.first().asDict() == {
        "b": "7",
        "a": None,
        "c": None,
        "absent": None,
    }


def test_rename_columns_to_display_and_warehouse_names(spark):
    df = spark.createDataFrame([], "rpt_dist_no string, part_1_2 int")
    assert columns.rename_columns(df, columns.display_name).columns == [
        "Rpt Dist No",
        "Part 1-2",
    ]
    assert columns.rename_columns(df, columns.warehouse_name).columns == [
        "Rpt_Dist_No",
        "Part_1_2",
    ]
    with pytest.raises(ValueError, match="a_b"):
        columns.rename_columns(df.toDF("a b", "a-b"), columns.warehouse_name)


def test_drops_only_all_null_columns(spark):
    df = spark.createDataFrame(
        [("", None, None, NAN)], "a string, b int, c int, d double"
    )
    assert columns.drop_all_null_columns(df, keep=["c"]).columns == ["a", "c", "d"]
    assert columns.drop_all_null_columns(df.limit(0)).columns == df.columns


def test_row_numbers_are_consecutive_across_partitions(spark):
    df = spark.range(5000, numPartitions=5).selectExpr(
        "id", "if(id % 3 = 0, 7, id % 50) AS day"
    )
    numbered_df = ordering.with_row_number(df, "n", ["day", desc("id")], start=10)
    expected = sorted(range(5000), key=lambda i: (7 if i % 3 == 0 else i % 50, -i))
    assert values(numbered_df, "n", "id") == list(enumerate(expected, start=10))
    assert values(ordering.with_row_number(df, "n", ["day"]), "n") == list(
        range(1, 5001)
    )


def test_running_totals_continue_across_partitions_and_reset_per_group(spark):
    df = spark.range(900, numPartitions=4).withColumn(
        "g", expr("if(id < 800, 0, id % 3)")
    )
    expected = []
    for group in range(3):
        ids = [i for i in range(900) if (0 if i < 800 else i % 3) == group]
        expected += zip(
            ids, itertools.count(1), itertools.accumulate(ids), [sum(ids)] * len(ids)
        )
    actual_df = ordering.with_running_total(df, "id", ["id"], per=["g"])
    assert values(actual_df, "id", "position", "running", "total") == sorted(expected)


def test_summarise_changes_handles_skewed_key_spanning_partitions(spark):
    rng = random.Random(1)
    events = [(rng.choice("aaaaaabc"), time, rng.choice("xxy")) for time in range(3000)]
    events_df = spark.createDataFrame(
        rng.sample(events, len(events)), "key string, t int, v string"
    )
    expected = []
    for key in "abc":
        history = [value for event_key, _, value in events if event_key == key]
        expected.append(
            (
                key,
                len(history),
                history[0],
                history[-1],
                len(list(itertools.groupby(history))) - 1,
            )
        )
    summary_df = ordering.summarise_changes(events_df, "key", "v", ["t"])
    flattened_df = summary_df.select("key", "events", "first.v", "last.v", "changes")
    assert sorted(map(tuple, flattened_df.collect())) == expected


def test_top_k_breaks_ties_by_ascending_label(spark):
    top_df = ranking.top_k(counts(spark, b=2, a=2, B=2, c=5), "label", 3)
    assert values(top_df, "rank_no", "label") == [(1, "c"), (2, "B"), (3, "a")]


def test_cumulative_shares_excludes_label_that_exceeds_threshold(spark):
    shares_df = ranking.cumulative_shares(
        counts(spark, a=50, b=25, c=15, d=10), "label", 75
    )
    assert values(shares_df, "label", "cumulative_pct") == [("a", 50.0), ("b", 75.0)]
    assert ranking.cumulative_shares(counts(spark, a=80, b=20), "label", 75).isEmpty()


def test_top_k_with_other_includes_empty_other_bucket_and_rounds_half_up(spark):
    shares_df = ranking.top_k_with_other(
        counts(spark, a=1977, b=23), "label", 5, "rest"
    )
    assert values(shares_df, "rank_no", "pct") == [(1, 98.9), (2, 1.2), (6, 0.0)]


def test_histogram_and_kernel_density_match_numpy(spark):
    ages = np.random.default_rng(2).integers(-3, 101, 500)
    rows = [
        ("all", int(age), int(n))
        for age, n in zip(*np.unique(ages, return_counts=True))
    ]
    counts_df = spark.createDataFrame(
        [*rows, ("flat", 9, 4)], "g string, age int, incidents long"
    )
    bin_edges = range(0, 96, 5)

    histogram_df = grids.histogram(counts_df, "g", "age", bin_edges).filter("g = 'all'")
    assert values(histogram_df, "bin_start", "incidents") == list(
        zip(bin_edges, np.histogram(ages, bin_edges)[0])
    )

    density_df = grids.kernel_density(counts_df, "g", "age", 20)
    bandwidth = ages.std(ddof=1) * len(ages) ** -0.2
    points = np.linspace(ages.min(), ages.max(), 20)
    kernels = (
        np.exp(-0.5 * ((points[:, None] - ages) / bandwidth) ** 2)
        / bandwidth
        / np.sqrt(2 * np.pi)
    )
    actual = values(density_df.filter("g = 'all'"), "age", "density")
    np.testing.assert_allclose(actual, np.c_[points, kernels.mean(axis=1)])
    assert values(density_df.filter("g = 'flat'"), "density") == [None] * 20


def test_describe_is_numerically_stable_for_large_mean_and_small_variance(spark):
    numbers = 1e9 + np.random.default_rng(3).normal(size=1001).round(2)
    actual = profiling.describe(
        spark.createDataFrame(numbers.tolist(), "double")
    ).first()
    quartiles = np.percentile(numbers, range(0, 101, 25))
    expected = [1001, numbers.mean(), numbers.std(ddof=1), *quartiles]
    np.testing.assert_allclose(actual[1:], expected, rtol=1e-12)


def test_take_first_rows_handles_gaps_in_ids(spark):
    ids = random.Random(4).sample(range(-(10**6), 10**6), 500) + list(
        range(10**7, 10**7 + 500)
    )
    df = spark.createDataFrame([(i,) for i in ids], "id long")
    for count in (3, 600, 2000):
        head_df = sampling.take_first_rows(df, "id", count)
        assert values(head_df, "row_index", "id") == list(
            enumerate(sorted(ids)[:count])
        )
