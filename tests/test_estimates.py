"""Error bounds and accuracy of sketches, samples and the late-report model."""

import math
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, lit

from blotter.catalog import QUERIES
from blotter.operators import sampling, sketches
from blotter.operators.sql import DELAY_DAYS, INCIDENTS_CTE, SOURCE, clean_address
from blotter.plans.etl import samples
from blotter.plans.forecasts.late_reports import score_late_reports
from blotter.sources import csv_files
from blotter.sources.tables import read_export_data_lines, staged_reports
from tests.comparison import assert_same_table, run_sql, values
from tests.factories import report, make_staged_df


def test_approx_distinct_counts_are_within_five_percent(
    spark, medium_data, odd_data, empty_data
):
    for data_dir in (medium_data, odd_data, empty_data):
        exact_counts = run_sql(
            "SELECT count(DISTINCT COLUMNS(*)) FROM staged_reports", data_dir
        )
        estimates = dict(QUERIES["approx_distinct_counts"](spark, data_dir).collect())
        assert len(estimates) == 28
        for column, estimate in estimates.items():
            assert estimate == pytest.approx(exact_counts[column][0].as_py(), rel=0.05)


def test_approx_quartiles_are_within_one_percent_rank_error(
    spark, any_data, as_on_a_cluster
):
    measures = run_sql(
        f"""WITH {INCIDENTS_CTE} SELECT crm_cd, {DELAY_DAYS} AS delay,
            if(vict_age <= 100 AND vict_age <> 0, vict_age, NULL) AS victim_age FROM incident""",
        any_data,
    )
    exact_groups = (
        measures.to_pandas()
        .melt("crm_cd")
        .dropna()
        .groupby(["crm_cd", "variable"])["value"]
    )
    actual = QUERIES["approx_quartiles"](spark, any_data).collect()
    assert len(actual) == exact_groups.ngroups
    for row in actual:
        group = exact_groups.get_group((row.crm_cd, row.measure)).to_numpy()
        assert row.n == len(group)
        for quantile, estimate in zip((0.25, 0.5, 0.75), row[-3:]):
            assert estimate in group
            assert (
                (group < estimate).mean() - 0.01
                <= quantile
                <= (group <= estimate).mean() + 0.01
            )


def test_approx_frequent_addresses_are_within_error_bounds(spark, any_data):
    address_sql = f"WITH {INCIDENTS_CTE} SELECT {clean_address()} FROM incident WHERE location IS NOT NULL"
    exact_counts = Counter(run_sql(address_sql, any_data).column(0).to_pylist())
    estimates = dict(QUERIES["approx_frequent_addresses"](spark, any_data).collect())
    assert {
        address
        for address, n in exact_counts.items()
        if n >= 0.001 * exact_counts.total()
    } <= estimates.keys()
    for address, estimate in estimates.items():
        assert exact_counts[address] >= 0.0008 * exact_counts.total()
        assert abs(estimate - exact_counts[address]) <= 0.0002 * exact_counts.total()


def test_frequent_values_stay_within_error_bounds_when_sketch_overflows(spark):
    label_expr = """CASE WHEN id % 1000 = 0 THEN 'spread' WHEN id < 1002 THEN 'early'
                    WHEN id % 1300 = 1 THEN 'too rare' ELSE string(id) END AS label"""
    df = spark.range(1_000_000, numPartitions=4).selectExpr(label_expr)
    estimates = dict(
        sketches.find_frequent_values(df, "label", 0.001, 0.0002).collect()
    )
    assert estimates == pytest.approx({"spread": 1000, "early": 1000}, abs=200)


def test_sample_by_key_selects_ten_percent_of_keys_regardless_of_partitioning(
    spark, any_data
):
    staged_df = staged_reports(spark, any_data).drop("_c0")
    sample_df = QUERIES["keyed_sample"](spark, any_data)
    assert_same_table(
        sample_df,
        staged_df.join(sample_df, "dr_no", "left_semi").select(staged_df.columns),
    )
    repartitioned_sample_df = sampling.keyed_sample(
        staged_df.repartition(5).where("id % 2 = 0"), "dr_no", 0.1, 123
    )
    assert_same_table(repartitioned_sample_df, sample_df.where("id % 2 = 0"))

    for group_col in (lit("all"), col("area"), F.year("date_rptd")):
        sampled_counts = dict(
            sample_df.groupBy(group_col).agg(count_distinct("dr_no")).collect()
        )
        for key, report_count in (
            staged_df.groupBy(group_col).agg(count_distinct("dr_no")).collect()
        ):
            assert (
                abs(sampled_counts.get(key, 0) - report_count / 10)
                <= 1.5 * math.sqrt(report_count) + 3
            )


def test_tagged_sample_matches_reported_count_and_preview(spark, any_data, workspace):
    input_df = csv_files.parse_text_fields(read_export_data_lines(spark, any_data))
    input_counts = Counter(map(tuple, input_df.collect()))
    result = samples.tag_sample(input_df, workspace)
    sampled_rows = result.rows.collect()

    assert Counter(tuple(row[1:]) for row in sampled_rows) <= input_counts
    assert (
        abs(len(sampled_rows) - input_counts.total() / 10)
        <= 1.5 * math.sqrt(input_counts.total()) + 1
    )
    assert (
        len({row.uuid for row in sampled_rows})
        == len(sampled_rows)
        == result.figures["sampled_rows"]
    )
    assert all(re.fullmatch("[0-9a-f]{32}", row.uuid) for row in sampled_rows)
    assert (
        len([row for row in sampled_rows if row.asDict() in result.figures["preview"]])
        == 10
    )


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    n_pos = labels.sum()
    return (
        (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2)
        / n_pos
        / (len(labels) - n_pos)
    )


def test_late_report_model_beats_offence_only_baseline(spark, medium_data):
    labeled_pdf = run_sql(
        f"""SELECT min(id) AS first_id, crm_cd, {DELAY_DAYS} > 7 AS late, year(date_occ) < 2023 AS old
            FROM staged_reports WHERE {DELAY_DAYS} >= 0 GROUP BY {SOURCE}""",
        medium_data,
    ).to_pandas()
    train_pdf = labeled_pdf[labeled_pdf.old]
    test_pdf = labeled_pdf[~labeled_pdf.old]
    scored_pdf = QUERIES["late_report_model"](spark, medium_data).toArrow().to_pandas()
    assert sorted(scored_pdf.first_id) == sorted(test_pdf.first_id)

    scored_pdf = scored_pdf.merge(test_pdf)
    baseline_scores = scored_pdf.crm_cd.map(
        train_pdf.groupby("crm_cd").late.mean()
    ).fillna(train_pdf.late.mean())
    assert scored_pdf.is_late.equals(scored_pdf.late)
    assert scored_pdf.late_probability.mean() == pytest.approx(
        train_pdf.late.mean(), abs=0.01
    )
    assert roc_auc(scored_pdf.late, scored_pdf.late_probability) > roc_auc(
        scored_pdf.late, baseline_scores
    )


def test_late_report_model_learns_synthetic_pattern_and_scores_edge_cases(
    spark, workspace
):
    def make_incident(number, year, is_late, **overrides):
        dates = {
            "date_occ": f"{year}-03-01",
            "date_rptd": f"{year}-03-{9 if is_late else 8:02d}",
        }
        return report(str(number), **overrides, **dates)

    # 90% of reports are late for premises code 1, and 10% for premises code 2.
    train_reports = [
        make_incident(n, 2022, n % 10 > 0, premis_cd="1") for n in range(300)
    ]
    train_reports += [
        make_incident(n, 2022, n % 10 == 0, premis_cd="2") for n in range(300)
    ]
    null_fields = dict.fromkeys(report().keys() - {"dr_no", "date_occ", "date_rptd"})
    test_reports = [
        make_incident(1, 2023, False, premis_cd="1"),
        make_incident(2, 2023, True, premis_cd="2"),
        make_incident(3, 2023, True, premis_cd="unseen", time_occ="2400", vict_age=-5),
        make_incident(4, 2023, False, **null_fields),
    ]
    invalid_reports = [report(date_rptd=None), report(date_rptd="2023-01-01")]
    staged_df = make_staged_df(
        spark, test_reports * 2 + invalid_reports + train_reports
    )

    result = score_late_reports(staged_df, workspace, "2023-01-01")
    assert result.figures["converged"]
    single_pass_result = score_late_reports(
        staged_df, workspace, "2023-01-01", max_passes=1
    )
    assert not single_pass_result.figures["converged"]
    actual = values(result.rows, "first_id", "is_late", "late_probability")
    expected = [(1, False, 0.9), (2, True, 0.1), (3, True, 0.5), (4, False, 0.5)]
    np.testing.assert_allclose(actual, expected, atol=0.05)


def test_late_report_scores_have_no_target_leakage(spark, small_data, workspace):
    def compute_scores(df):
        scored_df = score_late_reports(df, workspace, "2023-01-01").rows
        return values(scored_df, "first_id", "late_probability")

    staged_df = staged_reports(spark, small_data).where("date_rptd >= date_occ")
    delayed_date = expr("date_add(date_rptd, if(year(date_occ) < 2023, 0, 99))")
    delayed_df = staged_df.withColumn("date_rptd", delayed_date)
    np.testing.assert_allclose(
        compute_scores(staged_df), compute_scores(delayed_df), atol=1e-6
    )
