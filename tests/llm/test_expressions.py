"""Tests that compare the array column expressions with plain Python implementations."""

import itertools
import random

from pyspark.sql.functions import col, lit

from blotter.llm import expressions


def test_prefix_sums_match_accumulate_for_varying_lengths(spark):
    arrays = [(random.Random(n).choices(range(9), k=n),) for n in range(40)]
    df = spark.createDataFrame(arrays, "terms array<int>")
    for terms, totals in df.select(
        "terms", expressions.prefix_sums(col("terms"))
    ).collect():
        assert totals == list(itertools.accumulate(terms))


def test_merged_spans_and_complement_partition_the_range(spark):
    rng = random.Random(2)
    cases = [
        ([tuple(sorted(rng.sample(range(13), 2))) for _ in range(n % 5)],)
        for n in range(200)
    ]
    df = spark.createDataFrame(cases, "spans array<struct<start: int, end: int>>")
    spans = col("spans")
    result_df = df.select(
        spans,
        expressions.merge_spans(spans),
        expressions.complement_spans(spans, lit(12)),
    )
    for input_spans, merged, gaps in result_df.collect():
        expected = {True: [], False: []}
        covered_positions = {
            position for start, end in input_spans for position in range(start, end)
        }
        for is_covered, group in itertools.groupby(
            range(12), covered_positions.__contains__
        ):
            positions = list(group)
            expected[is_covered].append((positions[0], positions[-1] + 1))
        assert (merged, gaps) == (expected[True], expected[False])
