"""Tests for text quality metrics, rule verdicts and rule evaluation order."""

import re
from collections import Counter

from pyspark.sql.functions import col, raise_error

from blotter.llm import quality_rules, queries, sql, tables
from blotter.llm.measures import with_text_metrics
from tests.comparison import assert_same_table, values
from tests.llm.corpora import (
    assert_same_rows,
    make_docs_df,
    generate_text,
    read_rows,
    run_sql,
    split_words,
)
from tests.plans import get_plan_operators


def counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        pos + i
        for pos, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for i in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_metrics_match_python_reference(spark, any_corpus):
    verdicts_df = queries.rule_verdicts(spark, any_corpus)
    expected = [(doc_id, *counts(text)) for doc_id, text in read_rows(any_corpus)]
    assert_same_rows(verdicts_df.drop("kept"), expected)
    assert set(get_plan_operators(verdicts_df)) <= {
        "Project",
        "Generate",
        "ColumnarToRow",
        "FileScan",
    }


def test_verdicts_match_sql_reference(spark, medium_data):
    expected = run_sql(sql.RULE_VERDICTS, medium_data)
    assert_same_table(queries.rule_verdicts(spark, medium_data), expected)
    expected_ids = expected.filter(expected["kept"])["doc_id"].to_pylist()
    filtered_df = quality_rules.drop_rejected(tables.read_documents(spark, medium_data))
    assert values(filtered_df, "doc_id") == sorted(expected_ids)


def test_each_rule_rejects_its_target_defect(spark):
    # Each rule gets a text with one deliberate defect; the None entry passes every rule.
    words = generate_text(1, 200).split()
    texts_by_rule = {
        None: " ".join(words[:50]),
        "too_short": " ".join(words[:49]),
        "repeated_phrases": " ".join(words + words[:70]),
        "odd_word_length": " ".join(word * 4 for word in words),
        "many_symbols": " | ".join(words),
        "few_letters": " ".join(f"{word}{7**9 + n}" for n, word in enumerate(words)),
        "shouting": " ".join(words).upper(),
        "repeated_lines": "\nhome\nnext\n".join(
            " ".join(words[n::8]) for n in range(8)
        ),
        "stuttering": " ".join(f"{word} {word}" for word in words),
    }
    verdicts_df = quality_rules.apply_rules(
        make_docs_df(spark, list(enumerate(texts_by_rule.values())))
    )
    assert_same_rows(
        verdicts_df, [(n, name is None, name) for n, name in enumerate(texts_by_rule)]
    )


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    costs = {
        "idle": 1,
        "dear": 100,
        "twin": 2.1,
        "broad": 2,
        "narrow": 1,
        "idle_too": 1,
    }
    outcomes = [
        ({"broad", "twin", "dear"}, 40),
        ({"narrow"}, 10),
        ({"dear"}, 5),
        (set(), 900),
    ]
    order = quality_rules.greedy_rule_order(costs, outcomes)
    assert order == ["broad", "narrow", "dear", "idle", "idle_too", "twin"]


def test_rule_that_rejects_sampled_documents_is_ordered_first(spark):
    docs_df = make_docs_df(
        spark, [(n, generate_text(n, 80).upper()) for n in range(30)]
    )
    assert (
        next(iter(quality_rules.order_rules(docs_df, quality_rules.RULES)))
        == "shouting"
    )


def test_evaluation_short_circuits_after_first_rejection(spark):
    rules = {
        "too_short": quality_rules.RULES["too_short"],
        "trap": lambda m: raise_error(m.n_words.cast("string")).isNull(),
    }
    verdict = with_text_metrics(
        col("text"), lambda m: quality_rules.first_rejecting_rule(rules, m)
    )
    assert_same_rows(
        make_docs_df(spark, [(1, "short")]).select(verdict), [("too_short",)]
    )
