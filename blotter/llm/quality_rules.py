"""Heuristic quality rules, applied as a short-circuit cascade. No Python runs on the executors.

Each rule's cost and selectivity are estimated on a sample, and the rules are ordered greedily by
rejections per second (Babu et al., 2004). The cascade is a single ``CASE`` expression, so
evaluation stops at the first rule that rejects a document. Rule order affects performance and
which rule is reported, but not whether a document is kept.
"""

import time
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, lit, octet_length, when

from blotter.llm.documents import bounded_sample, document_id, text_or_empty
from blotter.llm.measures import Measures, with_text_metrics
from blotter.scratch import materialize, tidied_up

# Each rule is a predicate that is true when the text should be rejected.
Rules = Mapping[str, Callable[[Measures], Column]]

BASE_RULES: Rules = {
    "too_short": lambda m: m.n_words < 50,
    "repeated_phrases": lambda m: m.n_repeat_words > 0.5 * m.n_words,
}
STYLE_RULES: Rules = {
    "odd_word_length": lambda m: ~m.word_chars.between(
        2.5 * m.n_words, 15.0 * m.n_words
    ),
    "many_symbols": lambda m: m.n_symbols > 0.2 * m.n_words,
    "few_letters": lambda m: m.n_letters < 0.5 * m.word_chars,
    "shouting": lambda m: m.n_capitals > 0.6 * m.n_letters,
    "repeated_lines": lambda m: m.n_dup_lines > 0.5 * m.n_lines,
    "stuttering": lambda m: m.n_stutters > 0.25 * m.n_words,
}
RULES: Rules = {**BASE_RULES, **STYLE_RULES}

_TIMER_RESOLUTION_SECONDS = 0.002


def apply_rules(docs: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Return each row's ``doc_id``, a ``kept`` flag and the ``rejected_by`` rule name, if any.

    Each row is evaluated on its full text alone, so duplicate rows and null IDs are not special.
    The default rules reject null and empty texts as too short. Empty input returns no rows.
    """
    results_df = docs.select(
        document_id(), _build_rule_cascade(docs, rules).alias("rejected_by")
    )
    return results_df.select(
        "doc_id", col("rejected_by").isNull().alias("kept"), "rejected_by"
    )


def drop_rejected(docs: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Return the rows that pass `apply_rules`, unchanged."""
    return docs.filter(_build_rule_cascade(docs, rules).isNull())


def first_rejecting_rule(rules: Rules, metrics: Measures) -> Column:
    """Return the name of the first rule that rejects a text, or null. Later rules are skipped."""
    cascade = when(lit(False), lit(None).cast("string"))
    for name, predicate in rules.items():
        cascade = cascade.when(predicate(metrics), name)
    return cascade


def order_rules(
    docs: DataFrame, rules: Rules, sample_rows: int = 1_000, sample_bytes: int = 2**20
) -> Rules:
    """Reorder the rules to minimize evaluation cost on a sample of the documents.

    A rule's cost is the time it adds to a baseline scan of the sample.
    """
    conditions = {
        name: with_text_metrics(col("text"), predicate)
        for name, predicate in rules.items()
    }
    with tidied_up(docs.sparkSession):
        # Sample by ID first to avoid a pass over all texts.
        id_sample_df = materialize(
            bounded_sample(docs.select("doc_id", "text"), sample_rows)
        )
        capped_df = bounded_sample(id_sample_df, sample_rows, sample_bytes)
        sample_df = materialize(
            capped_df.select(text_or_empty().alias("text")).repartition(1)
        )
        failed_rules = array_compact(
            array(*(when(conditions[name], name) for name in conditions))
        )
        outcomes = [
            (set(names), n)
            for names, n in sample_df.groupBy(failed_rules).count().collect()
        ]
        baseline = _time_scan(sample_df, octet_length("text") < 0)
        costs = {
            name: max(
                _time_scan(sample_df, conditions[name]) - baseline,
                _TIMER_RESOLUTION_SECONDS,
            )
            for name in conditions
        }
    return {name: rules[name] for name in greedy_rule_order(costs, outcomes)}


def greedy_rule_order(
    costs: Mapping[str, float], outcomes: list[tuple[set[str], int]]
) -> list[str]:
    """Order rules by repeatedly picking the one that rejects the most remaining documents per cost.

    ``outcomes`` holds document counts grouped by the set of rules that reject them. Ties are
    broken by lower cost, then by input order.
    """

    def priority(name: str) -> tuple[float, float]:
        num_rejected = sum(
            count for failed_rules, count in outcomes if name in failed_rules
        )
        return num_rejected / costs[name], -costs[name]

    order = []
    while remaining := [name for name in costs if name not in order]:
        order.append(max(remaining, key=priority))
        outcomes = [outcome for outcome in outcomes if order[-1] not in outcome[0]]
    return order


def _build_rule_cascade(docs: DataFrame, rules: Rules) -> Column:
    ordered_rules = order_rules(docs, rules)
    return with_text_metrics(
        text_or_empty(), lambda metrics: first_rejecting_rule(ordered_rules, metrics)
    )


def _time_scan(sample_df: DataFrame, condition: Column) -> float:
    results_df = sample_df.select(condition)
    # Warm-up run, so that the timing excludes query planning and code generation.
    results_df.collect()
    start = time.perf_counter()
    results_df.collect()
    return time.perf_counter() - start
