"""Text metrics for heuristic quality checks, implemented as built-in column expressions."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
)

from blotter.llm.expressions import bind_once, int_range

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"


@dataclass(frozen=True)
class Measures:
    """Per-text metrics. Each is a lazy expression, evaluated only if a query uses it."""

    n_words: Column
    word_chars: Column  # code points in words
    n_symbols: Column
    n_letters: Column
    n_capitals: Column
    n_sentences: Column
    n_lines: Column  # non-blank lines
    n_dup_lines: Column  # non-blank lines that duplicate an earlier line
    n_distinct_words: Column
    n_stutters: Column  # words identical to the previous word
    n_repeat_words: Column  # words in a trigram that occurs more than once

    @classmethod
    def of(cls, text: Column, words: Column) -> "Measures":
        """Build the metrics from a non-null text and its array of words."""
        lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        return cls(
            n_words=size(words),
            word_chars=length(concat_ws("", words)),
            n_symbols=regexp_count(text, lit(SYMBOL_PATTERN)),
            n_letters=length(regexp_replace(text, r"[^\p{L}\p{M}]+", "")),
            n_capitals=regexp_count(text, lit(r"\p{Lu}")),
            n_sentences=regexp_count(text, lit(r"[.?](?!\S)")),
            n_lines=size(lines),
            n_dup_lines=bind_once(
                lines, lambda arr: size(arr) - size(array_distinct(arr))
            ),
            n_distinct_words=size(array_distinct(words)),
            n_stutters=size(F.filter(words, lambda word, i: word == get(words, i - 1))),
            n_repeat_words=_count_repeated_trigram_words(words),
        )


def with_text_metrics(text: Column, func: Callable[[Measures], Column]) -> Column:
    """Apply ``func`` to the metrics of ``text``, splitting the text into words only once."""
    words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    return bind_once(words, lambda bound_words: func(Measures.of(text, bound_words)))


def _count_repeated_trigram_words(words: Column) -> Column:
    """Count words in repeated trigrams. Prefilter by hash, as integers are much cheaper to sort."""

    def get_trigram(pos: Column) -> list[Column]:
        return [words[pos], words[pos + 1], words[pos + 2]]

    def pack_hash_and_position(pos: Column) -> Column:
        return shiftleft(F.hash(*get_trigram(pos)).cast("long"), 32) + pos

    def unpack_trigram(packed: Column) -> Column:
        pos = packed.bitwiseAND(0x7FFFFFFF).cast("int")
        return struct(concat_ws(" ", *get_trigram(pos)).alias("words"), pos.alias("at"))

    packed_hashes = transform(int_range(0, size(words) - 2), pack_hash_and_position)
    candidates = _filter_duplicates_by_key(
        packed_hashes, lambda packed: shiftright(packed, 32)
    )
    starts = _filter_duplicates_by_key(
        transform(candidates, unpack_trigram), lambda trigram: trigram["words"]
    )["at"]
    covered_positions = flatten(
        transform(starts, lambda pos: array(pos, pos + 1, pos + 2))
    )
    return size(array_distinct(covered_positions))


def _filter_duplicates_by_key(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """Keep the values whose key is not unique. Sorting the values must also sort their keys."""

    def keep_adjacent_duplicates(sorted_values: Column) -> Column:
        def key_at(index: Column) -> Column:
            return key(get(sorted_values, index))

        return F.filter(
            sorted_values,
            lambda value, i: key(value).isin(key_at(i - 1), key_at(i + 1)),
        )

    return bind_once(sort_array(values), keep_adjacent_duplicates)
