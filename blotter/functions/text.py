"""Column expressions for normalising free text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    btrim,
    initcap,
    lit,
    regexp_replace,
    split,
    trim,
    when,
)

_MAX_WHITESPACE_CODE_POINT = 0x3000
WHITESPACE_CHARS = "".join(
    filter(str.isspace, map(chr, range(_MAX_WHITESPACE_CODE_POINT + 1)))
)


def strip_parenthesized(text: Column) -> Column:
    """Remove everything from each ``(`` through the next ``)``. An unclosed ``(`` is preserved."""
    return regexp_replace(text, r"\([^)]*+\)", "")


def collapse_spaces(text: Column) -> Column:
    """Collapse consecutive spaces into one. Tabs are preserved."""
    return regexp_replace(text, " {2,}", " ")


def title_words(text: Column) -> Column:
    """Trim spaces and title-case space-separated words: ``CLUB/BAT 7TH`` gives ``Club/bat 7th``."""
    return initcap(trim(text))


def title_letter_runs(text: Column) -> Column:
    """Trim whitespace and title-case each run of letters: ``CLUB/BAT 7TH`` gives ``Club/Bat 7Th``.

    ``initcap`` treats only spaces as word boundaries. That is enough for most values; for the rest,
    a temporary space is inserted before each run of letters and removed afterwards.
    """
    trimmed = btrim(text, lit(WHITESPACE_CHARS))
    spaced = regexp_replace(trimmed, r"\p{L}+", " $0")
    title_cased = regexp_replace(initcap(spaced), r" (?=\p{L})", "")
    return when(trimmed.rlike(r"[^\p{L} ]\p{L}"), title_cased).otherwise(
        initcap(trimmed)
    )


def distinct_words(text: Column) -> Column:
    """Split on spaces and return the distinct non-empty tokens."""
    return array_distinct(array_remove(split(text, " "), ""))
