"""Lookup tables and buckets that map raw codes and numbers to report labels."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, map_from_arrays, try_element_at, when

MISSING_LABEL = "Data Missing"
UNKNOWN_LABEL = "Unknown"

# Victim gender codes used in the source data.
GENDERS = {
    "M": "Male",
    "F": "Female",
    "X": UNKNOWN_LABEL,
    "H": UNKNOWN_LABEL,
    "-": UNKNOWN_LABEL,
}

# Victim descent codes used in the source data.
DESCENTS = {
    "A": "Other Asian",
    "B": "Black",
    "C": "Chinese",
    "D": "Cambodian",
    "F": "Filipino",
    "G": "Guamanian",
    "H": "Hispanic/Latin/Mexican",
    "I": "American Indian/Alaskan Native",
    "J": "Japanese",
    "K": "Korean",
    "L": "Laotian",
    "O": "Other",
    "P": "Pacific Islander",
    "S": "Samoan",
    "U": "Hawaiian",
    "V": "Vietnamese",
    "W": "White",
    "X": UNKNOWN_LABEL,
    "Z": "Asian Indian",
    "-": UNKNOWN_LABEL,
}

# Age groups, keyed by inclusive lower bound.
AGE_GROUPS = {1: "Child", 13: "Teenager", 18: "Adult", 65: "Old"}
MAX_PLAUSIBLE_AGE = 100

# Buckets for the delay between occurrence and report, in ascending order.
DELAY_CATEGORIES = (
    "Same day",
    "1 day",
    "2 days",
    "3-7 days",
    "8-30 days",
    "1 month-1 year",
    "More than 1 year",
)


def fill_missing(text: Column | str) -> Column:
    """Replace nulls with `MISSING_LABEL`."""
    return coalesce(text, lit(MISSING_LABEL))


def decode(
    code: Column, mapping: Mapping[str, str], missing_label: str = MISSING_LABEL
) -> Column:
    """Map a code to its label. Unmapped codes pass through, and null becomes ``missing_label``."""
    label_map = map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))
    return coalesce(try_element_at(label_map, code), code, lit(missing_label))


def bucketize(
    value: Column, lower_bounds: Mapping[int, str], default: str | None = None
) -> Column:
    """Return the label of the highest bound <= ``value``, or ``default`` if null or below all."""
    (max_bound, max_label), *remaining_buckets = sorted(
        lower_bounds.items(), reverse=True
    )
    case_expr = when(value >= max_bound, max_label)
    for bound, label in remaining_buckets:
        case_expr = case_expr.when(value >= bound, label)
    return case_expr.otherwise(default)


def age_group(age: Column) -> Column:
    """Return the victim's age group. The source data uses 0 for an unknown age."""
    return bucketize(age, AGE_GROUPS, UNKNOWN_LABEL)


def is_valid_age(age: Column) -> Column:
    """Check whether an age is usable in age statistics: nonzero and not implausibly high."""
    return (age != 0) & (age <= MAX_PLAUSIBLE_AGE)
