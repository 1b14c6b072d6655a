"""Transform the 28 raw columns into 27 cleaned columns in a single projection.

There are two rule sets. `ETL_RULES` reproduces the scheduled job's existing output exactly, for
backward compatibility with downstream consumers. `ANALYSIS_RULES` is used by the analysts' reports;
its delay buckets and time slots match their labels.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, replace

from blotter.functions import codes, geo, text, times
from blotter.schema import CLEANED_COLUMNS, CLEANED_TO_SOURCE, SOURCE_SCHEMA, TEXT

# Cleaned columns that are normalized with regular expressions, the expensive part of cleaning.
FREE_TEXT_COLUMNS = (
    "crime_description",
    "weapon_description",
    "crime_location",
    "street_address",
)


@dataclass(frozen=True)
class CleaningRules:
    """Settings that differ between cleaning rule sets."""

    filled_columns: frozenset[str]
    """Source columns whose nulls are filled with the missing-data label."""
    genders: Mapping[str, str]
    title: Callable[[Column], Column]
    slot_lead_minutes: int
    """Number of minutes before its nominal hour that each time slot starts."""
    delay_starts: tuple[int, ...]
    """Lower bound, in days, of each delay category."""
    delay_default: str | None
    """Category for delays that are null or below the lowest bound."""

    def column(self, name: str) -> Column:
        """Return the cleaned column ``name`` as an expression over the source columns."""
        return self.tidy(name, self.untidied(name)).alias(name)

    def untidied(self, name: str) -> Column:
        """Return the cleaned column without `tidy`, which reports may apply after aggregation."""
        match name:
            case "time_occurred":
                return times.format_hhmm(col("time_occ"))
            case "victim_gender":
                return codes.decode(
                    self._filled("vict_sex"), self.genders, codes.UNKNOWN_LABEL
                )
            case "victim_descent":
                return codes.decode(self._filled("vict_descent"), codes.DESCENTS)
            case "latitude" | "longitude":
                return geo.coordinate_or_null(col(CLEANED_TO_SOURCE[name]))
            case "age_group":
                return codes.age_group(col("vict_age"))
            case "delay":
                return times.report_delay_days()
            case "delay_category":
                delay_buckets = dict(
                    zip(self.delay_starts, codes.DELAY_CATEGORIES, strict=True)
                )
                return codes.bucketize(
                    times.report_delay_days(), delay_buckets, self.delay_default
                )
            case "week_period":
                return times.week_start("date_occ")
            case "month_period":
                return times.month_start("date_occ")
            case "time_slot":
                slot = times.time_slot_index(col("time_occ"), self.slot_lead_minutes)
                return times.time_slot_label(slot)
            case _:
                return self._filled(CLEANED_TO_SOURCE[name])

    def tidy(self, name: str, value: Column) -> Column:
        """Normalize the text of a column in `FREE_TEXT_COLUMNS`; return other columns unchanged."""
        match name:
            case "crime_description" | "weapon_description":
                return self.title(
                    replace(text.strip_parenthesized(value), lit(","), lit("-"))
                )
            case "crime_location":
                return replace(self.title(value), lit("*"))
            case "street_address":
                return self.title(text.collapse_spaces(value))
            case _:
                return value

    def _filled(self, source_column: str) -> Column:
        return (
            codes.fill_missing(source_column)
            if source_column in self.filled_columns
            else col(source_column)
        )


ETL_RULES = CleaningRules(
    filled_columns=frozenset(
        {"mocodes", "vict_descent", "premis_desc", "weapon_desc", "cross_street"}
    ),
    genders={code: label for code, label in codes.GENDERS.items() if code != "-"},
    title=text.title_words,
    slot_lead_minutes=24,
    delay_starts=(-1, 0, 1, 2, 7, 30, 365),
    delay_default=codes.DELAY_CATEGORIES[-1],
)

ANALYSIS_RULES = CleaningRules(
    filled_columns=frozenset(f.name for f in SOURCE_SCHEMA if f.dataType == TEXT)
    - {"time_occ"},
    genders=codes.GENDERS,
    title=text.title_letter_runs,
    slot_lead_minutes=0,
    delay_starts=(0, 1, 2, 3, 8, 31, 366),
    delay_default=None,
)


def clean_reports(
    reports: DataFrame, rules: CleaningRules, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Select the ``keep`` columns followed by the cleaned columns. No rows are dropped."""
    return reports.select(*keep, *map(rules.column, CLEANED_COLUMNS))
