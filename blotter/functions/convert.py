"""Strict casting of JSON and CSV strings to column types.

Spark's casts are lenient: they trim input, and parse ``2023`` as a date and ``NaN`` or ``1d`` as
doubles. Here a value must first match the type's exact format; anything else becomes null.
"""

from pyspark.sql import Column
from pyspark.sql.functions import substring, when
from pyspark.sql.types import DataType

from blotter.schema import DATE, DOUBLE, INT, LONG, TEXT

_INTEGER_PATTERN = r"[+-]?[0-9]+"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_LOCAL_TIME_PATTERN = (
    r"(?:[01]?[0-9]|2[0-3]):[0-5][0-9](?::(?:[0-5][0-9]|60)(?:\.[0-9]+)?)?"
)
_TIME_PATTERN = rf"{_LOCAL_TIME_PATTERN}(?:Z|[+-][01][0-9](?::?[0-5][0-9])?)?"
_PATTERNS_BY_TYPE = {
    INT: _INTEGER_PATTERN,
    LONG: _INTEGER_PATTERN,
    DOUBLE: _DECIMAL_PATTERN,
    DATE: f"{_DATE_PATTERN}(?:T{_TIME_PATTERN})?",
}


def try_cast_string(text: Column, data_type: DataType) -> Column:
    """Cast ``text`` to ``data_type``, returning null if invalid. Dates drop any time component."""
    if data_type == TEXT:
        return text
    value = substring(text, 1, len("yyyy-MM-dd")) if data_type == DATE else text
    return when(
        text.rlike(rf"\A{_PATTERNS_BY_TYPE[data_type]}\z"),
        value.try_cast(data_type.simpleString()),
    )
