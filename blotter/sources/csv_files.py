"""CSV with a header row, used for reading source exports and writing cleaned outputs.

An export line has an unnamed row index and the 28 source columns. Exports are read as text and then
parsed, so that malformed lines can be quarantined verbatim and files stay splittable.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    count,
    explode,
    from_csv,
    inline,
    monotonically_increasing_id,
    struct,
    when,
)

from blotter.operators.columns import conform_to_schema
from blotter.schema import SOURCE_COLUMNS, SOURCE_SCHEMA, TEXT, make_schema
from blotter.scratch import materialize
from blotter.sources.folders import FileFormat

EXPORT_FIELDS = ("_c0", *SOURCE_COLUMNS)

# Quotes inside a field are escaped by doubling; there is no other escape character.
_DIALECT = {"quote": '"', "escape": '"', "charToEscapeQuoteEscaping": '"'}
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
_HEADER_PATTERN = (
    r"(?i)\A[^,]*" + "".join(f', *"?{name}"? *' for name in SOURCE_COLUMNS) + r"\z"
)

# Values round-trip: null is an empty field, an empty string is "", and whitespace and line breaks
# are preserved. Spark also reads "" as null unless nullValue is set to something else.
CSV = FileFormat(
    "csv",
    write_options={
        **_DIALECT,
        "header": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
    read_options={
        **_DIALECT,
        "header": "true",
        "multiLine": "true",
        "lineSep": "\n",
        "nullValue": "\0null\0",
        "mode": "FAILFAST",
    },
)


def read_data_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the export files at ``path`` as lines with their ``file``, skipping each file's header.

    The header must list the source columns in order (case-insensitive). A single pass validates it
    and records all lines that match the header pattern, so the files can still be split across tasks.
    """
    line = col("line_text")
    lines = spark.read.text(path).select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        col("value").alias("line_text"),
    )
    header_stats = materialize(
        lines.withColumn("place", struct("block", monotonically_increasing_id()))
        .groupBy("file", when(line.rlike(_HEADER_PATTERN), line).alias("line_text"))
        .agg(F.min("place").alias("place"), count("*").alias("copies"))
        .withColumn(
            "is_first", col("place") == F.min("place").over(Window.partitionBy("file"))
        )
    )
    if invalid_header := header_stats.filter(col("is_first") & line.isNull()).first():
        expected = ",".join(["<index>", *SOURCE_COLUMNS])
        raise ValueError(
            f"The first line of {invalid_header.file} is not the header {expected}"
        )
    repeat_count = (col("copies") - col("is_first").cast("long")).cast("int")
    repeated_line = explode(array_repeat(line, repeat_count))
    repeated_headers = header_stats.filter(line.isNotNull()).select(
        "file", repeated_line
    )
    return (
        lines.filter(~line.rlike(_HEADER_PATTERN))
        .select("file", line)
        .union(repeated_headers)
    )


def get_archived_data_lines(export_lines: DataFrame) -> DataFrame:
    """Drop the header lines from a table of archived exports (one row per ``file_id`` and line)."""
    return export_lines.filter(col("line_no") > 1)


def is_well_formed() -> Column:
    """Check that a data line has exactly the expected number of fields and no unclosed quotes."""
    return col("line_text").rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(EXPORT_FIELDS) - 1}}}\z"
    )


def parse_text_fields(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Split lines into the export's fields, untrimmed. Empty and missing fields are null."""
    schema_ddl = make_schema(**dict.fromkeys(EXPORT_FIELDS, TEXT)).simpleString()
    # Unlike a projection, a generator guarantees that each line is parsed once for all its fields.
    return lines.select(
        *keep, inline(array(from_csv("line_text", schema_ddl, _DIALECT)))
    )


def parse_typed_reports(lines: DataFrame) -> DataFrame:
    """Parse well-formed lines into the source schema. Values that cannot be cast become null."""
    return conform_to_schema(
        parse_text_fields(lines.filter(is_well_formed())), SOURCE_SCHEMA
    )


def read_as_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV with a header row, treating every column as a string."""
    return spark.read.options(header=True, **_DIALECT).csv(path)


def read_with_inferred_types(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV with a header row, inferring types from all values. Codes may lose leading zeros."""
    return spark.read.options(header=True, inferSchema=True, **_DIALECT).csv(path)
