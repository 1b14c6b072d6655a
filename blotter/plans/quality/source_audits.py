"""Data quality audits for source data: feed extracts and CSV exports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    inline,
    length,
    lit,
    map_entries,
    map_keys,
    min_by,
    posexplode_outer,
    reverse,
    size,
    when,
)
from pyspark.sql.types import DataType, MapType

from blotter.functions.convert import try_cast_string
from blotter.functions.fingerprint import FINGERPRINT_COLUMNS, fingerprint_hashes
from blotter.schema import (
    DATE,
    DEFAULT_TEXT_WIDTH,
    DOUBLE,
    INT,
    LONG,
    SOURCE_COLUMNS,
    SOURCE_SCHEMA,
    TEXT,
    TEXT_WIDTHS,
    to_string_schema,
    concat_schemas,
)
from blotter.scratch import materialize
from blotter.sources import csv_files, feed


def check_extract_completeness(replies_df: DataFrame) -> DataFrame:
    """Check each extract's page and record counts against the total from its count request."""
    is_page = col("page_no").isNotNull()
    failed = col("failed")
    position = col("place")
    is_record = is_page & position.isNotNull()
    count_reply_id = when(
        ~is_page & ~failed & (coalesce(position, lit(0)) == 0), col("reply_id")
    )
    by_extract = _explode_reply_objects(replies_df).groupBy("extract_id")
    extracts_df = by_extract.agg(
        count_if(failed).alias("failed_replies"),
        min_by(try_cast_string(col("count"), LONG), count_reply_id).alias("announced"),
        min_by("batch_size", count_reply_id).alias("batch_size"),
        count_distinct(when(~failed, col("page_no"))).alias("pages_received"),
        count_if(is_record).alias("records"),
        count_distinct(when(is_record, True), *FINGERPRINT_COLUMNS).alias(
            "distinct_records"
        ),
    )
    batch_size = col("batch_size")
    pages_expected = when(batch_size > 0, floor(col("announced") / batch_size) + 1)
    is_complete = (
        (col("failed_replies") == 0)
        & (col("pages_received") == pages_expected)
        & (col("distinct_records") == col("announced"))
    )
    return extracts_df.select(
        "extract_id",
        "failed_replies",
        "announced",
        pages_expected.alias("pages_expected"),
        "pages_received",
        "records",
        "distinct_records",
        coalesce(is_complete, lit(False)).alias("complete"),
    )


def validate_feed_fields(replies_df: DataFrame) -> DataFrame:
    """Count non-null, uncastable and too-long values per run and field, and flag unknown fields."""
    records = explode(feed.reply_objects(MapType(TEXT, TEXT))).alias("record")
    values_df = (
        feed.pages(replies_df)
        .select("run_date", records)
        .select(
            "run_date",
            inline(_deduplicate_entries(col("record"))).alias("field_name", "value"),
        )
        .filter(col("value").isNotNull())
    )
    name, value = col("field_name"), col("value")

    def has_type(data_type: DataType) -> Column:
        return name.isin(
            [field.name for field in SOURCE_SCHEMA if field.dataType == data_type]
        )

    cast_failures = [
        when(has_type(t), try_cast_string(value, t).isNull())
        for t in (DATE, INT, DOUBLE)
    ]
    max_lengths = [when(name == column, width) for column, width in TEXT_WIDTHS.items()]
    is_too_long = has_type(TEXT) & (
        length(value) > coalesce(*max_lengths, lit(DEFAULT_TEXT_WIDTH))
    )
    return values_df.groupBy("run_date", name).agg(
        name.isin(*SOURCE_COLUMNS).alias("known"),
        count("*").alias("present"),
        count_if(coalesce(*cast_failures)).alias("unconvertible"),
        count_if(is_too_long).alias("too_long"),
    )


def reconcile_with_staging(replies_df: DataFrame, staged_df: DataFrame) -> DataFrame:
    """Reconcile records from extracts with no failed replies against staging, per report date.

    A record is ``stored`` if staging has an exact match, ``amended`` if only its report number
    matches, and ``missing`` otherwise. ``staged_only`` counts report numbers absent from the feed.
    The two sides are unioned and grouped instead of joined, so duplicates collapse before any shuffle.
    """
    feed_df = feed.page_records(
        feed.without_extracts(replies_df, feed.failed_replies(replies_df))
    )
    in_feed = col("in_feed")
    in_staging = col("in_staging")
    report_days_df = (
        _build_reconciliation_rows(feed_df, staged_df)
        .groupBy("dr_no", "date_rptd", *FINGERPRINT_COLUMNS)
        .agg(F.max("is_feed").alias("in_feed"), (~F.min("is_feed")).alias("in_staging"))
        .groupBy("dr_no", "date_rptd")
        .agg(
            count_if(in_feed).alias("feed_rows"),
            count_if(in_feed & in_staging).alias("stored"),
            F.max(in_staging).alias("in_staging"),
        )
    )
    # After aggregation, each report's window partition has at most one row per calendar day.
    report_window = Window.partitionBy("dr_no")
    has_report_number = col("dr_no").isNotNull()
    unmatched_count = col("feed_rows") - col("stored")
    is_report_staged = col("known")
    return (
        report_days_df.withColumns(
            {
                "known": has_report_number & F.max(in_staging).over(report_window),
                "never_fed": has_report_number
                & (F.max("feed_rows").over(report_window) == 0),
            }
        )
        .groupBy("date_rptd")
        .agg(
            F.sum("feed_rows").alias("feed_rows"),
            F.sum("stored").alias("stored"),
            F.sum(when(is_report_staged, unmatched_count).otherwise(0)).alias(
                "amended"
            ),
            F.sum(when(is_report_staged, 0).otherwise(unmatched_count)).alias(
                "missing"
            ),
            count_if("never_fed").alias("staged_only"),
        )
        .filter(col("date_rptd").isNotNull() & (col("feed_rows") > 0))
    )


def audit_export_files(lines_df: DataFrame, file_col: str = "file_id") -> DataFrame:
    """Count the lines a load would reject and the values it would cast to null, per export file."""
    cast_failure_count = sum(
        (
            col(f.name).isNotNull() & try_cast_string(col(f.name), f.dataType).isNull()
        ).cast("int")
        for f in SOURCE_SCHEMA
        if f.dataType != TEXT
    )
    is_well_formed = col("is_whole")
    is_empty = col("is_empty")
    flagged_df = lines_df.withColumns(
        {"is_whole": csv_files.is_well_formed(), "is_empty": col("line_text") == ""}
    )
    return (
        csv_files.parse_text_fields(flagged_df, keep=[file_col, "is_whole", "is_empty"])
        .groupBy(file_col)
        .agg(
            count("*").alias("data_lines"),
            count_if(is_well_formed).alias("well_formed"),
            count_if(is_empty).alias("empty_lines"),
            count_if(~is_well_formed & ~is_empty).alias("broken_lines"),
            F.sum(when(is_well_formed, cast_failure_count).otherwise(0)).alias(
                "unconvertible_values"
            ),
        )
    )


def infer_column_types(lines_df: DataFrame, file_col: str = "file_id") -> DataFrame:
    """Infer the narrowest type for each column of each export, and flag any loss of leading zeros.

    ``file_col`` is the column that identifies each line's source file.
    """
    numeric_types = (INT, LONG, DOUBLE)
    value = col("value")
    values_df = csv_files.parse_text_fields(
        lines_df.filter(csv_files.is_well_formed()), keep=[file_col]
    ).unpivot(file_col, list(SOURCE_COLUMNS), "column_name", "value")
    # Each numeric type widens the previous one, so a column needs the widest type among its values.
    dtypes = [*numeric_types, DATE, TEXT]
    type_matches = [
        when(try_cast_string(value, dtype).isNotNull(), i)
        for i, dtype in enumerate(dtypes)
    ]
    narrowest, widest = F.min("kind"), F.max("kind")
    is_numeric = widest < len(numeric_types)
    type_name = lit([dtype.simpleString() for dtype in dtypes])[widest]
    return (
        values_df.withColumn("kind", coalesce(*type_matches))
        .groupBy(file_col, "column_name")
        .agg(
            count(value).alias("filled"),
            when(is_numeric | (narrowest == widest), type_name)
            .otherwise(TEXT.simpleString())
            .alias("inferred_type"),
            coalesce(is_numeric & bool_or(value.rlike(r"\A0[0-9]")), lit(False)).alias(
                "loses_zeros"
            ),
        )
    )


def _explode_reply_objects(replies_df: DataFrame) -> DataFrame:
    """Return one row per reply object, with its index (``place``), ``count`` field and fingerprint.

    An empty or ``failed`` reply still yields one row, so all checks can share a single parse.
    """
    objects = feed.reply_objects(
        concat_schemas(to_string_schema(SOURCE_SCHEMA), feed.COUNT_SCHEMA)
    )
    reply_cols = ["extract_id", "reply_id", "batch_size", "page_no"]
    return (
        replies_df.select(*reply_cols, explode(array(objects)).alias("objects"))
        .select(
            *reply_cols,
            col("objects").isNull().alias("failed"),
            posexplode_outer("objects").alias("place", "object"),
        )
        .select(*reply_cols, "failed", "place", "object.*")
        .select(*reply_cols, "failed", "place", "count", *fingerprint_hashes())
    )


def _build_reconciliation_rows(feed_df: DataFrame, staged_df: DataFrame) -> DataFrame:
    """Union the report number, date and fingerprint of the feed rows and the relevant staged rows.

    Full staged rows are read only within the feed's date range; outside it, report numbers suffice.
    """
    key_cols = ["dr_no", "date_rptd", *fingerprint_hashes()]
    feed_keys_df = materialize(feed_df.select(key_cols))
    min_date, max_date = feed_keys_df.agg(
        F.min("date_rptd"), F.max("date_rptd")
    ).first()
    in_range_df = staged_df.filter(col("date_rptd").between(min_date, max_date)).select(
        key_cols
    )
    feed_reports_df = feed_keys_df.select("dr_no").distinct()
    matched_reports_df = (
        staged_df.select("dr_no").distinct().join(feed_reports_df, "dr_no", "left_semi")
    )
    staged_keys_df = in_range_df.unionByName(
        matched_reports_df, allowMissingColumns=True
    )
    return feed_keys_df.withColumn("is_feed", lit(True)).union(
        staged_keys_df.withColumn("is_feed", lit(False))
    )


def _deduplicate_entries(record: Column) -> Column:
    """Return the map's entries, keeping the last value of a duplicate key as typed parsing does."""
    keys = map_keys(record)
    entries = map_entries(record)

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return array_position(reverse(keys), entry["key"]) == size(keys) - index

    has_duplicates = size(array_distinct(keys)) < size(keys)
    return when(has_duplicates, F.filter(entries, is_last_occurrence)).otherwise(
        entries
    )
