"""DuckDB SQL fragments for feed and CSV parsing, used in the reference queries that tests check against."""

from blotter.schema import SOURCE_COLUMNS, SOURCE_SCHEMA

_TYPE_PATTERNS = {
    "int": "[+-]?[0-9]+",
    "bigint": "[+-]?[0-9]+",
    "double": r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)",
    "date": "[0-9]{4}-[0-9]{2}-[0-9]{2}(T([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9.]+)?Z?)?",
}


def try_cast_sql(expr: str, type_name: str) -> str:
    """Build SQL that casts a string expression to ``type_name``, yielding null for invalid values."""
    if type_name == "string":
        return expr
    value = f"left({expr}, 10)" if type_name == "date" else expr
    matches_pattern = f"regexp_full_match({expr}, '{_TYPE_PATTERNS[type_name]}')"
    return f"if({matches_pattern}, TRY_CAST({value} AS {type_name}), NULL)"


_TYPED_COLUMNS = ", ".join(
    f"{try_cast_sql(field.name, field.dataType.simpleString())} AS {field.name}"
    for field in SOURCE_SCHEMA
)
_JSON_FIELDS = ", ".join(f"(object ->> '{name}') AS {name}" for name in SOURCE_COLUMNS)

FEED_CTES = f"""
reply AS (
    SELECT *, NOT coalesce(
        http_status = 200 AND json_type(document) = 'ARRAY'
        AND len(list_filter(json_type(document, '$[*]'), lambda t: t <> 'OBJECT')) = 0, false
    ) AS failed
    FROM (SELECT *, if(json_valid(body), body, NULL) AS document FROM feed_replies)
),
page_object AS (
    SELECT reply_id, extract_id, run_date, page_no,
           unnest(range(len(objects)))::INT AS record_no, unnest(objects) AS object
    FROM (SELECT *, json_extract(document, '$[*]') AS objects
          FROM reply WHERE NOT failed AND page_no IS NOT NULL)
),
text_record AS (SELECT * EXCLUDE (object), {_JSON_FIELDS} FROM page_object),
feed_record AS (
    SELECT reply_id, extract_id, run_date, page_no, record_no, {_TYPED_COLUMNS} FROM text_record
),
sound_reply AS (
    SELECT * FROM reply WHERE extract_id NOT IN (SELECT extract_id FROM reply WHERE failed)
),
sound_record AS (SELECT * FROM feed_record WHERE reply_id IN (SELECT reply_id FROM sound_reply))
"""

_CSV_FIELDS = ", ".join(
    f"texts[{index}] AS {name}" for index, name in enumerate(SOURCE_COLUMNS, start=2)
)

EXPORT_CTES = f"""
split_line AS (
    SELECT *, regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^",][^,]*|)', 1) AS parts
    FROM export_lines WHERE line_no > 1
),
text_line AS (
    SELECT file_id, {_CSV_FIELDS}
    FROM (
        SELECT file_id, list_transform(parts, lambda part:
            nullif(if(part[1] = '"', replace(part[2:-2], '""', '"'), part), '')) AS texts
        FROM split_line WHERE len(parts) = 29 AND array_to_string(parts, ',') = line_text
    )
),
export_record AS (SELECT {_TYPED_COLUMNS} FROM text_line)
"""
