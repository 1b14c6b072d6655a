"""Factories for small test corpora. All text is synthetic."""

import random
import re
import string
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

Rows = list[tuple[int | None, str | None]]

_SYLLABLES = "ba ke li mo nu pra ste tio ven wor cal dun fé gri hol".split()
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names that the operators use internally.
CLASHING_COLUMNS = [
    *"key row copy first spans masked score kept bytes at anchor fingerprint component ids".split(),
    *"n_words start length offset sequence_id toxic votes count word item_id a.b".split(),
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences and lines of synthetic words, some of which occur frequently."""
    rng, parts = random.Random(seed), []
    for index in range(num_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.choice([1, 2, 2, 3])))
        word = word.capitalize() if index % 11 == 0 else word
        parts.append(
            word + (".\n" if index % 33 == 32 else ". " if index % 11 == 10 else " ")
        )
    return "".join(parts).rstrip()


def lower(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").translate(_LOWER_CASE)


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_rows() -> Rows:
    """Build rows with nulls, blanks, unusual characters, very long texts and duplicate rows and ids."""
    texts = [
        None,
        "",
        " \t\r\n\v\f",
        "One",
        "Two Words",
        "ÉCOLE Straße İstanbul 東京 😀😀 no\xa0break\u2003em\u2028line"
        "\x85next \0 nul \x1f",
        "Жилой дом,  стоит\u3000тут\n\n\n e\u0301 \u0301x "
        "<|endoftext|> it's \ufdd0 \ufeff 12,5.",
        "x" * 30_000,
        "again " * 3_000,
        generate_text(1, 30_000),
        generate_text(2, 120),
    ]
    rows = list(enumerate(texts, start=-3))
    return [
        *rows,
        rows[-1],
        (rows[-1][0], generate_text(3, 90)),
        (None, generate_text(4, 70)),
        (None, None),
    ]


def make_docs_df(
    spark: SparkSession, rows: Rows, id_column: str = "doc_id"
) -> DataFrame:
    """Create a DataFrame from (id, text) pairs."""
    return spark.createDataFrame(_table(rows, id_column))


def write_corpus(
    data_dir: Path,
    docs: Rows,
    benchmark: Rows = (),
    toxic: list[tuple] = (),
    extra: list[str] = (),
) -> str:
    """Write the corpus tables with small row groups. ``extra`` lists columns to add to every table."""
    lengths = pa.array([text and len(text) or None for _, text in docs], pa.int64())
    labels_schema = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
    tables = {
        "documents": _table(docs, "doc_id").append_column("n_chars", lengths),
        "benchmark": _table(benchmark, "item_id"),
        "labels": pa.Table.from_pylist(
            [dict(zip(labels_schema.names, row)) for row in toxic], labels_schema
        ),
    }
    data_dir.mkdir(exist_ok=True)
    for name, table in tables.items():
        for column in extra:
            if column not in table.column_names:
                table = table.append_column(column, pa.repeat("other", len(table)))
        pq.write_table(
            table, data_dir / f"{name}.parquet", row_group_size=max(5, len(table) // 6)
        )
    return str(data_dir)


def read_rows(
    data_dir: str, table: str = "documents", column: str = "text"
) -> list[tuple]:
    """Read (``doc_id``, column value) pairs from a Parquet table."""
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet")
    return list(zip(arrow_table["doc_id"].to_pylist(), arrow_table[column].to_pylist()))


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a statement in DuckDB, with the corpus tables registered as views."""
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual: DataFrame, expected: list[tuple]) -> None:
    """Assert that the rows match, including duplicates, ignoring order."""
    assert sorted(map(repr, map(tuple, actual.collect()))) == sorted(
        map(repr, expected)
    )


def _table(rows: Rows, id_column: str) -> pa.Table:
    schema = pa.schema({id_column: pa.int64(), "text": pa.string()})
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
