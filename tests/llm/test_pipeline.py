"""End-to-end tests for the corpus pipeline. The credential in the test corpus is fake."""

import corpus_pipeline
from blotter.llm import tables
from blotter.llm.__main__ import main
from blotter.scratch import materialize
from tests.comparison import values
from tests.llm.corpora import CLASHING_COLUMNS, generate_text, write_corpus


def test_each_stage_handles_its_target_rows_and_preserves_schema(spark, tmp_path):
    benchmark_text = generate_text(100, 30)
    long_text = generate_text(0, 3_000)
    texts = [
        long_text,
        generate_text(1, 80),
        f"{generate_text(2, 80)} password = hunter22 end",
        f"{generate_text(3, 80)} {benchmark_text} {generate_text(4, 20)}",
        long_text + " extra",
        generate_text(1, 80),
        generate_text(6, 80).upper(),
        None,
    ]
    data_dir = write_corpus(
        tmp_path, list(enumerate(texts)), [(1, benchmark_text)], extra=CLASHING_COLUMNS
    )
    docs_df = source_df = tables.read_documents(spark, data_dir)
    for (_, stage), expected_count in zip(
        corpus_pipeline.STAGES[:-1], (6, 4, 3, 3), strict=True
    ):
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == source_df.dtypes
        assert values(docs_df, "doc_id", "key", "row") == [
            (n, "other", "other") for n in range(expected_count)
        ]
    redacted_texts = [text.replace("hunter22", "[REDACTED]") for text in texts[:3]]
    expected = [(doc_id, text, len(text)) for doc_id, text in enumerate(redacted_texts)]
    assert values(docs_df, "doc_id", "text", "n_chars") == expected

    packed_df = corpus_pipeline.pack_sequences(spark, docs_df, data_dir)
    columns = ["doc_id", "start", "length", "ids_crc32"]
    assert values(corpus_pipeline.run(spark, data_dir), *columns) == values(
        packed_df, *columns
    )


def test_edge_case_corpus_keeps_one_copy_of_each_valid_text(spark, odd_corpus):
    first_chunks_df = corpus_pipeline.run(spark, odd_corpus).filter("start = 0")
    assert values(first_chunks_df, "doc_id") == [None, 6, 7, 7]


def test_each_stage_handles_unfiltered_edge_case_rows(spark, odd_corpus):
    docs_df = tables.read_documents(spark, odd_corpus)
    row_counts = [
        len(stage(spark, docs_df, odd_corpus).collect())
        for _, stage in corpus_pipeline.STAGES
    ]
    assert row_counts[:4] == [5, 11, 13, 15]


def test_empty_corpus_produces_no_chunks(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()


def test_cli_runs_query_and_writes_result(spark, odd_corpus, tmp_path):
    main(["benchmark_overlaps", odd_corpus, str(tmp_path / "result")])
    result_df = spark.read.parquet(str(tmp_path / "result"))
    assert values(result_df.filter("contaminated"), "doc_id") == [0, 1]
