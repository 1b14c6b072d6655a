"""Train a toxicity classifier on labeled documents and score a corpus with it."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from blotter.llm.documents import bounded_sample, document_id, text_or_empty
from blotter.llm.subwords import Bags, SubwordModel, fit
from blotter.llm.texts import MEGABYTE, slice_batches
from blotter.scratch import materialize, tidied_up

_SLICE_BYTES = 2 * MEGABYTE


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 10_000,
    max_bytes: int = 12 * MEGABYTE,
    bucket_bits: int = 20,
) -> SubwordModel:
    """Fit the subword model to the texts that ``labels`` marks as ``toxic`` (1) or not (0).

    Training runs in a single task on a random sample of each class, limited to ``max_rows`` full
    texts and ``max_bytes``. Texts are deduplicated within each class. Labels that are null or not
    0/1, or whose ``doc_id`` is null or unmatched, are ignored. With no labels, all texts score 0.5.
    """

    def sample_per_class(df: DataFrame, *limits: int) -> DataFrame:
        non_toxic_df, toxic_df = (
            bounded_sample(df.filter(col("toxic") == label), *limits)
            for label in (0, 1)
        )
        return non_toxic_df.union(toxic_df)

    def fit_sample(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bags, targets = [], []
        for batch in slice_batches(batches, _SLICE_BYTES):
            bags.append(Bags.of(batch["text"], bucket_bits))
            targets += batch["toxic"].to_pylist()
        model = fit(bags, np.array(targets, int), bucket_bits)
        yield pa.record_batch({"model": [model.to_bytes()]})

    # Sample the labels first so they are small enough to broadcast and the join shuffles no text.
    sampled_labels_df = sample_per_class(
        labels.select("doc_id", "toxic").dropna(), max_rows
    ).distinct()
    with tidied_up(docs.sparkSession):
        texts_df = docs.select("doc_id", text_or_empty().alias("text"))
        labeled_df = materialize(texts_df.join(broadcast(sampled_labels_df), "doc_id"))
        sample_df = sample_per_class(labeled_df, max_rows, max_bytes)
        train_df = sample_df.select("text", col("toxic").cast("int")).distinct()
        sorted_df = train_df.repartition(1).sortWithinPartitions("text", "toxic")
        model_row = sorted_df.mapInArrow(fit_sample, "model binary").first()
    if model_row is None:
        return fit([], np.zeros(0, int), bucket_bits)
    return SubwordModel.from_bytes(model_row["model"])


def score(docs: DataFrame, model: SubwordModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability that its full text is toxic.

    The score depends only on the text. Null texts and texts with no words are scored by the model's
    bias alone. Duplicate rows and null ids are scored normally, and empty input returns no rows.
    """
    predict = model.predictor()
    bucket_bits = model.bucket_bits

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _SLICE_BYTES):
            scores = predict(Bags.of(batch["text"], bucket_bits))
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

    return docs.select(document_id(), "text").mapInArrow(
        score_batches, "doc_id long, score double"
    )
