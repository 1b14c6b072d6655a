"""Jobs that extract small samples from large tables for test runs."""

from pyspark.sql import DataFrame

from blotter.operators.sampling import take_first_rows, with_random_id
from blotter.schema import SOURCE_COLUMNS
from blotter.sources import csv_files
from blotter.workspace import JobResult, Workspace

SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 123
PREVIEW_ROWS = 10
HEAD_ROWS = 10_000


def sample_csv(
    path: str,
    workspace: Workspace,
    fraction: float = SAMPLE_FRACTION,
    infer_types: bool = False,
) -> JobResult:
    """Run `tag_sample` on any CSV with a header, reading columns as strings or inferring types."""
    read_fn = (
        csv_files.read_with_inferred_types if infer_types else csv_files.read_as_text
    )
    return tag_sample(read_fn(workspace.spark, path), workspace, fraction)


def tag_sample(
    df: DataFrame,
    workspace: Workspace,
    fraction: float = SAMPLE_FRACTION,
    seed: int = SAMPLE_SEED,
) -> JobResult:
    """Sample each row with probability ``fraction`` and assign it a random ID.

    The sample is written first so that the count, preview and downstream reads see the same IDs.
    """
    sample_df = workspace.table("sample").replace(
        with_random_id(df.sample(fraction, seed))
    )
    preview = [row.asDict() for row in sample_df.take(PREVIEW_ROWS)]
    return workspace.finish(
        "tag_sample", sample_df, sampled_rows=sample_df.count(), preview=preview
    )


def export_head_csv(
    staged_df: DataFrame, workspace: Workspace, count: int = HEAD_ROWS
) -> JobResult:
    """Write the first ``count`` staged rows, ordered by ``id``, as CSV in the export layout."""
    head_df = take_first_rows(staged_df, "id", count).select(
        "row_index", *SOURCE_COLUMNS
    )
    output_table = workspace.csv("head_extract")
    written_df = output_table.replace(head_df)
    return workspace.finish(
        "write_head", written_df, output=output_table.commits()[-1].path
    )
