"""Looking into physical plans."""

import re
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from unittest.mock import patch

from pyspark.sql.classic.dataframe import DataFrame

_OPERATOR_PATTERN = re.compile(r"^([ :+-]*)(?:\*\(\d+\) )?(\w+)(.*)", re.MULTILINE)


def get_physical_plan(rows: DataFrame) -> str:
    """The physical plan as text."""
    return rows._jdf.queryExecution().executedPlan().toString()


def get_plan_operators(rows: DataFrame) -> list[str]:
    """The names of the plan's operators, from the result down to the scans."""
    return [name for _, name, _ in _OPERATOR_PATTERN.findall(get_physical_plan(rows))]


def iter_file_scans(text: str) -> Iterator[tuple[str, list[str]]]:
    """Each file scan's description, and the operators above it from the nearest to the result."""
    above = []
    for indent, name, description in _OPERATOR_PATTERN.findall(text):
        above = [(depth, step) for depth, step in above if depth < len(indent)]
        if name == "FileScan":
            yield description, [step for _, step in reversed(above)]
        above.append((len(indent), name))


@contextmanager
def executed_plans() -> Iterator[list[str]]:
    """Gathers the plan of all that is written, collected or checkpointed inside the block."""
    seen = []

    def noting(action):
        def note_and_act(rows, *arguments):
            seen.append(get_physical_plan(rows))
            return action(rows, *arguments)

        return note_and_act

    with ExitStack() as patches:
        for name in ("collect", "count", "checkpoint", "toArrow"):
            patches.enter_context(
                patch.object(DataFrame, name, noting(getattr(DataFrame, name)))
            )
        noted_write = property(noting(DataFrame.write.fget))
        patches.enter_context(patch.object(DataFrame, "write", noted_write))
        yield seen
