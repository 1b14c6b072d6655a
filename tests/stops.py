"""Stopping a job in the middle, to see what a restart makes of it."""

import itertools
from collections.abc import Callable
from unittest.mock import patch

from pyspark.errors import StreamingQueryException

from blotter.sources.folders import _FolderTable


class Stopped(Exception):
    """Stands for a job that was killed."""


def run_with_crash_at_write(
    job: Callable[[], object], write_no: int, after_commit: bool = False
) -> bool:
    """Run the job until just before or after it commits its table write ``write_no``, from 0.

    Returns false if the job ended without getting there.
    """
    writes = itertools.count()
    mark_finished = _FolderTable._mark_finished

    def stop_or_mark(table, path):
        stop = next(writes) == write_no
        if after_commit or not stop:
            mark_finished(table, path)
        if stop:
            raise Stopped(path)

    with patch.object(_FolderTable, "_mark_finished", stop_or_mark):
        try:
            job()
        except (Stopped, StreamingQueryException) as error:
            if not isinstance(error, Stopped) and Stopped.__name__ not in str(error):
                raise
            return True
    return False
