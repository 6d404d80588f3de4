"""Helpers for injecting job and task failures and detecting which files a job modified."""

import itertools
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

from pyspark import TaskContext


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stop_at(target, attr_name, call=1):
    """Patch a function or method to raise ``SimulatedCrash`` instead of running the given call."""
    original = getattr(target, attr_name)
    call_counter = itertools.count(1)

    def fail_on_nth_call(*args, **kwargs):
        if next(call_counter) == call:
            raise SimulatedCrash(f"stopped at {attr_name}")
        return original(*args, **kwargs)

    with mock.patch.object(target, attr_name, fail_on_nth_call):
        yield


def fail_first_task_attempts(df):
    """Return the same rows, but fail each task's first attempt after it yields all its batches."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("the task was lost")

    return df.mapInArrow(yield_then_fail, df.schema)


def get_data_file_mtimes(directory):
    """Return the modification time of each data file under a directory, keyed by path."""
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("part-*")}
