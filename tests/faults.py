"""Fault injection helpers: job crashes during or after a write, and task failures."""

from contextlib import contextmanager

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from docktide.sources.table import Table


@contextmanager
def crash_after_writing(*table_names: str):
    """Inject a crash after a write to any of the named tables, and assert that the block raises."""
    original_write = Table._write

    def write_then_fail(table, *args):
        original_write(table, *args)
        if table.spec.name in table_names:
            raise OSError("simulated crash")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated crash"
    ):
        patch.setattr(Table, "_write", write_then_fail)
        yield


@contextmanager
def crash_inside_write(table_name: str):
    """Inject a crash after writing only one row to the table, and assert that the block raises."""
    original_write = Table._write

    def write_partial_then_fail(table, df, *args):
        original_write(
            table, df.limit(1) if table.spec.name == table_name else df, *args
        )
        if table.spec.name == table_name:
            raise OSError("simulated crash")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated crash"
    ):
        patch.setattr(Table, "_write", write_partial_then_fail)
        yield


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Pass rows through unchanged, but fail each task's first attempt after it yields them."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("simulated loss of an executor")

    return df.mapInArrow(yield_then_fail, df.schema)
