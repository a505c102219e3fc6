"""Fault injection helpers that fail a job at a chosen point."""

from contextlib import contextmanager

import pytest

from squallmark.session import materialize
from squallmark.sources.warehouse import AppendTable, KeyedTable


def crash_before_writing(spec):
    """Inject a failure just before an append to the table, and expect the enclosed job to raise."""
    return _inject_write_failure(AppendTable, "append", spec, lambda _df: None)


def crash_while_writing(spec):
    """Inject a failure after committing half of the rows, simulating a crash while moving files."""

    def take_half(df):
        df = materialize(df)
        return df.limit((df.count() + 1) // 2)

    return _inject_write_failure(AppendTable, "append", spec, take_half)


def crash_after_writing(spec):
    """Inject a failure just after all rows have been appended to the table."""
    return _inject_write_failure(AppendTable, "append", spec, lambda df: df)


def crash_after_upserting(spec):
    """Inject a failure after an upsert has written both its rows and its commit record."""
    return _inject_write_failure(KeyedTable, "upsert", spec, lambda df: df)


@contextmanager
def _inject_write_failure(kind, method, spec, written_part):
    original_write = getattr(kind, method)

    def failing_write(table, df, **options):
        if table.spec.name != spec.name:
            return original_write(table, df, **options)
        if (output_df := written_part(df)) is not None:
            original_write(table, output_df, **options)
        raise RuntimeError("staged crash")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="staged crash"
    ):
        patch.setattr(kind, method, failing_write)
        yield
