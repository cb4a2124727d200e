"""Fault injection that simulates a cluster failure partway through a job."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from cohortlens.sources import files
from cohortlens.sources.store import Table


@contextmanager
def stopped_at(table: Table, write: int = 1, *, finished: bool) -> Iterator[None]:
    """Fail the table's nth write just before it commits (just after if `finished`) and assert the block raises."""
    original_touch, marker_paths = files.touch, []

    def touch_or_fail(spark, path):
        if f"/{table.name}/batch=" in path:
            marker_paths.append(path)
            if len(marker_paths) == write:
                if finished:
                    original_touch(spark, path)
                raise RuntimeError("stopped by the test")
        original_touch(spark, path)

    with patch.object(files, "touch", touch_or_fail), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield
