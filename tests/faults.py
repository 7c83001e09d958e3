"""Fault injection helpers that make a job fail at a specific point."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from creaseline.sources.table import Table


class Crash(Exception):
    """Raised to simulate a crash of the whole application."""


@contextmanager
def crash_on_commit(path: str) -> Iterator[None]:
    """Raise ``Crash`` after the table at ``path`` writes its new files but before it commits them."""
    original_publish = Table._publish

    def failing_publish(table: Table, *args) -> None:
        if table.path == path:
            raise Crash(path)
        original_publish(table, *args)

    with patch.object(Table, "_publish", failing_publish):
        yield
