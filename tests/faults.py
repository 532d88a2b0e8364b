"""Fault injection for simulating a job crash at a specific point."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from hexloom.sources.folders import Folder


@contextmanager
def stopping_before_commit(table_name: str) -> Iterator[None]:
    """Inject a failure after a job writes the table's files but before it commits them, and assert that it raises."""
    original_create_text = Folder.create_text

    def create_text_or_fail(folder: Folder, name: str, text: str) -> None:
        if folder.path.endswith(f"/{table_name}"):
            raise OSError("stopped by the test")
        original_create_text(folder, name, text)

    with patch.object(Folder, "create_text", create_text_or_fail), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield
