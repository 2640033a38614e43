"""Fault injection for simulating job failures at commit boundaries."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from docketry.sources.store import Transaction


@contextmanager
def stopped_at_commit(number: int = 1, *, after: bool = False) -> Iterator[None]:
    """Fail the enclosed job just before commit ``number`` (1-based), or just after it if ``after`` is true."""
    original_commit, calls = Transaction.commit, []

    def commit_or_fail(transaction: Transaction) -> None:
        calls.append(transaction)
        if after or len(calls) < number:
            original_commit(transaction)
        if len(calls) == number:
            raise RuntimeError("stopped by the test")

    with patch.object(Transaction, "commit", commit_or_fail), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield
