"""Fault injection for failing a job at a chosen point."""

import itertools
from collections.abc import Iterator
from contextlib import contextmanager

import pytest


@contextmanager
def stops_at(owner: object, name: str, call: int = 1) -> Iterator[None]:
    """Patch `owner.name` to raise on call number `call` (1-based), and assert that the block fails with that error."""
    original = getattr(owner, name)
    call_counter = itertools.count(1)

    def fail_on_nth_call(*args, **kwargs):
        if next(call_counter) == call:
            raise RuntimeError("stopped by the test")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        monkeypatch.setattr(owner, name, fail_on_nth_call)
        yield
