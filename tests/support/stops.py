"""Fault injection for simulating a job crash at a chosen step."""

from __future__ import annotations

import contextlib
import itertools
from collections.abc import Iterator
from unittest import mock


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


@contextlib.contextmanager
def stopping(
    owner: type, method: str, *, call: int = 1, afterwards: bool = False
) -> Iterator[None]:
    """Patch a method to raise ``SimulatedCrash`` on invocation number ``call``.

    That invocation is skipped unless ``afterwards`` is set, in which case it runs before the crash.
    """
    original = getattr(owner, method)
    call_counter = itertools.count(1)

    def inject_crash(*args: object, **kwargs: object) -> object:
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if afterwards:
            original(*args, **kwargs)
        raise SimulatedCrash

    with mock.patch.object(owner, method, inject_crash):
        yield
