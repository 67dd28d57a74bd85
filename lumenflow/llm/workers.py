"""What a Python worker keeps from one task to the next, such as a loaded vocabulary."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Hashable
from typing import Any

import pyarrow as pa

_kept: dict[Hashable, Any] = {}
#: Only the GNU C library needs to be told to return freed memory, and only it has this function.
_trim = getattr(ctypes.CDLL(None), "malloc_trim", None)


def keep[T](key: Hashable, make: Callable[[], T]) -> T:
    """What this worker process made for ``key``. It keeps one thing only, as workers serve one operator after another."""
    if key not in _kept:
        keep_nothing()
        _kept[key] = make()
    return _kept[key]


def keep_nothing() -> None:
    """Free what an operator before this one left, and return unused memory to the system."""
    _kept.clear()
    pa.default_memory_pool().release_unused()
    if _trim:
        _trim(0)
