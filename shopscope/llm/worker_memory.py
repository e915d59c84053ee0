"""What Python worker processes remember from task to task.

Spark reuses its workers, so what one operator remembers would stay in memory while the next
ones run. Only the operator that a worker ran last keeps something there.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable
from typing import Any

import pyarrow as pa

_kept: dict[Any, Any] = {}


def remembered(key: Any, build: Callable[[], Any]) -> Any:
    """The object that ``build`` gave this worker for ``key``; any other one is given up."""
    if key not in _kept:
        make_room()
        _kept[key] = build()
    return _kept[key]


def make_room() -> None:
    """Give up what earlier operators remembered, and hand the memory back to the system."""
    if _kept:
        _kept.clear()
        pa.default_memory_pool().release_unused()
        if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # only some C libraries have it
            trim(0)
