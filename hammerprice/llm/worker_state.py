"""What a Python worker keeps from task to task: a few values, and no memory that it has freed.

The package's code travels to the executors with each task, so a module's own globals
start anew every time; a module registered by name in the process stays.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Hashable, Iterator
from types import ModuleType
from typing import Any

import pyarrow as pa

_NAME = "hammerprice_worker_state"


def kept(key: Hashable, make: Callable[[], Any]) -> Any:
    """The worker's value for ``key``, made on first use."""
    values = sys.modules.setdefault(_NAME, ModuleType(_NAME)).__dict__
    if key not in values:
        values[key] = make()
    return values[key]


def trimmed(batches: Iterator) -> Iterator:
    """The batches as they come; after the last one, freed memory goes back to the system.

    Workers outlive their tasks, so what the allocators hold back would be missing elsewhere.
    """
    yield from batches
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # the C library on Linux has it
    if trim:
        trim(0)
