"""One large object per Python worker, kept from task to task."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import TypeVar

T = TypeVar("T")
_held: dict[Hashable, object] = {}


def held(key: Hashable, make: Callable[[], T]) -> T:
    """The object of this key; the one that another job left in the worker goes first."""
    if key not in _held:
        _held.clear()
        _held[key] = make()
    return _held[key]
