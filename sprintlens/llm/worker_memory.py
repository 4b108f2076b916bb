"""What a Python worker keeps from one task to the next.

Spark gives the same workers to later jobs. What they keep for one job takes memory from all others.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable
from functools import lru_cache

_caches: list[Callable] = []


def kept_by_worker(most: int) -> Callable[[Callable], Callable]:
    """Keep the last `most` results of a function until `forget_kept` is called in the same worker."""

    def keep(make: Callable) -> Callable:
        cached = lru_cache(maxsize=most)(make)
        _caches.append(cached)
        return cached

    return keep


def forget_kept() -> None:
    """Drop all that earlier tasks have kept; a task that needs it again makes it anew."""
    held = [cached for cached in _caches if cached.cache_info().currsize]
    for cached in held:
        cached.cache_clear()
    # Many small objects leave gaps in the heap, which glibc gives back only when asked to.
    if held and sys.platform == "linux" and (trim := getattr(ctypes.CDLL(None), "malloc_trim", None)):
        trim(0)
