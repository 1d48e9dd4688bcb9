"""Caches of Python workers, bounded by their memory."""

from __future__ import annotations

import sys
from typing import Any

# What a dict needs for an entry beside its key and value.
_ENTRY_BYTES = 100


class ByteBoundedCache(dict):
    """A dict that forgets all it holds once that takes more than ``limit`` bytes."""

    def __init__(self, limit: int):
        super().__init__()
        self._limit, self._bytes = limit, 0

    def keep(self, key: Any, value: Any) -> None:
        self._bytes += sys.getsizeof(key) + sys.getsizeof(value) + _ENTRY_BYTES
        if self._bytes > self._limit:
            self.clear()
            self._bytes = 0
        self[key] = value
