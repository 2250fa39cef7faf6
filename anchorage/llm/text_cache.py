"""A bounded memory for what was worked out about words and other pieces of text."""

from __future__ import annotations

import weakref

# About what an entry takes besides the letters of its key.
ENTRY_BYTES = 150


class TextCache(dict):
    """A dictionary with texts or bytes as keys that holds about ``max_bytes``; beyond that it starts anew.

    A process works on one task at a time, so the dictionary in use empties the
    one used before it: a worker that serves many jobs holds only one of them.
    """

    _in_use: weakref.ref[TextCache] | None = None

    def __init__(self, max_bytes: int = 80_000_000) -> None:
        super().__init__()
        self._max_bytes = max_bytes
        self._used = 0

    def missing(self, keys: set[str | bytes]) -> set[str | bytes]:
        """Those of ``keys`` that the caller has to add now; all of them if the dictionary had to be emptied."""
        before = TextCache._in_use and TextCache._in_use()
        if before is not self:
            if before is not None:
                before.forget()
            TextCache._in_use = weakref.ref(self)
        new = {key for key in keys if key not in self}
        size = sum(map(len, new)) + ENTRY_BYTES * len(new)
        if self and self._used + size > self._max_bytes:
            self.forget()
            return self.missing(keys)
        self._used += size
        return new

    def forget(self) -> None:
        self.clear()
        self._used = 0
