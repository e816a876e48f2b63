"""A bounded memory of computed values."""

from __future__ import annotations

from collections.abc import Callable


class Remembered(dict):
    """Remembers ``make(key)`` for the keys asked for.

    At ``bound`` keys the older ones become a reserve that replaces the last one.  A key in the
    reserve comes back without being made again, so frequent keys stay while rare ones go.
    """

    def __init__(self, make: Callable, bound: int):
        super().__init__()
        self.make, self.bound, self.reserve = make, bound, {}

    def __missing__(self, key):
        if len(self) >= self.bound:
            self.reserve = dict(self)
            self.clear()
        value = self.reserve.get(key)
        self[key] = value = self.make(key) if value is None else value
        return value
