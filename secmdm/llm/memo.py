"""A bounded memo for values that depend on one word only.

Text repeats its words, so work done per distinct word is a small part of work done per
occurrence. Each Python worker keeps its own memo; it only saves time and never changes a result.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import Any, ClassVar


class Memo(dict):
    """``memo[key]`` is ``make(key)``, remembered for the latest keys.

    Keys live in two generations of at most ``size`` entries. When the young one is full it
    becomes the old one, and keys still in use move back when they are next read, so memory is
    bounded and frequent words stay. Python workers outlive the steps of a job, so a memo is emptied
    when another one takes over.
    """

    latest: ClassVar[Memo | None] = None

    def __init__(self, make: Callable[[Any], Any], size: int = 250_000, partner: Memo | None = None):
        super().__init__()
        self.make = make
        self.size = size
        self.partner = partner  # a memo that is used together with this one
        self.old: dict[Hashable, Any] = {}

    def take_over(self) -> Memo:
        """Makes this the worker's memo: what the one before it holds is freed."""
        if Memo.latest is not self:
            if Memo.latest is not None:
                Memo.latest.forget()
            Memo.latest = self
        return self

    def forget(self) -> None:
        self.clear()
        self.old = {}
        if self.partner is not None:
            self.partner.forget()

    def __missing__(self, key: Hashable) -> Any:
        value = self.old.get(key)
        if value is None:
            value = self.make(key)
        if len(self) >= self.size:
            self.old = dict(self)
            self.clear()
        self[key] = value
        return value
