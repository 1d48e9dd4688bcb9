"""Strings that share their parts.

Joining two ropes takes constant time however long they are, and comparing
them skips parts that are equal by their hash.
"""

from __future__ import annotations

_MODULUS, _BASE = (1 << 61) - 1, 1_000_003
# Shorter strings are kept whole.
_WHOLE = 64


class Rope:
    """A string, or two ropes one after the other."""

    __slots__ = ("size", "hash", "text", "left", "right")

    def __init__(self, text: str | None, left: Rope | None = None, right: Rope | None = None):
        self.text, self.left, self.right = text, left, right
        if text is None:
            self.size = left.size + right.size
            self.hash = (left.hash * pow(_BASE, right.size, _MODULUS) + right.hash) % _MODULUS
        else:
            self.size, self.hash = len(text), 0
            for letter in text:
                self.hash = (self.hash * _BASE + ord(letter)) % _MODULUS

    def __add__(self, other: Rope) -> Rope:
        if not other.size:
            return self
        if not self.size:
            return other
        if self.size + other.size <= _WHOLE:
            return Rope(str(self) + str(other))
        return Rope(None, self, other)

    def __lt__(self, other: Rope) -> bool:
        mine, others = [self], [other]
        while mine and others:
            a, b = mine.pop(), others.pop()
            if a.size == b.size and a.hash == b.hash:
                continue
            if a.text is None and (b.text is not None or a.size >= b.size):
                mine += (a.right, a.left)
                others.append(b)
            elif b.text is None:
                others += (b.right, b.left)
                mine.append(a)
            else:
                n = min(a.size, b.size)
                if a.text[:n] != b.text[:n]:
                    return a.text < b.text
                if a.size > n:
                    mine.append(Rope(a.text[n:]))
                if b.size > n:
                    others.append(Rope(b.text[n:]))
        return bool(others)

    def __str__(self) -> str:
        parts, left = [], [self]
        while left:
            rope = left.pop()
            if rope.text is None:
                left += (rope.right, rope.left)
            else:
                parts.append(rope.text)
        return "".join(parts)


def leaf(text: str) -> Rope:
    return Rope(text)


EMPTY = Rope("")
