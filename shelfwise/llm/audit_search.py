"""Minimum-cost path search through layers of transitions, with lexicographic tie-breaking.

A transition links two states, has a cost, and appends letters to the path's *audit* string. Dynamic
programming keeps the best audit per state. Audits are a persistent data structure: each is a node
that links to the audit it extends, so appending copies nothing. Each node also stores a rolling
hash and its ancestors at every power of two (binary lifting), so the first mismatch between two
audits is found in logarithmic time.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

HASH_BASE = 1_000_003
HASH_MODULUS = 2**61 - 1


class Transition(NamedTuple):
    """A weighted edge in a layer. Edges from the same `entry` must have distinct `letters`."""

    entry: int
    exit: int
    cost: int
    letters: str


Layer = Sequence[Transition]


class Audit:
    """A persistent string. `ancestors[k]` is the prefix without the last `2 ** k` letters."""

    __slots__ = ("ancestors", "hash", "length", "letter")

    def __init__(self, before: "Audit | None" = None, letter: str = ""):
        self.letter = letter
        self.length = 0
        self.hash = 0
        self.ancestors = []
        if before is not None:
            self.length = before.length + 1
            self.hash = (before.hash * HASH_BASE + ord(letter)) % HASH_MODULUS
            self.ancestors.append(before)
            for level in range(self.length.bit_length() - 1):
                self.ancestors.append(self.ancestors[level].ancestors[level])

    def extended(self, letters: str) -> "Audit":
        """Return this audit with `letters` appended."""
        audit = self
        for letter in letters:
            audit = Audit(audit, letter)
        return audit

    def prefix(self, length: int) -> "Audit":
        """Return the prefix holding the first `length` letters."""
        audit = self
        while audit.length > length:
            audit = audit.ancestors[(audit.length - length).bit_length() - 1]
        return audit

    def __lt__(self, other: "Audit") -> bool:
        left = self.prefix(other.length)
        right = other.prefix(self.length)
        for level in reversed(range(len(left.ancestors))):
            if level < len(left.ancestors):
                ancestor_pair = left.ancestors[level], right.ancestors[level]
                if ancestor_pair[0].hash != ancestor_pair[1].hash:
                    left, right = ancestor_pair
        # The hashes indicate that the prefixes before these nodes match. Verify this back to the
        # common ancestor, so a hash collision costs time but never gives a wrong result.
        is_less = self.length < other.length
        while left is not right:
            if left.letter != right.letter:
                is_less = left.letter < right.letter
            left = left.ancestors[0]
            right = right.ancestors[0]
        return is_less


class _Way(NamedTuple):
    cost: int
    audit: Audit
    last_move: Transition | None
    before: "_Way | None"


def find_best_path(layers: Iterable[Layer], entry: int, exit: int) -> list[Transition]:
    """Return the best path's transition per layer. `exit` must be reachable from `entry`."""
    path = _find_best_paths(layers, entry)[exit]
    transitions = []
    while path.before:
        transitions.append(path.last_move)
        path = path.before
    return transitions[::-1]


def collapse_layers(layers: Sequence[Layer]) -> list[Transition]:
    """Collapse `layers` into one equivalent layer for use in a longer search.

    Each transition emits only the rank of its audit among those from the same entry state. This
    breaks ties the same way as the full audits, provided that no audit is a prefix of another.
    """
    transitions = []
    for entry in sorted({transition.entry for transition in layers[0]}):
        paths = sorted(
            _find_best_paths(layers, entry).items(), key=lambda item: item[1].audit
        )
        transitions += [
            Transition(entry, state, path.cost, chr(65 + rank))
            for rank, (state, path) in enumerate(paths)
        ]
    return transitions


def _find_best_paths(layers: Iterable[Layer], entry: int) -> dict[int, _Way]:
    paths = {entry: _Way(0, Audit(), None, None)}
    for layer in layers:
        next_paths = {}
        for transition in layer:
            if path := paths.get(transition.entry):
                cost = path.cost + transition.cost
                best = next_paths.get(transition.exit)
                if best is None or cost <= best.cost:
                    audit = path.audit.extended(transition.letters)
                    if best is None or cost < best.cost or audit < best.audit:
                        next_paths[transition.exit] = _Way(
                            cost, audit, transition, path
                        )
        paths = next_paths
    return paths
