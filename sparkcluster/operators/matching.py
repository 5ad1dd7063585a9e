"""Stable numbers for refitted clusters."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import permutations


def best_renumbering(shared: Mapping[tuple[int, int], int], k: int) -> tuple[int, ...]:
    """The number to give each of k labels so that most points keep their old one.

    ``shared`` counts points by (label, old number). Old numbers outside 0 to
    k − 1 match nothing. On a tie the first renumbering in ascending order wins.
    All k! of them are tried, so k should stay below ten.
    """
    return max(permutations(range(k)), key=lambda numbers: sum(shared.get(pair, 0) for pair in enumerate(numbers)))
