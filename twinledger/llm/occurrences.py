"""Chain the window hits between a document and a benchmark item into occurrences, and validate each occurrence.

Windows that are consecutive in both texts form one occurrence, allowing for a few inserted or deleted words.
An occurrence is valid only if its slot substitutions are consistent: equal values in the item must map to equal values
in the document, and distinct values must stay distinct.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

from twinledger.llm.templates import NAME, NUMBER, UNIT, WORD


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for deciding whether a document contains a benchmark item.

    Windows of ``width`` tokens must cover ``min_tokens`` of the item's *item-specific* tokens, or a ``min_coverage``
    fraction of them if that is fewer; a shorter item is a single window. Item-specific tokens appear in no window
    shared with other items, so a common instruction is neither evidence of a match nor required for one. If they do
    not fill a window, all surrounding windows must match, and an item with no such tokens must match in full. Up to
    ``max_shift`` tokens may be inserted or deleted between two windows.

    A template is too generic unless at least ``min_words`` of the covered tokens, and at least a quarter of them, are
    not placeholders; such an item only matches verbatim. Name and unit substitutions must be strictly one-to-one. Only
    a ``min_number_consistency`` fraction of number substitutions must be, because two numbers in a question are often
    equal by coincidence.
    """

    width: int = 8
    min_tokens: int = 13
    min_coverage: float = 0.8
    max_shift: int = 8
    min_words: int = 4
    min_number_consistency: float = 0.75

    def needed(self, num_tokens: int) -> int:
        """Return how many of ``num_tokens`` tokens must be covered for a match."""
        return min(self.min_tokens, math.ceil(round(self.min_coverage * num_tokens, 9)))


class WindowHit(NamedTuple):
    """A window of a benchmark item found in a document.

    For each token, it holds the kind, whether the token is item-specific (``own``), and its value in the item (``was``)
    and in the document (``now``).
    """

    position: int
    item_position: int
    kinds: list[int]
    own: list[bool]
    was: list[bytes]
    now: list[bytes]


def find_best_occurrence(
    hits: Iterable[WindowHit], required_tokens: int, matching: MatchConfig
) -> tuple[int, int] | None:
    """Return the covered token count and substitution count of the best valid occurrence, or None if there is none.

    The best occurrence covers the most item tokens, with ties broken by fewest substitutions. It must cover at least
    ``required_tokens`` item-specific tokens. Hits must be sorted by document position, then by item position.
    """
    scores = (
        _judge(chain, required_tokens, matching)
        for chain in _chain_hits(hits, matching.max_shift)
    )
    return max(
        filter(None, scores), key=lambda score: (score[0], -score[1]), default=None
    )


def _chain_hits(hits: Iterable[WindowHit], max_shift: int) -> Iterator[list[WindowHit]]:
    """Group hits into chains, appending each to the chain it extends with the smallest shift between the two texts."""
    chains = {}
    shifts = sorted(range(-max_shift, max_shift + 1), key=abs)
    for hit in hits:
        offset = chain_offset = hit.position - hit.item_position
        for shift in shifts:
            last_hit = chains.get(offset + shift, [hit])[-1]
            if (
                last_hit.position < hit.position
                and last_hit.item_position < hit.item_position
            ):
                chain_offset += shift
                break
        chains[offset] = chains.pop(chain_offset, [])
        chains[offset].append(hit)
    return iter(chains.values())


def _judge(
    chain: list[WindowHit], required_tokens: int, matching: MatchConfig
) -> tuple[int, int] | None:
    covered = {
        hit.item_position + i: token
        for hit in chain
        for i, token in enumerate(zip(*hit[2:]))
    }
    kinds, is_item_specific, item_values, doc_values = map(list, zip(*covered.values()))
    if sum(is_item_specific) < required_tokens or kinds.count(WORD) < min(
        len(covered), max(matching.min_words, len(covered) / 4)
    ):
        return None

    # A slot at either end may include an adjacent word from outside the occurrence, such as "Question" before "Ben".
    for edge, has_affix in ((0, bytes.endswith), (-1, bytes.startswith)):
        replacements = [
            new for old, new in zip(item_values, doc_values) if old == item_values[edge]
        ]
        doc_values[edge] = min(
            (
                affix
                for affix in (*replacements, item_values[edge])
                if has_affix(doc_values[edge], affix)
            ),
            key=len,
        )
    pairs_by_kind = {kind: set() for kind in (WORD, NAME, NUMBER, UNIT)}
    for kind, *pair in zip(kinds, item_values, doc_values):
        pairs_by_kind[kind].add(tuple(pair))
    if (
        any(old != new for old, new in pairs_by_kind[WORD])
        or min(
            _score_consistency(pairs_by_kind[NAME]),
            _score_consistency(pairs_by_kind[UNIT]),
        )
        < 1
        or _score_consistency(pairs_by_kind[NUMBER]) < matching.min_number_consistency
    ):
        return None
    return len(covered), sum(
        old != new for pairs in pairs_by_kind.values() for old, new in pairs
    )


def _score_consistency(pairs: set[tuple[bytes, bytes]]) -> float:
    """Return the fraction of substitution pairs that could form a one-to-one mapping."""
    return min(len(set(values)) for values in zip(*pairs)) / len(pairs) if pairs else 1
