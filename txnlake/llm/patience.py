"""Patience diff: align two sequences on the elements that occur exactly once in each."""

from bisect import bisect_left
from collections.abc import Hashable, Sequence
from operator import itemgetter


class IndexedSequence:
    """A sequence with an index from each element to its positions. Build it once and reuse it across alignments."""

    def __init__(self, items: Sequence[Hashable]):
        self.items = items
        self._places: dict[Hashable, list[int]] = {}
        for position, item in enumerate(items):
            self._places.setdefault(item, []).append(position)

    def only_place(self, item: Hashable, search_range: range) -> int | None:
        """Return the position of `item` if it occurs exactly once in `search_range`, otherwise None."""
        positions = self._places.get(item, ())
        first = bisect_left(positions, search_range.start)
        return (
            positions[first]
            if bisect_left(positions, search_range.stop, first) == first + 1
            else None
        )


def _unique_in_both(
    old: IndexedSequence, old_range: range, new: IndexedSequence, new_range: range
) -> list[tuple[int, int]]:
    """Return the (old, new) positions of elements that occur exactly once in each range, sorted by new position."""
    shorter, shorter_range = (
        (old, old_range) if len(old_range) < len(new_range) else (new, new_range)
    )
    items = shorter.items[shorter_range.start : shorter_range.stop]
    pairs = (
        (old.only_place(item, old_range), new.only_place(item, new_range))
        for item in items
    )
    return sorted((pair for pair in pairs if None not in pair), key=itemgetter(1))


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest subsequence of `pairs` that increases in the first element, using patience sorting.

    `pairs` must already be sorted by the second element.
    """
    pile_tops, chains = [], []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair)
        pile_tops[pile : pile + 1] = [pair]
        chains[pile : pile + 1] = [(pair, chains[pile - 1] if pile else None)]
    chain = chains[-1] if chains else None
    subsequence = []
    while chain:
        pair, chain = chain
        subsequence.append(pair)
    return subsequence[::-1]


def align(old: IndexedSequence, new: IndexedSequence) -> list[tuple[int, int]]:
    """Return the (old, new) positions of matching elements, in increasing order on both sides.

    The common prefix and suffix are matched first. Between them, the longest increasing subsequence of
    unique common elements provides anchors, and each gap around the anchors is aligned in the same way. Only
    the shorter side of a gap is scanned, so a short sequence aligns quickly against one of any length.
    """
    matches = []
    gaps = [(0, len(old.items), 0, len(new.items))]
    while gaps:
        old_start, old_end, new_start, new_end = gaps.pop()
        while (
            old_start < old_end
            and new_start < new_end
            and old.items[old_start] == new.items[new_start]
        ):
            matches.append((old_start, new_start))
            old_start = old_start + 1
            new_start = new_start + 1
        while (
            old_start < old_end
            and new_start < new_end
            and old.items[old_end - 1] == new.items[new_end - 1]
        ):
            old_end, new_end = old_end - 1, new_end - 1
            matches.append((old_end, new_end))
        anchors = _longest_increasing_subsequence(
            _unique_in_both(
                old, range(old_start, old_end), new, range(new_start, new_end)
            )
        )
        if anchors:
            matches += anchors
            boundaries = [(old_start - 1, new_start - 1), *anchors, (old_end, new_end)]
            gaps += [
                (low[0] + 1, high[0], low[1] + 1, high[1])
                for low, high in zip(boundaries, boundaries[1:])
            ]
    return sorted(matches)
