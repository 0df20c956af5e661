"""Align two word sequences using the patience diff algorithm."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence

Pair = tuple[int, int]


def align_words(text: Sequence[str], template: Sequence[str]) -> list[Pair]:
    """Return the index pairs of matching words, in increasing order in both sequences.

    Words that occur exactly once on each side are candidate anchors, and their longest increasing
    subsequence is selected. Each gap between anchors is then aligned the same way, since more words
    may be unique within the gap.
    """
    pairs = []
    gaps = [(range(len(text)), range(len(template)))]
    while gaps:
        text_range, template_range = gaps.pop()
        for end, remaining in ((0, slice(1, None)), (-1, slice(-1))):
            while (
                text_range
                and template_range
                and text[text_range[end]] == template[template_range[end]]
            ):
                pairs.append((text_range[end], template_range[end]))
                text_range = text_range[remaining]
                template_range = template_range[remaining]
        if not text_range or not template_range:
            continue
        template_index = _find_unique_word_positions(template, template_range)
        unique_words = _find_unique_word_positions(text, text_range).items()
        anchors = longest_increasing_subsequence(
            [
                (pos, template_index[word])
                for word, pos in unique_words
                if word in template_index
            ]
        )
        if anchors:
            pairs += anchors
            bounds = [
                (text_range.start - 1, template_range.start - 1),
                *anchors,
                (text_range.stop, template_range.stop),
            ]
            gaps += [
                (range(a + 1, b), range(c + 1, d))
                for (a, c), (b, d) in zip(bounds, bounds[1:])
            ]
    return sorted(pairs)


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return the longest subsequence with strictly increasing second elements, using patience sorting."""
    pile_tops, top_nodes = [], []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        top_nodes[pile : pile + 1] = [(pair, top_nodes[pile - 1] if pile else None)]
    subsequence = []
    node = top_nodes[-1] if top_nodes else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]


def _find_unique_word_positions(
    words: Sequence[str], positions: range
) -> dict[str, int]:
    word_positions = {}
    for pos in positions:
        word_positions[words[pos]] = None if words[pos] in word_positions else pos
    return {word: pos for word, pos in word_positions.items() if pos is not None}
