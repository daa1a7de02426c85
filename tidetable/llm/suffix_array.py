"""A word-level suffix array over one shard of training texts, with vectorized batch search."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc

from tidetable.llm.words import Words, ranges, start_offsets

_OCCURRENCES_AT_ONCE = 1 << 20
_NO_WORD = -1


class Matches(NamedTuple):
    """Maximal exact matches between texts and query items. Offsets and lengths are in words."""

    text: np.ndarray
    start: np.ndarray
    item: np.ndarray
    item_start: np.ndarray
    length: np.ndarray


def sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Return the suffix start offsets of a non-negative integer sequence, in lexicographic order.

    Uses prefix doubling: suffixes are first sorted by as many symbols as fit in one integer, then
    only tied suffixes are re-sorted, doubling the prefix length each round.
    """
    count = len(symbols)
    bits = (int(symbols.max(initial=0)) + 1).bit_length()
    prefix_len = 63 // bits
    padded = np.append(symbols.astype(np.int64) + 1, np.zeros(prefix_len, np.int64))
    keys = np.zeros(count, np.int64)
    for offset in range(prefix_len):
        keys = keys << bits | padded[offset : offset + count]

    order = np.arange(count)
    tied = np.arange(count)
    ranks = np.zeros(count + 1, np.int64)
    while len(tied):
        key_order = np.argsort(keys)
        suffixes = order[tied][key_order]
        keys = keys[key_order]
        order[tied] = suffixes
        is_first = np.append(True, keys[1:] != keys[:-1])
        ranks[suffixes] = np.maximum.accumulate(np.where(is_first, tied + 1, 0))
        still_tied = ~(is_first & np.append(is_first[1:], True))
        tied = tied[still_tied]
        suffixes = suffixes[still_tied]
        keys = (
            ranks[suffixes] * (count + 1)
            + ranks[np.minimum(suffixes + prefix_len, count)]
        )
        prefix_len *= 2
    return order


class SuffixArray:
    """A generalized suffix array. A unique sentinel ends each text, so matches never span texts."""

    def __init__(self, words: Words) -> None:
        self._vocabulary = words.vocabulary
        self._starts = start_offsets(words.counts + 1)
        sentinels = len(words.vocabulary) + np.arange(len(words.counts))
        self._symbols = np.insert(words.ids, np.cumsum(words.counts), sentinels)
        self._order = sort_suffixes(self._symbols)

    def matches(self, items: Words, min_words: int) -> Matches:
        """Return all maximal matches of at least ``min_words`` words, sorted by position.

        An item shorter than ``min_words`` must match in full.
        """
        id_map = (
            pc.index_in(items.vocabulary, self._vocabulary)
            .fill_null(_NO_WORD)
            .to_numpy()
        )
        query = np.insert(id_map[items.ids], np.cumsum(items.counts), _NO_WORD)
        item_starts = start_offsets(items.counts + 1)
        suffix_counts = np.maximum(items.counts - min_words + 1, items.counts > 0)
        suffixes = ranges(item_starts, suffix_counts)
        min_lengths = np.repeat(np.minimum(items.counts, min_words), suffix_counts)

        first = self._search(query, suffixes, min_lengths, past_equals=False)
        candidates = self._order.take(first, mode="clip")
        has_match = (
            self._common_length(candidates, query, suffixes, min_lengths) == min_lengths
        )
        suffixes = suffixes[has_match]
        min_lengths = min_lengths[has_match]
        first = first[has_match]
        counts = self._search(query, suffixes, min_lengths, past_equals=True) - first

        pos, query_pos = np.hstack(
            list(self._match_starts(query, suffixes, first, counts))
        )
        sort_order = np.lexsort((query_pos, pos))
        pos = pos[sort_order]
        query_pos = query_pos[sort_order]
        length = self._common_length(
            pos, query, query_pos, np.full(len(pos), len(query))
        )
        text = np.searchsorted(self._starts, pos, "right") - 1
        item = np.searchsorted(item_starts, query_pos, "right") - 1
        return Matches(
            text, pos - self._starts[text], item, query_pos - item_starts[item], length
        )

    def _search(
        self,
        query: np.ndarray,
        suffixes: np.ndarray,
        min_lengths: np.ndarray,
        past_equals: bool,
    ) -> np.ndarray:
        """Run a vectorized binary search for the first ``min_lengths`` words of each query suffix.

        Returns the upper bounds if ``past_equals`` is true, otherwise the lower bounds.
        """
        low = np.zeros(len(suffixes), np.int64)
        high = np.full(len(suffixes), len(self._order))
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            pos = self._order[middle]
            query_pos = suffixes[active]
            lcp = self._common_length(pos, query, query_pos, min_lengths[active])
            is_less = self._symbols[pos + lcp] < query[query_pos + lcp]
            go_right = np.where(lcp == min_lengths[active], past_equals, is_less)
            low[active[go_right]] = middle[go_right] + 1
            high[active[~go_right]] = middle[~go_right]
        return low

    def _match_starts(
        self,
        query: np.ndarray,
        suffixes: np.ndarray,
        first: np.ndarray,
        counts: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """Yield batches of (corpus, query) positions of matches that cannot be extended left."""
        split_points = (
            np.flatnonzero(np.diff(start_offsets(counts) // _OCCURRENCES_AT_ONCE)) + 1
        )
        for batch in np.split(np.arange(len(suffixes)), split_points):
            pos = self._order[ranges(first[batch], counts[batch])]
            query_pos = np.repeat(suffixes[batch], counts[batch])
            # At position 0, index -1 wraps around to a sentinel, which never matches.
            yield np.stack((pos, query_pos))[
                :, self._symbols[pos - 1] != query[query_pos - 1]
            ]

    def _common_length(
        self,
        pos: np.ndarray,
        query: np.ndarray,
        query_pos: np.ndarray,
        max_lengths: np.ndarray,
    ) -> np.ndarray:
        lengths = np.zeros(len(pos), np.int64)
        active = np.arange(len(pos))
        offset = 0
        while len(active):
            is_equal = (
                self._symbols[pos[active] + offset] == query[query_pos[active] + offset]
            )
            active = active[is_equal & (offset < max_lengths[active])]
            offset += 1
            lengths[active] = offset
        return lengths
