"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import re
import string
from collections import Counter
from itertools import combinations

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )


def windows(words: list[str], ngram_size: int) -> list[tuple]:
    return [
        tuple(words[start : start + ngram_size])
        for start in range(len(words) - ngram_size + 1)
    ]


def shingles(text: str | None, shingle_size: int) -> set[tuple]:
    words = split_on_whitespace((text or "").translate(_LOWER))
    return set(windows(words, min(shingle_size, len(words)))) if words else set()


def near_duplicate_rows(
    texts: dict[int, str | None], shingle_size: int, threshold_pct: int
) -> list[tuple]:
    shingle_sets = {
        doc_id: shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    components = {doc_id: doc_id for doc_id in texts}
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        if 100 * min(len(left), len(right)) >= threshold_pct * max(
            len(left), len(right), 1
        ):
            n_shared = len(left & right)
            if 100 * n_shared >= threshold_pct * (len(left) + len(right) - n_shared):
                min_label, max_label = sorted(
                    (components[left_id], components[right_id])
                )
                components = {
                    doc_id: min_label if label == max_label else label
                    for doc_id, label in components.items()
                }
    return [
        (doc_id, len(shingle_sets[doc_id]), label, doc_id == label)
        for doc_id, label in components.items()
    ]


def quality_counts(text: str | None) -> tuple:
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigram_counts = Counter(windows(words, 3))
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(windows(words, 3))
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def maximal_matches(
    text: str | None, items: list[tuple], min_length: int
) -> list[tuple]:
    words, matches = plain_words(text), []
    for item_id, item_text in items:
        item_words = plain_words(item_text)
        for start in range(len(words)):
            for item_start in range(len(item_words)):
                if (
                    start
                    and item_start
                    and words[start - 1] == item_words[item_start - 1]
                ):
                    continue
                length = 0
                for word, item_word in zip(words[start:], item_words[item_start:]):
                    if word != item_word:
                        break
                    length += 1
                if length >= min(min_length, len(item_words)):
                    matches.append((start, length, str(item_id), item_start))
    return sorted(matches)


def benchmark_hits(
    texts: list[str | None], items: list[tuple], ngram_size: int
) -> list[tuple[set, set]]:
    """Return, per text, the word positions covered by benchmark n-grams and the matched item ids."""
    ngram_index: dict[tuple, set[str]] = {}
    for item_id, item_text in items:
        if item_words := plain_words(item_text):
            for ngram in windows(item_words, min(ngram_size, len(item_words))):
                ngram_index.setdefault(ngram, set()).add(str(item_id))
    hits = []
    for words in map(plain_words, texts):
        positions, item_ids = set(), set()
        for size in set(map(len, ngram_index)):
            for start, ngram in enumerate(windows(words, size)):
                if ngram in ngram_index:
                    positions.update(range(start, start + size))
                    item_ids |= ngram_index[ngram]
        hits.append((positions, item_ids))
    return hits
