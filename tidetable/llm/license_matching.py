"""Match license notices by cosine similarity of sparse TF-IDF vectors."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import groupby, pairwise

from tidetable.llm.license_templates import ALL_RIGHTS_RESERVED

# A notice must contain one of these keywords. The regex behaves the same in Java and Python.
LICENSE_KEYWORD_PATTERN = (
    r"licen[cs]|copyright|rights\W+reserved|permission|redistribut|warrant|public\W+domain"
    r"|creative\W+commons|cc[ -]?(?:by|0)"
)

_HAS_LICENSE_KEYWORD = re.compile(LICENSE_KEYWORD_PATTERN).search
_HAS_LETTERS = re.compile(r"[^\W\d_]{2}").search
_WORD_PATTERN = re.compile(r"[0-9]+(?:\.[0-9]+)?|[^\W\d_]+")
_COPYRIGHT_HOLDER_PATTERN = re.compile(
    r"(?:copyright\W*)?(?:\(c\)|©|copyright)\W*(?:19|20)\d\d.{0,200}?(?=all rights|\n|$)"
)
# The period in "v. 2.0" is not a sentence boundary.
_SENTENCE_END_PATTERN = re.compile(
    r"""[.!?…](?<!\bv\.)["'”’»)\]]*\s+|[。！？]|\s[|·•]\s"""
)
# "Licensed under" starts a sentence, whereas a title like "Apache License" can appear mid-sentence.
_SENTENCE_START_PATTERN = re.compile(r"[A-Z][a-z]+\s+[a-z]+\b")


class NoticeMatcher:
    """License notice matcher backed by an inverted index of L2-normalized template vectors.

    Terms are unigrams and bigrams with log-scaled frequencies. Terms used by fewer licenses get a
    higher weight, so the differences between GPL 2 and GPL 3 outweigh their shared wording.
    """

    def __init__(
        self, templates: Mapping[str, Sequence[str]], min_similarity: float
    ) -> None:
        self._min_similarity = min_similarity
        template_terms = [
            (license_id, _count_terms(notice.lower()))
            for license_id, notices in templates.items()
            for notice in (*notices, f"SPDX-License-Identifier: {license_id}")
        ]
        doc_freqs = Counter(
            term
            for _, term in {
                (license_id, t)
                for license_id, term_counts in template_terms
                for t in term_counts
            }
        )
        self._idf = {
            term: math.log(1 + len(templates) / n) for term, n in doc_freqs.items()
        }
        self._rarest = math.log(1 + len(templates))
        self._names = [license_id for license_id, _ in template_terms]
        self._lengths = [term_counts.total() for _, term_counts in template_terms]
        start_matches = (
            _SENTENCE_START_PATTERN.match(notice)
            for notices in templates.values()
            for notice in notices
        )
        prefix_patterns = {
            r"\s+".join(match[0].split()) for match in start_matches if match
        }
        self._opening = re.compile(
            rf"(?:{'|'.join(sorted({*prefix_patterns, 'SPDX-License'}))})\b"
        )
        self._postings = defaultdict(list)
        for template_index, (_, term_counts) in enumerate(template_terms):
            for term, weight in self._unit_vector(term_counts).items():
                self._postings[term].append((template_index, weight))

    def best(self, text: str) -> tuple[str | None, float | None]:
        """Return the best-matching license and its cosine similarity, or ``(None, None)``.

        Each passage is matched to its most similar template and must reach ``min_similarity``.
        License grants rank above "all rights reserved" notices. Ties are broken by the longest
        template, then the highest similarity.
        """
        candidates = []
        # Treat a template's capitalized prefix as a sentence start even without a preceding period.
        punctuated = self._opening.sub(r". \g<0>", text)
        for passage in {
            *_iter_candidate_passages(text.lower()),
            *_iter_candidate_sentences(punctuated.lower()),
        }:
            similarities = self.cosines(passage)
            best_index = max(sorted(similarities), key=similarities.get, default=None)
            if (
                best_index is not None
                and similarities[best_index] >= self._min_similarity
            ):
                license_id = self._names[best_index]
                candidates.append(
                    (
                        license_id != ALL_RIGHTS_RESERVED,
                        self._lengths[best_index],
                        similarities[best_index],
                        license_id,
                    )
                )
        *_, similarity, license_id = max(candidates, default=(None, None))
        return license_id, similarity

    def cosines(self, passage: str) -> dict[int, float]:
        """Return a lowercase passage's cosine similarities, keyed by template index.

        Templates that share no terms with the passage are omitted.
        """
        dot_products: dict[int, float] = defaultdict(float)
        for term, weight in self._unit_vector(_count_terms(passage)).items():
            for template_index, template_weight in self._postings.get(term, ()):
                dot_products[template_index] += weight * template_weight
        return {
            template_index: round(total, 6)
            for template_index, total in dot_products.items()
        }

    def _unit_vector(self, term_counts: Counter[str]) -> dict[str, float]:
        """Return the L2-normalized TF-IDF vector.

        Out-of-vocabulary terms get the same IDF as a term used by a single license.
        """
        weights = {
            term: (1 + math.log(n)) * self._idf.get(term, self._rarest)
            for term, n in term_counts.items()
        }
        norm = math.hypot(*weights.values())
        return {term: weight / norm for term, weight in weights.items()}


def _count_terms(passage: str) -> Counter[str]:
    words = [
        word.removesuffix(".0")
        for word in _WORD_PATTERN.findall(passage.replace("licenc", "licens"))
    ]
    return Counter([*words, *map(" ".join, pairwise(words))])


def _iter_candidate_passages(text: str) -> Iterator[str]:
    """Yield all lines and paragraphs with a license keyword, plus runs of such paragraphs.

    Copyright holders and years are stripped. Lines are also yielded in their original form.
    """
    lines = _strip_copyright_holders(text).splitlines()
    yield from filter(_HAS_LICENSE_KEYWORD, {*lines, *text.splitlines()})
    yield from _iter_keyword_matches_and_runs(_split_paragraphs(lines))


def _iter_candidate_sentences(text: str) -> Iterator[str]:
    """Yield sentences with a license keyword, plus runs of them, from each line and paragraph.

    Copyright holders are stripped per sentence to avoid removing a notice later on the same line.
    """
    lines = text.splitlines()
    for passage in filter(_HAS_LICENSE_KEYWORD, {*lines, *_split_paragraphs(lines)}):
        # Drop clause numbers so they don't interrupt a run of matching sentences.
        sentences = list(filter(_HAS_LETTERS, _SENTENCE_END_PATTERN.split(passage)))
        yield from _iter_keyword_matches_and_runs(sentences)
        yield from _iter_keyword_matches_and_runs(
            map(_strip_copyright_holders, sentences)
        )


def _strip_copyright_holders(text: str) -> str:
    return _COPYRIGHT_HOLDER_PATTERN.sub("copyright ", text)


def _split_paragraphs(lines: Iterable[str]) -> Iterator[str]:
    """Group lines into paragraphs, splitting on blank lines and lines with only comment markers."""
    groups = groupby(lines, lambda line: bool(_WORD_PATTERN.search(line)))
    return (" ".join(group) for has_words, group in groups if has_words)


def _iter_keyword_matches_and_runs(passages: Iterable[str]) -> Iterator[str]:
    """Yield each passage with a license keyword, plus each consecutive run of them concatenated."""
    for has_keyword, group in groupby(
        passages, lambda passage: bool(_HAS_LICENSE_KEYWORD(passage))
    ):
        if has_keyword:
            run = list(group)
            yield from (*run, " ".join(run))
