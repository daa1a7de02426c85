"""A SentencePiece model compiled into weighted finite-state transducers.

Encoding is the shortest path, in the tropical semiring, through ``text ∘ N ∘ L ∘ G``:

- ``N``, the normalizer, is deterministic and unweighted.
- ``L``, the lexicon, is a trie of the pieces whose final arcs emit an id and return to the root.
  An out-of-vocabulary character has a fallback arc that emits its bytes or the unknown piece.
- ``G``, the grammar, weights each piece given the previous one. For a unigram model the weight is
  the piece's negative log probability. For a BPE model it is 0 if applying the merges reproduces
  the two pieces, and infinite otherwise. A sequence is the BPE encoding if and only if this holds
  for every adjacent pair (Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization
  DFA").

The composition is lazy and needs only one state per text position: unigram weights ignore the
previous piece, and under BPE only one path reaches a position with finite weight.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tidetable.llm.piece_model import SPACE, PieceType, PieceModel
from tidetable.llm.words import ranges, start_offsets

CACHED_PAIRS = 300_000
CACHED_WORD_BYTES = 24 << 20
_CACHED_GROUPS = 1_000
_KNOWN = pa.schema({"word": pa.large_string(), "path": pa.list_(pa.int32())})
# The shortest-path search uses about 100 times as much memory as its input words.
_GROUP_BYTES = 1 << 17
_STATES_AT_ONCE = 1 << 15
# Below this many arcs per step of the forward pass, vectorization costs more than it saves.
_ARCS_WORTH_AN_ARRAY = 64
# Log-probability penalty for an unknown character, relative to a unigram model's rarest piece.
_UNKNOWN_PENALTY = 10.0
# Arc label for an out-of-vocabulary character; also the initial state of G.
_NO_PIECE = -1
_END_OF_WORD = 0x110000
# Radix for packing a node and a character, or two labels, into one key. Prime, so keys hash well.
_BASE = 16_777_259


class Normalizer:
    """``N``: applies longest-match rewrite rules, then normalizes spaces.

    The model stores the rules as a double-array automaton over UTF-8, followed by their outputs.
    """

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        trie_size = int.from_bytes(model.character_map[:4], "little")
        self._units = array("I", model.character_map[4 : 4 + trie_size])
        self._outputs = model.character_map[4 + trie_size :]
        self._rule_start = self._rule_starts() if self._units else None

    def __call__(self, text: str) -> str:
        if not text:
            return text
        if self._rule_start:
            text = b"".join(self._rewritten(text.encode())).decode()
        if self._model.squeeze_spaces:
            text = re.sub(" {2,}", " ", text).lstrip(" ")
        text = SPACE * self._model.dummy_prefix + text.replace(" ", SPACE)
        return text.rstrip(SPACE) if self._model.squeeze_spaces else text

    def _rewritten(self, text: bytes) -> Iterator[bytes]:
        pos = 0
        for match in self._rule_start.finditer(text):
            if match.start() >= pos and (
                rule := self._longest_rule(text, match.start())
            ):
                yield text[pos : match.start()]
                pos, output_start = rule
                yield self._outputs[output_start : self._outputs.index(0, output_start)]
        yield text[pos:]

    def _longest_rule(self, text: bytes, pos: int) -> tuple[int, int] | None:
        """Return (end position, output offset) of the longest rule matching at ``pos``, if any."""
        longest = None
        state = self._offset(self._units[0])
        while pos < len(text) and (arc := self._step(state, text[pos])):
            (state, is_final), pos = arc, pos + 1
            if is_final:
                longest = pos, self._units[state] & 0x7FFFFFFF
        return longest

    def _rule_starts(self) -> re.Pattern[bytes]:
        """Build a regex that finds candidate rule matches by their first two bytes."""

        def get_arcs(state: int) -> dict[int, tuple[int, bool]]:
            return {
                byte: arc for byte in range(256) if (arc := self._step(state, byte))
            }

        def one_of(values) -> bytes:
            return b"[%s]" % re.escape(bytes(sorted(values))) if values else b"(?!)"

        root_arcs = get_arcs(self._offset(self._units[0]))
        final = [byte for byte, (_, is_final) in root_arcs.items() if is_final]
        next_bytes = {
            byte for state, _ in root_arcs.values() for byte in get_arcs(state)
        }
        return re.compile(
            b"%s|%s(?=%s)" % (one_of(final), one_of(root_arcs), one_of(next_bytes))
        )

    def _step(self, state: int, byte: int) -> tuple[int, bool] | None:
        unit = self._units[state ^ byte]
        if byte == 0 or unit & 0x800000FF != byte:
            return None
        return state ^ byte ^ self._offset(unit), bool(unit & 0x100)

    @staticmethod
    def _offset(unit: int) -> int:
        return unit >> 10 << ((unit & 0x200) >> 6)


class Encoder:
    """Encodes batches of texts by composing them with a model's ``N ∘ L ∘ G``.

    If two bytes are never adjacent within a piece, every path passes through the root of ``L``
    between them. Texts are split into *words* at these boundaries, and the shortest path is
    computed only once per distinct word.
    """

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._normalize = Normalizer(model)
        self._ids = model.ids_of(PieceType.NORMAL)
        (self._unknown,) = model.ids_of(PieceType.UNKNOWN).values()
        self._byte_ids = np.array(
            [id_ for _, id_ in sorted(model.ids_of(PieceType.BYTE).items())]
        )
        self._rarest = min(
            (model.pieces[id_].score for id_ in self._ids.values()), default=0.0
        )
        self._weight = lru_cache(CACHED_PAIRS)(self._weigh)
        self._known = _KNOWN.empty_table()

        lexicon: dict[int, int] = {}
        self._joined = np.zeros((256, 256), bool)
        self._joined[:, 0x80:0xC0] = True
        piece_id_by_node = {}
        for text, id_ in self._ids.items():
            node = 0
            for character in text:
                arc = node * _BASE + ord(character)
                node = lexicon.setdefault(arc, len(lexicon) + 1)
            piece_id_by_node[node] = id_
            for pair in pairwise(text.encode()):
                self._joined[pair] = True
        # The arc at index i leads to node i + 1.
        self._lexicon = pd.Index(np.fromiter(lexicon, np.int64))
        self._emits = np.full(len(lexicon) + 1, _NO_PIECE)
        self._emits[list(piece_id_by_node)] = list(piece_id_by_node.values())

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, or null for a null text."""
        normalized = [
            self._normalize(text or "").encode() for text in texts.to_pylist()
        ]
        utf8 = np.frombuffer(b"".join(normalized), np.uint8)
        text_bounds = np.cumsum([0, *map(len, normalized)])
        is_boundary = np.ones(len(utf8) + 1, bool)
        is_boundary[1:-1] = ~self._joined.reshape(-1)[
            utf8[:-1].astype(np.uint16) << 8 | utf8[1:]
        ]
        is_boundary[text_bounds] = True
        bounds = np.flatnonzero(is_boundary)
        bufs = [None, pa.py_buffer(bounds), pa.py_buffer(utf8)]
        words = pa.Array.from_buffers(
            pa.large_string(), len(bounds) - 1, bufs
        ).dictionary_encode()

        paths = self._paths(words.dictionary).take(words.indices)
        ids = paths.flatten().to_numpy()
        offsets = paths.offsets.to_numpy()[np.searchsorted(bounds, text_bounds)]
        if not len(self._byte_ids):
            # Collapse consecutive unknown characters into a single unknown piece.
            repeats = (
                np.flatnonzero((ids[1:] == self._unknown) & (ids[:-1] == self._unknown))
                + 1
            )
            repeats = np.setdiff1d(repeats, offsets)
            ids = np.delete(ids, repeats)
            offsets = offsets - np.searchsorted(repeats, offsets)
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), ids, mask=texts.is_null()
        )

    def _paths(self, words: pa.Array) -> pa.ListArray:
        """Return each word's shortest path, using the cache where possible.

        When the cache exceeds its limits, all entries except the current words are evicted.
        """
        # Build the hash table on the input words to avoid indexing or copying the large cache.
        hit_indices = pc.index_in(self._known["word"], words)
        hits = self._known["path"].filter(hit_indices.is_valid())
        hit_indices = hit_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        computed = [
            pa.record_batch([group, self._shortest_paths(group)], schema=_KNOWN)
            for group in _groups(words.take(miss_indices))
        ]
        paths = pa.chunked_array(
            [*hits.chunks, *(group["path"] for group in computed)], hits.type
        )
        paths = paths.combine_chunks().take(
            np.argsort(np.append(hit_indices, miss_indices))
        )
        cache = pa.Table.from_batches([*self._known.to_batches(), *computed], _KNOWN)
        if (
            cache.nbytes > CACHED_WORD_BYTES
            or cache["word"].num_chunks > _CACHED_GROUPS
        ):
            cache = pa.table([words, paths], schema=_KNOWN)
        self._known = cache
        return paths

    def _shortest_paths(self, words: pa.Array) -> pa.ListArray:
        """Compute the token ids along each word's shortest path.

        There is one state per position in each word. Arcs only lead forward, so one pass suffices.
        """
        lengths = pc.utf8_length(words).to_numpy()
        code_points = np.frombuffer(
            "".join(words.to_pylist()).encode("utf-32-le"), np.int32
        )
        code_points = np.insert(code_points, np.cumsum(lengths), _END_OF_WORD)
        positions = ranges(np.zeros_like(lengths), lengths + 1)
        best_paths = _ShortestPaths(positions, self._weight)
        sorted_states = np.argsort(positions, kind="stable")
        for start in range(0, len(sorted_states), _STATES_AT_ONCE):
            arcs = self._arcs(
                code_points, sorted_states[start : start + _STATES_AT_ONCE]
            )
            step_bounds = np.flatnonzero(np.diff(positions[arcs[0]])) + 1
            if arcs.shape[1] < _ARCS_WORTH_AN_ARRAY * len(step_bounds):
                best_paths.relax_in_turn(arcs)
            else:
                for step_arcs in np.split(arcs, step_bounds, axis=1):
                    best_paths.relax_together(step_arcs)

        end_states = start_offsets(lengths + 1) + lengths
        visited = best_paths.states_before(end_states)
        ids, counts = self._output(best_paths.labels[visited], code_points[visited - 1])
        offsets = np.append(0, np.cumsum(counts)[np.searchsorted(visited, end_states)])
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids.astype(np.int32))

    def _arcs(self, code_points: np.ndarray, states: np.ndarray) -> np.ndarray:
        """Return the arcs of ``text ∘ L`` leaving ``states``, in the order given.

        The result has three rows: sources, targets and labels.
        """
        arc_batches = []
        active = np.arange(len(states))
        nodes = np.zeros(len(states), np.int64)
        while len(active):
            length = len(arc_batches) + 1
            next_chars = code_points[states[active] + length - 1]
            nodes = self._lexicon.get_indexer(nodes * _BASE + next_chars) + 1
            labels = self._emits[nodes]
            has_arc = next_chars != _END_OF_WORD if length == 1 else labels != _NO_PIECE
            arc_batches.append(
                np.stack((active, states[active] + length, labels))[:, has_arc]
            )
            active = active[nodes > 0]
            nodes = nodes[nodes > 0]
        arcs = np.hstack(arc_batches)
        arcs = arcs[:, np.argsort(arcs[0], kind="stable")]
        arcs[0] = states[arcs[0]]
        return arcs

    def _output(
        self, labels: np.ndarray, code_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids emitted by the arcs, and the number of ids per arc."""
        is_fallback = labels == _NO_PIECE
        counts = np.ones(len(labels), np.int64)
        if not len(self._byte_ids):
            return np.where(is_fallback, self._unknown, labels), counts
        fallback_chars = code_points[is_fallback]
        counts[is_fallback] = np.digitize(fallback_chars, [0, 0x80, 0x800, 0x10000])
        ids = np.repeat(labels, counts)
        fallback_bytes = fallback_chars.tobytes().decode("utf-32-le").encode()
        ids[ids == _NO_PIECE] = self._byte_ids[np.frombuffer(fallback_bytes, np.uint8)]
        return ids, counts

    def _weigh(self, packed_pair: int) -> float:
        """Return the weight in ``G`` of a (previous label, label) pair packed into one integer."""
        prev_label, label = (part - 1 for part in divmod(packed_pair, _BASE))
        pieces = self._model.pieces
        if not self._model.is_bpe:
            return (
                _UNKNOWN_PENALTY - self._rarest
                if label == _NO_PIECE
                else -pieces[label].score
            )
        expected = [pieces[id_].text for id_ in (prev_label, label) if id_ != _NO_PIECE]
        parts = list("".join(expected))
        while merges := [
            (-pieces[id_].score, pos)
            for pos in range(len(parts) - 1)
            if (id_ := self._ids.get(parts[pos] + parts[pos + 1])) is not None
        ]:
            _, pos = min(merges)
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        return 0.0 if parts == expected else math.inf


class _ShortestPaths:
    """Tracks each state's best distance so far and its backpointer (arc source and label)."""

    def __init__(
        self, positions: np.ndarray, weight_fn: Callable[[int], float]
    ) -> None:
        self._is_start = positions == 0
        self._weight = weight_fn
        self._distances = np.where(self._is_start, 0.0, math.inf)
        self._sources = np.zeros(len(positions), np.int64)
        self.labels = np.full(len(positions), _NO_PIECE)

    def relax_together(self, arcs: np.ndarray) -> None:
        """Relax arcs in one vectorized step.

        The arcs must start at the same position within their words, so their targets are distinct.
        """
        sources, targets, labels = arcs
        packed_pairs = (self.labels[sources] + 1) * _BASE + labels + 1
        distances = self._distances[sources] + _map_distinct(self._weight, packed_pairs)
        is_shorter = distances < self._distances[targets]
        sources, targets, labels = arcs[:, is_shorter]
        self._distances[targets] = distances[is_shorter]
        self._sources[targets], self.labels[targets] = sources, labels

    def relax_in_turn(self, arcs: np.ndarray) -> None:
        """Relax arcs sequentially, which is faster for the tails of a few very long words."""
        distances, sources, labels = map(
            memoryview, (self._distances, self._sources, self.labels)
        )
        for source, target, label in zip(*map(memoryview, np.ascontiguousarray(arcs))):
            distance = distances[source] + self._weight(
                (labels[source] + 1) * _BASE + label + 1
            )
            if distance < distances[target]:
                distances[target], sources[target], labels[target] = (
                    distance,
                    source,
                    label,
                )

    def states_before(self, end_states: np.ndarray) -> np.ndarray:
        """Return the non-start states on the paths to ``end_states``, using pointer doubling."""
        ancestors = np.where(
            self._is_start, np.arange(len(self._sources)), self._sources
        )
        visited = np.zeros(len(ancestors), bool)
        visited[end_states] = True
        while not self._is_start[ancestors[end_states]].all():
            visited[ancestors[visited]] = True
            ancestors = ancestors[ancestors]
        return np.flatnonzero(visited & ~self._is_start)


def _groups(words: pa.Array) -> Iterator[pa.Array]:
    """Split words into batches of about ``_GROUP_BYTES``; only the last word can overflow one."""
    group_ids = start_offsets(pc.binary_length(words).to_numpy()) // _GROUP_BYTES
    starts = np.flatnonzero(np.diff(group_ids, prepend=-1))
    return (words[start:end] for start, end in pairwise([*starts, len(words)]))


def _map_distinct(func: Callable[[int], float], keys: np.ndarray) -> np.ndarray:
    """Map ``func`` over ``keys``, calling it once per distinct key."""
    codes, unique_keys = pd.factorize(keys)
    return np.fromiter(map(func, unique_keys.tolist()), float, len(unique_keys))[codes]
