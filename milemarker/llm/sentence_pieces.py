"""SentencePiece encoding and decoding, with suffix-array matching in the encoder.

The distinct words of a batch are concatenated and indexed by a suffix array. A binary search per
piece finds all its occurrences, which form the edges of a lattice. The edges are sorted by position
and relaxed from left to right, vectorized across all words.

For a BPE model, the best path is not the one with the highest total score. It is the unique path
whose adjacent pieces are all *compatible*, meaning BPE would not merge across their boundary. An
edge is therefore relaxed when it is compatible with the piece that ends at its start, which holds
for exactly one edge into each position. The resulting ids are identical to those of the
``sentencepiece`` library.
"""

from collections.abc import Iterator
from functools import cache, lru_cache
from itertools import pairwise
from math import inf
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milemarker.llm import batches
from milemarker.llm.piece_model import BYTE, CONTROL, NORMAL, SPACE_MARK, PieceModel
from milemarker.llm.suffix_array import Patterns
from milemarker.llm.tables import valid_utf8_text

# Terminates every word in the indexed text; this byte never occurs in UTF-8.
_SEPARATOR = 0xFF
_NO_PIECE = -1
_PAIR_CACHE_SIZE = 300_000
# With fewer edges than this at a position, vectorization costs more than it saves.
_MIN_EDGES_PER_STEP = 256


def encode(docs: DataFrame, model_path: str | Path) -> DataFrame:
    """Encode each row, returning ``doc_id``, piece ``ids`` (without BOS/EOS) and ``round_trip``.

    A null or empty text has no ids. ``round_trip`` is true if the ids decode to the original text.
    It is false only if the text contains the model's space marker, U+2581, which decodes as a space.
    """
    model = PieceModel.load(model_path)

    def encode_batches(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(model)
        decoder = _Decoder(model)
        for batch in batches.rebatch_by_size(record_batches, 8 * batches.MEGABYTE):
            ids = encoder.encode(batch["text"])
            round_trip = pc.equal(
                decoder.decode(ids), batch["text"].cast(pa.large_binary())
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": ids, "round_trip": round_trip}
            )

    utf8_docs = docs.select(docs["doc_id"].cast("long"), valid_utf8_text(docs))
    return utf8_docs.mapInArrow(
        encode_batches, "doc_id long, ids array<int>, round_trip boolean"
    )


def decode(ids: Column, model_path: str | Path) -> Column:
    """Decode piece ids. Null or empty input gives an empty string; invalid UTF-8 becomes U+FFFD."""
    model = PieceModel.load(model_path)

    @F.arrow_udf("binary")
    def decode_batches(id_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = _Decoder(model)
        return (decoder.decode(batch).cast(pa.binary()) for batch in id_batches)

    non_null_ids = F.array_compact(F.coalesce(ids, F.array()))
    return F.make_valid_utf8(decode_batches(non_null_ids).cast("string"))


class _MergeRules:
    """Uses the BPE merge scores to check whether two adjacent pieces are compatible."""

    def __init__(self, model: PieceModel) -> None:
        self._pieces = model.pieces
        self._score = {model.pieces[n]: model.scores[n] for n in model.ids_of(NORMAL)}
        self._history = cache(self._history)
        self.pair_stays_apart = lru_cache(_PAIR_CACHE_SIZE)(self.pair_stays_apart)

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the compatible id pairs. ``left`` may contain ``_NO_PIECE``."""
        pairs = pa.array(left.astype(np.int64) << 32 | right).dictionary_encode()
        is_compatible = map(self.pair_stays_apart, pairs.dictionary.to_numpy().tolist())
        return np.fromiter(is_compatible, bool)[pairs.indices.to_numpy()]

    def pair_stays_apart(self, packed_pair: int) -> bool:
        """Replay both pieces' merges, best and leftmost first; check none crosses the boundary."""
        left, right = divmod(packed_pair, 1 << 32)
        right_history = self._history(right)
        if left == _NO_PIECE or not right_history:
            return bool(right_history)
        left_history = self._history(left)
        left_step = right_step = 0
        while True:
            _, tail, left_score = left_history[left_step]
            head, _, right_score = right_history[right_step]
            boundary_score = self._score.get(tail + head, -inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -inf:
                return True
            if left_score >= right_score:
                left_step += 1
            else:
                right_step += 1

    def _history(self, piece_id: int) -> list[tuple[str, str, float]]:
        """Return (first symbol, last symbol, next merge score) for each merge step of a piece.

        The list is empty if the piece is unreachable by merging.
        """
        symbols = list(self._pieces[piece_id])
        history = []
        while True:
            scores = [self._score.get(a + b, -inf) for a, b in pairwise(symbols)]
            best_score = max(scores, default=-inf)
            history.append((symbols[0], symbols[-1], best_score))
            if best_score == -inf:
                return history if len(symbols) == 1 else []
            idx = scores.index(best_score)
            symbols[idx : idx + 2] = [symbols[idx] + symbols[idx + 1]]


class _Encoder:
    def __init__(self, model: PieceModel) -> None:
        self._adds_space = model.adds_space
        self._rules = _MergeRules(model)
        self._ids = np.array(model.ids_of(NORMAL), np.int32)
        surfaces = [model.surface(piece_id) for piece_id in self._ids]
        self._patterns = Patterns(surfaces)
        self._size = np.array([len(piece.encode()) for piece in model.pieces], np.int32)
        self._is_character = np.array([len(piece) == 1 for piece in model.pieces])
        self._byte_id = np.array(
            sorted(model.ids_of(BYTE), key=model.surface), np.int32
        )
        self._byte_id[_SEPARATOR] = _NO_PIECE
        # Split words between any two characters whose adjacent bytes are not adjacent in any piece.
        vocab_bytes = np.frombuffer(bytes([_SEPARATOR]).join(surfaces), np.uint8)
        self._is_cut = np.ones((256, 256), bool)
        self._is_cut[vocab_bytes[:-1], vocab_bytes[1:]] = self._is_cut[:, 0x80:0xC0] = (
            False
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        texts = pc.replace_substring(texts, SPACE_MARK, " ")
        if self._adds_space:
            texts = pc.if_else(
                pc.equal(texts, ""), "", pc.binary_replace_slice(texts, 0, 0, " ")
            )
        data, offsets = batches.flatten_bytes(texts)
        is_boundary = self._is_cut.ravel()[
            np.roll(data, 1).astype(np.uint16) << 8 | data
        ]
        words, codes, text_offsets = batches.deduplicate_chunks(
            data, offsets, is_boundary
        )

        # The lattice needs about 100 bytes per input byte, so index the words a megabyte at a time.
        data, offsets = batches.flatten_bytes(words)
        slice_starts = np.searchsorted(
            offsets, np.arange(0, len(data) + 1, batches.MEGABYTE)
        )
        encoded_slices = [
            self._encode_words(words[a:b])
            for a, b in pairwise([*slice_starts, len(words)])
        ]
        ids, counts = map(np.concatenate, zip(*encoded_slices))
        ids, text_offsets = batches.reassemble_chunks(
            ids, batches.lengths_to_offsets(counts), codes, text_offsets
        )
        return pa.ListArray.from_arrays(text_offsets, ids)

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated piece ids of all words and the piece count per word."""
        data, offsets = batches.flatten_bytes(words)
        text = np.insert(data, offsets[1:], _SEPARATOR)
        offsets = offsets + np.arange(len(offsets))
        pattern_indices, starts = self._patterns.occurrences(text)
        piece_ids = self._ids[pattern_indices]

        # Initialize each position with its single-character piece; a longer edge may replace it.
        is_char = self._is_character[piece_ids]
        char_sizes = self._size[piece_ids[is_char]]
        piece_ending_at = np.full(len(text) + 1, _NO_PIECE, np.int32)
        piece_ending_at[starts[is_char] + char_sizes] = piece_ids[is_char]
        in_vocab = np.zeros(len(text), bool)
        in_vocab[batches.concat_ranges(starts[is_char], char_sizes)] = True
        self._relax(piece_ending_at, piece_ids[~is_char], starts[~is_char], offsets)

        ids = np.where(in_vocab, _NO_PIECE, self._byte_id[text])
        cursors = np.flatnonzero(in_vocab[:-1] & ~in_vocab[1:]) + 1
        while len(cursors):
            ids[cursors - 1] = piece_ending_at[cursors]
            cursors -= self._size[piece_ending_at[cursors]]
            cursors = cursors[piece_ending_at[cursors] != _NO_PIECE]
        token_positions = np.flatnonzero(ids != _NO_PIECE)
        return ids[token_positions], np.diff(np.searchsorted(token_positions, offsets))

    def _relax(
        self,
        piece_ending_at: np.ndarray,
        piece_ids: np.ndarray,
        starts: np.ndarray,
        offsets: np.ndarray,
    ) -> None:
        """Relax the edges in order of their end position within the word.

        Positions reached by only a few very long words use a scalar loop with the same rule.
        """
        word_positions = batches.concat_ranges(
            np.zeros(len(offsets) - 1, np.int64), np.diff(offsets)
        )
        word_positions = word_positions.astype(
            np.min_scalar_type(word_positions.max(initial=0))
        )
        end_positions = word_positions[starts + self._size[piece_ids]]
        order = np.argsort(end_positions, kind="stable")
        piece_ids = piece_ids[order]
        starts = starts[order]
        edge_counts = np.bincount(end_positions)
        vectorized_limit = (
            np.flatnonzero(edge_counts >= _MIN_EDGES_PER_STEP).max(initial=-1) + 1
        )
        step_offsets = np.unique(
            batches.lengths_to_offsets(edge_counts[:vectorized_limit])
        )
        for lo, hi in pairwise(step_offsets):
            step_ids = piece_ids[lo:hi]
            step_starts = starts[lo:hi]
            compatible = self._rules.stay_apart(piece_ending_at[step_starts], step_ids)
            piece_ending_at[
                step_starts[compatible] + self._size[step_ids[compatible]]
            ] = step_ids[compatible]

        piece_ids = piece_ids[step_offsets[-1] :]
        starts = starts[step_offsets[-1] :]
        best_piece = memoryview(piece_ending_at)
        is_compatible = self._rules.pair_stays_apart
        for right, start, end in zip(
            *map(memoryview, (piece_ids, starts, starts + self._size[piece_ids]))
        ):
            if is_compatible(best_piece[start] << 32 | right):
                best_piece[end] = right


class _Decoder:
    def __init__(self, model: PieceModel) -> None:
        surfaces = [model.surface(piece_id) for piece_id in range(len(model.pieces))]
        initial_surfaces = [
            (
                surface.removeprefix(b" ")
                if kind == NORMAL and model.adds_space
                else surface
            )
            for surface, kind in zip(surfaces, model.kinds)
        ]
        self._surfaces = pa.array(surfaces + initial_surfaces, pa.large_binary())
        self._is_visible = np.array(model.kinds) != CONTROL

    def decode(self, id_lists: pa.ListArray) -> pa.LargeBinaryArray:
        ids = id_lists.flatten().to_numpy()
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self._is_visible):
            raise ValueError("an id lies outside the model's vocabulary")
        visible_indices = np.flatnonzero(self._is_visible[ids])
        text_offsets = np.searchsorted(
            visible_indices,
            batches.lengths_to_offsets(id_lists.value_lengths().to_numpy()),
        )
        ids = ids[visible_indices]
        # Strip the leading space that encoding added from each text's first piece.
        ids[text_offsets[:-1][np.diff(text_offsets) > 0]] += len(self._is_visible)
        data, offsets = batches.flatten_bytes(self._surfaces.take(ids))
        return batches.to_binary_array(data, offsets[text_offsets])
