"""Per-document token counts, computed without materializing each document's token ids.

A tokenizer first splits a text into pre-tokens and then splits each pre-token independently into
subword pieces. Pieces can therefore be counted once per distinct pre-token in the corpus, joined
to each document's pre-token frequencies, and summed.
"""

import json
import re
import string
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from milemarker.functions.arithmetic import integer_divide
from milemarker.llm import batches
from milemarker.llm.tables import (
    ROW_KEY_SCHEMA,
    ScratchStorage,
    row_key,
    valid_utf8_text,
    text_or_empty,
)

# Limits on the number and byte length of the frequent pre-tokens that are broadcast.
COMMON_PRE_TOKENS = 250_000
COMMON_PRE_TOKEN_BYTES = 64

_MIN_COMMON_SHARE = 5e-8
# Placeholder for any of the tokenizer's special tokens, each of which counts as one token.
_SPECIAL_MARKER = ""
# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_WHITESPACE = " \n"
_LATIN_END = 0x180
_LATIN = [letter for letter in map(chr, range(_LATIN_END)) if letter.isalpha()]
_BATCH_BYTES = 4 * batches.MEGABYTE


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str | Path,
    broadcast_limit: int = COMMON_PRE_TOKENS,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8 size) and ``n_tokens`` for every row, even duplicates.

    Counts match the ``tokenizers`` library without added BOS and EOS tokens. Null and empty texts
    have zero tokens. A pre-token must not extend back past the whitespace character preceding a
    word, or continue from a letter into a period or comma. Byte- and word-level BPE both meet
    this requirement.

    The ``broadcast_limit`` most frequent pre-tokens would be hot keys in a shuffle join. They are
    broadcast-joined and aggregated map-side, so only rare pre-tokens are shuffled.
    """
    frequencies = pre_token_frequencies(docs, tokenizer_path).select("row_key.*", "*")
    pieces = ScratchStorage(docs.sparkSession, "tokens").store(
        piece_counts(docs, tokenizer_path)
    )

    doc_key_cols = ["doc_id", "text_hash"]
    token_count = F.col("frequency") * F.col("n_pieces")
    rare_pre_token = F.when(F.col("n_pieces").isNull(), F.col("pre_token")).alias(
        "rare"
    )
    subtotals = (
        frequencies.join(
            F.broadcast(_most_frequent_pre_tokens(pieces, broadcast_limit)),
            "pre_token",
            "left",
        )
        .groupBy(*doc_key_cols, rare_pre_token)
        .agg(
            F.sum(token_count).alias("counted"),
            F.sum("frequency").alias("frequency"),
            F.count_if(F.col("pre_token").isNull()).alias("copies"),
        )
    )
    # Salt the join key of rows that need no lookup, to avoid skew on the null key.
    join_key = F.coalesce("rare", F.xxhash64(*doc_key_cols).cast("string"))
    total_tokens = F.sum(F.coalesce("counted", token_count, F.lit(0)))
    totals = (
        subtotals.join(pieces, join_key == F.col("pre_token"), "left")
        .groupBy(F.struct(*doc_key_cols).alias("row_key"))
        .agg(integer_divide(total_tokens, F.sum("copies")).alias("n_tokens"))
    )
    n_bytes = F.octet_length(text_or_empty(docs)).cast("long").alias("n_bytes")
    doc_counts = docs.select(row_key(docs), n_bytes).join(totals, "row_key", "left")
    return doc_counts.select("row_key.doc_id", "n_bytes", "n_tokens")


def pre_token_frequencies(docs: DataFrame, tokenizer_path: str | Path) -> DataFrame:
    """Return the ``frequency`` of each ``pre_token`` in each input row.

    Each input row also produces one marker row with a null ``pre_token``.
    """
    return docs.select(row_key(docs), valid_utf8_text(docs)).mapInArrow(
        partial(_frequency_batches, *_load_pre_tokenizer_config(tokenizer_path)),
        f"{ROW_KEY_SCHEMA}, pre_token string, frequency long",
    )


def piece_counts(docs: DataFrame, tokenizer_path: str | Path) -> DataFrame:
    """Return each distinct ``pre_token`` with its corpus frequency (``uses``) and ``n_pieces``."""
    definition = Path(tokenizer_path).read_text(encoding="utf-8")

    def count_pieces(
        pre_token_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        model = Tokenizer.from_str(definition).model
        for batch in pre_token_batches:
            pre_tokens = batch["pre_token"].to_pylist()
            counts = [
                1 if word == _SPECIAL_MARKER else len(model.tokenize(word))
                for word in pre_tokens
            ]
            yield batch.append_column("n_pieces", pa.array(counts, pa.int64()))

    partial_counts = docs.select(valid_utf8_text(docs)).mapInArrow(
        partial(_usage_batches, *_load_pre_tokenizer_config(tokenizer_path)),
        "pre_token string, uses long",
    )
    corpus_counts = partial_counts.groupBy("pre_token").agg(F.sum("uses").alias("uses"))
    return corpus_counts.mapInArrow(
        count_pieces, "pre_token string, uses long, n_pieces long"
    )


def _most_frequent_pre_tokens(pieces: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` of the most frequent short pre-tokens.

    The minimum share bounds the number of rows that the final task has to sort.
    """
    candidates = pieces.filter(
        (F.col("uses") >= _MIN_COMMON_SHARE * pieces.agg(F.sum("uses")).scalar())
        & (F.octet_length("pre_token") <= COMMON_PRE_TOKEN_BYTES)
    )
    return candidates.orderBy(F.desc("uses"), "pre_token").limit(limit)


def _load_pre_tokenizer_config(tokenizer_path: str | Path) -> tuple[str, list[str]]:
    """Return the tokenizer's JSON definition without its vocabulary, and its special tokens."""
    config = json.loads(Path(tokenizer_path).read_bytes())
    for token in config["added_tokens"]:
        depends_on_context = token["single_word"] or token["lstrip"] or token["rstrip"]
        if depends_on_context or (token["normalized"] and config["normalizer"]):
            raise ValueError(
                f"the added token {token['content']!r} is not matched literally"
            )
    if '"add_prefix_space": true' in json.dumps(config["pre_tokenizer"]):
        raise ValueError(
            "tokenizers that put a space before the text are not supported"
        )
    specials = [token["content"] for token in config["added_tokens"]]
    config |= {"added_tokens": [], "model": {"type": "BPE", "vocab": {}, "merges": []}}
    return json.dumps(config), specials


class _PreTokenizer:
    """Applies a tokenizer's special-token matching, normalization and pre-tokenization steps."""

    def __init__(self, definition: str, specials: list[str]) -> None:
        tokenizer = Tokenizer.from_str(definition)
        normalizer = tokenizer.normalizer
        self._normalize = str if normalizer is None else normalizer.normalize_str
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        longest_first = sorted(specials, key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        self._special_leads = bytes(special.encode()[0] for special in specials)
        # Most chunks are one whitespace character followed by Latin letters. Probe how each
        # character is mapped, so these chunks can be translated in bulk without a library call each.
        space_map = {
            c: tokens[0][:-1]
            for c in _WHITESPACE
            if len(tokens := self._of_chunk(f"{c}a")) == 1
        }
        letter_map = {
            c: tokens[0][1:-1]
            for c in _LATIN
            if len(tokens := self._of_chunk(f"a{c}a")) == 1
        }
        self._plain = f"^[{''.join(space_map)}][{''.join(letter_map)}]+$"
        self._translation = [
            (space_map | letter_map).get(chr(n), chr(n)) for n in range(_LATIN_END)
        ]

    def of_texts(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the distinct pre-tokens, each occurrence's index into them, and per-text offsets."""
        data, offsets = batches.flatten_bytes(texts)
        is_start = _chunk_starts(data, self._special_leads)
        is_start[offsets[offsets > 0] - 1] = (
            False  # Ignore lookahead from a text's last byte into the next text.
        )
        chunks, codes, bounds = batches.deduplicate_chunks(data, offsets, is_start)
        chunks = chunks.cast(pa.string())
        is_plain = pc.match_substring_regex(chunks, self._plain).to_numpy(
            zero_copy_only=False
        )
        plain_tokens = self._translate(chunks.filter(is_plain))
        fallback_tokens = map(
            self._of_chunk, chunks.filter(~is_plain).to_numpy(zero_copy_only=False)
        )
        fallback_tokens = pa.array(fallback_tokens, pa.list_(pa.string()))

        encoded = pa.concat_arrays(
            [fallback_tokens.values, plain_tokens]
        ).dictionary_encode()
        lengths = np.append(
            fallback_tokens.value_lengths(), np.ones(len(plain_tokens), np.int32)
        )
        chunk_positions = (
            np.where(
                is_plain,
                len(fallback_tokens) + np.cumsum(is_plain),
                np.cumsum(~is_plain),
            )
            - 1
        )
        return encoded.dictionary, *batches.reassemble_chunks(
            encoded.indices.to_numpy(),
            batches.lengths_to_offsets(lengths),
            chunk_positions[codes],
            bounds,
        )

    def _translate(self, chunks: pa.Array) -> pa.Array:
        joined = pc.binary_join(
            pa.ListArray.from_arrays([0, len(chunks)], chunks), "\0"
        )[0].as_py()
        return pc.split_pattern(joined.translate(self._translation), "\0").values[
            : len(chunks)
        ]

    def _of_chunk(self, chunk: str) -> list[str]:
        parts = self._special.split(chunk)
        pre_tokens = [
            word for part in parts for word, _ in self._split(self._normalize(part))
        ]
        return pre_tokens + [_SPECIAL_MARKER] * (len(parts) - 1)


def _chunk_starts(data: np.ndarray, special_lead_bytes: bytes) -> np.ndarray:
    """Return a mask of the bytes guaranteed to start a pre-token or a gap between pre-tokens.

    Chunks split at these bytes can be pre-tokenized independently.
    """
    raw_bytes = data.tobytes()

    def is_in(byte_values: bytes) -> np.ndarray:
        lookup_table = bytes(byte in byte_values for byte in range(256))
        return np.frombuffer(raw_bytes.translate(lookup_table), bool)

    maybe_non_word = is_in(
        bytes([*range(batches.SPACE_BYTE + 1), *_UNICODE_SPACE_LEAD_BYTES])
        + special_lead_bytes
    )
    is_space_before_word = is_in(_WHITESPACE.encode()) & ~np.roll(maybe_non_word, -1)
    return is_space_before_word | is_in(b".,") & np.roll(
        is_in(string.ascii_letters.encode()), 1
    )


def _usage_batches(
    definition: str, specials: list[str], rows: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pre_tokenizer = _PreTokenizer(definition, specials)
    for batch in batches.rebatch_by_size(rows, _BATCH_BYTES):
        pre_tokens, codes, _ = pre_tokenizer.of_texts(batch["text"])
        yield pa.record_batch({"pre_token": pre_tokens, "uses": np.bincount(codes)})


def _frequency_batches(
    definition: str, specials: list[str], rows: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pre_tokenizer = _PreTokenizer(definition, specials)
    column_names = ["row_key", "pre_token", "frequency"]
    for batch in batches.rebatch_by_size(rows, _BATCH_BYTES):
        pre_tokens, codes, bounds = pre_tokenizer.of_texts(batch["text"])
        packed_pairs, frequency = np.unique(
            batches.owners(bounds) << 32 | codes, return_counts=True
        )
        row_keys, n_rows = batch["row_key"], len(batch)
        yield pa.record_batch(
            [row_keys, pa.nulls(n_rows, pa.string()), np.zeros(n_rows, np.int64)],
            column_names,
        )
        yield from pa.table(
            [
                row_keys.take(packed_pairs >> 32),
                pre_tokens.take(packed_pairs & 0xFFFFFFFF),
                frequency,
            ],
            column_names,
        ).to_batches(batches.ROWS_PER_BATCH)
