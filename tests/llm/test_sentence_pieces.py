"""Tests comparing suffix-array encoding with the SentencePiece library."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from milemarker.llm.piece_model import PieceModel
from milemarker.llm.sentence_pieces import decode, encode
from milemarker.llm.suffix_array import Patterns
from milemarker.llm.tables import tokenizer_file
from milemarker.operators.frames import create_local_dataframe
from tests.llm.corpus import row_multiset, make_docs_df, edge_case_docs


@pytest.fixture(scope="module")
def model():
    return tokenizer_file("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_file=str(model))


@given(
    st.text("ab\0", max_size=120),
    st.lists(st.text("ab", min_size=1, max_size=40), min_size=1),
)
def test_suffix_array_finds_every_occurrence(text, patterns):
    matcher = Patterns([pattern.encode() for pattern in patterns])
    matches = matcher.occurrences(np.frombuffer(text.encode() + b"\xff", np.uint8))
    assert sorted(zip(*matches)) == [
        (pattern_index, start)
        for pattern_index, pattern in enumerate(patterns)
        for start in range(len(text))
        if text.startswith(pattern, start)
    ]


def test_token_ids_match_sentencepiece_and_round_trip(spark, model, library):
    rng = random.Random(2)
    pieces = [
        library.id_to_piece(n).replace("▁", " ") for n in range(259, len(library))
    ]
    piece_texts = ["".join(rng.choices(pieces, k=60)) for _ in range(500)]
    small_alphabet_texts = ["".join(rng.choices(" =-.an\n𝔘", k=80)) for _ in range(200)]
    runs = [f"a{character * n}b" for character in " =-*" for n in range(70)]
    docs = [
        *enumerate(
            [*piece_texts, *small_alphabet_texts, *runs, "<s></s><unk>", "a▁b"], 1000
        ),
        *edge_case_docs(),
    ]

    encoded_df = encode(make_docs_df(spark, docs), model)

    assert row_multiset(encoded_df, "doc_id", "ids", "round_trip") == Counter(
        (doc_id, tuple(library.encode(text or "")), "▁" not in (text or ""))
        for doc_id, text in docs
    )


def test_megabyte_runs_without_word_boundaries_match_sentencepiece(
    spark, model, library
):
    letters = "".join(random.Random(1).choices("acgt", k=300_000))
    docs = list(enumerate(["=" * 1_000_003, f"a{' ' * 1_000_000}b", letters]))
    assert row_multiset(
        encode(make_docs_df(spark, docs), model), "doc_id", "ids"
    ) == Counter((doc_id, tuple(library.encode(text))) for doc_id, text in docs)


def test_decode_matches_sentencepiece(spark, model, library):
    id_lists = [
        [1, *library.encode("  Grüße 🚗\n"), 2],
        [],
        [0],
        [3 + 0xE2, 264],
        [2, 1],
    ]
    ids_df = create_local_dataframe(
        spark, [*enumerate(id_lists), (9, None)], "n int, ids array<int>"
    )
    decoded_df = ids_df.select("n", decode(F.col("ids"), model))
    assert dict(decoded_df.collect()) == {
        **dict(enumerate(map(library.decode, id_lists))),
        1: "",
        9: "",
    }


def test_encode_handles_empty_input_and_null_text(spark, model):
    assert encode(make_docs_df(spark, []), model).collect() == []
    assert row_multiset(
        encode(make_docs_df(spark, [(1, None)]), model), "ids", "round_trip"
    ) == {((), True): 1}


def test_rejects_non_bpe_model(model, tmp_path):
    unigram_path = tmp_path / "unigram.model"
    unigram_path.write_bytes(model.read_bytes() + b"\x12\x02\x18\x01")
    with pytest.raises(ValueError, match="not a BPE model"):
        PieceModel.load(unigram_path)
