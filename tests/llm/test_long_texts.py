"""Tests that multi-megabyte texts are not truncated. The chat and credential are synthetic."""

import hashlib
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

import corpus_pipeline
from milemarker.llm import queries
from milemarker.llm.language_model import score_documents
from milemarker.llm.simhash import near_duplicate_groups
from milemarker.llm.tables import tokenizer_file
from milemarker.llm.token_counts import count_tokens
from milemarker.operators.frames import create_local_dataframe
from tests.llm.corpus import make_docs_df, prose, tokenize_words
from tests.llm.test_pipeline import write_tables
from tests.llm.test_simhash import to_signed_int64


@pytest.fixture(scope="module")
def book() -> str:
    """Generate over three megabytes of pseudo-words."""
    return prose(1_000, 600_000)


def test_token_counts_cover_full_text(spark, book):
    tokenizer_path = tokenizer_file(queries.WORD_TOKENIZER)
    tokens = Tokenizer.from_file(str(tokenizer_path)).encode(
        book, add_special_tokens=False
    )
    result = count_tokens(make_docs_df(spark, [(1, book)]), tokenizer_path)
    assert result.collect() == [(1, len(book.encode()), len(tokens))]


def test_language_model_scores_full_text(spark, book):
    counts = Counter([*tokenize_words(book), ""])
    total = counts.total()
    base_score = math.fsum(
        c * math.log10((c + 1) / (total + len(counts) + 1)) for c in counts.values()
    )
    scored = score_documents(
        make_docs_df(spark, [(1, book)]), F.lit(False), burn_in=0, samples=1
    ).first()
    assert (scored.n_tokens, scored.n_known) == (total, total)
    assert scored.base_score == pytest.approx(base_score) and scored.score > base_score


def test_fingerprint_covers_full_text(spark, book):
    words = tokenize_words(book)
    shingles = (
        " ".join(trigram).encode() for trigram in zip(words, words[1:], words[2:])
    )
    hashes = np.fromiter(
        (xxh64_intdigest(shingle, 42) for shingle in shingles), np.uint64
    )
    bits = sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )
    assert near_duplicate_groups(
        make_docs_df(spark, [(1, book)])
    ).first().fingerprint == to_signed_int64(bits)


def test_response_and_revisit_records_cover_full_payload(spark, tmp_path, book):
    rows = [(n, f"https://example.org/{n}", book) for n in (1, 2)]
    pages = create_local_dataframe(spark, rows, "page_id long, url string, html string")
    pages.write.parquet(f"{tmp_path}/pages.parquet")

    archived = queries.archived_pages(spark, str(tmp_path)).collect()

    size_and_digest = len(book.encode()), hashlib.sha1(book.encode()).hexdigest()
    assert sorted(archived) == [
        (1, *size_and_digest, "revisit", 2),
        (2, *size_and_digest, "response", None),
    ]


def test_chat_digests_cover_long_answer_and_later_turns(spark, book):
    messages = [
        ("user", "Read it out."),
        ("assistant", book),
        ("user", "More?"),
        ("assistant", "No."),
    ]
    rows = [(1, turn, role, text) for turn, (role, text) in enumerate(messages)]
    turns = create_local_dataframe(
        spark, rows, "conv_id long, turn long, role string, text string"
    )

    (chat,) = queries.compute_chat_digests(turns).collect()

    transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
    answers = f"{book}No."
    assert (chat.n_turns, chat.turns_sha256) == (
        4,
        hashlib.sha256(transcript.encode()).hexdigest(),
    )
    assert chat.loss_chars == len(answers)
    assert chat.loss_sha256 == hashlib.sha256(answers.encode()).hexdigest()


def test_pipeline_stages_process_full_text(spark, tmp_path, book):
    def corrupt(text: str) -> str:
        return text.upper().replace(" ", "!! ")

    text_with_secret = f"{book} password=made-up"
    labelled_docs = [
        (n, prose(n, 200) if n < 30 else corrupt(prose(n, 200))) for n in range(45)
    ]
    labels = [(n, int(n < 30)) for n in range(45)]
    docs = [
        *labelled_docs,
        (101, text_with_secret),
        (102, f"{text_with_secret}\n"),
        (103, corrupt(book)),
    ]
    tables_dir = write_tables(spark, tmp_path, docs, labels, [(1, prose(300, 30))])

    (row,) = corpus_pipeline.run(spark, tables_dir).filter("doc_id > 100").collect()

    tokenizer = SentencePieceProcessor(
        model_file=str(tokenizer_file(queries.PIECE_TOKENIZER))
    )
    assert row.doc_id == 101 and row.round_trip
    assert np.array_equal(row.ids, tokenizer.encode(f"{book} password=[REDACTED]"))
