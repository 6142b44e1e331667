"""Tests for the reports on sample tables against reference SQL, brute force and held-out labels."""

import zlib
from hashlib import sha256
from itertools import combinations

import duckdb
import pandas as pd
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from milemarker.llm import __main__ as command_line
from milemarker.llm import queries
from milemarker.llm.tables import tokenizer_file
from tests.comparison import SPARK_TYPES, assert_same_rows
from tests.llm.corpus import tokenize_words
from tests.llm.graphs import connected_components
from tests.llm.test_pii import rule_based_spans
from tests.llm.test_simhash import hamming_distance, fingerprint


def stored(tables_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{tables_dir}/{name}.parquet")


@pytest.mark.parametrize(
    "report", [queries.benchmark_contamination, queries.archived_pages]
)
def test_report_matches_reference_sql(spark, small_warehouse, report):
    result = report(spark, small_warehouse)
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{small_warehouse}/{name}.parquet'"
            )
        expected = connection.sql(
            (queries.SQL_FOLDER / f"{report.__name__}.sql").read_text()
        )
        expected_types = [SPARK_TYPES[str(dtype)] for dtype in expected.types]
        assert result.dtypes == list(zip(expected.columns, expected_types))
        assert_same_rows(result.collect(), expected.fetchall())


def test_cli_writes_token_counts(spark, small_warehouse, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "create_session", lambda: spark)
    output_path = str(tmp_path / "counts.parquet")
    command_line.main(
        ["token_counts", "--tables", small_warehouse, "--output", output_path]
    )

    counts = pd.read_parquet(output_path).merge(stored(small_warehouse, "documents"))
    tokenizer = Tokenizer.from_file(str(tokenizer_file(queries.WORD_TOKENIZER)))
    expected = [
        len(tokenizer.encode(text, add_special_tokens=False)) for text in counts.text
    ]
    assert list(counts.n_tokens) == expected
    assert list(counts.over_limit) == [n_tokens > 2048 for n_tokens in expected]


def test_simhash_report_matches_brute_force(spark, small_warehouse):
    docs = stored(small_warehouse, "documents")
    fingerprints = dict(zip(docs.doc_id, map(fingerprint, docs.text)))
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 3
    ]
    components = connected_components(fingerprints, edges)
    expected = [
        (n, f"{bits % 2**64:016x}", min(components[n]))
        for n, bits in fingerprints.items()
    ]
    assert_same_rows(queries.simhash_groups(spark, small_warehouse).collect(), expected)


def test_quality_predictions_agree_with_held_out_labels(spark, medium_warehouse):
    scores = queries.quality_scores(spark, medium_warehouse).toPandas()
    assert list(scores.held_out) == [
        zlib.crc32(str(n).encode()) % 5 == 0 for n in scores.doc_id
    ]
    held_out = scores[scores.held_out].merge(stored(medium_warehouse, "labels"))
    acceptance_rate = held_out.groupby("quality").predicted.mean()
    assert acceptance_rate[1] >= 0.98 and acceptance_rate[0] <= 0.2


def test_language_model_beats_unigrams_on_one_seventh_holdout(spark, small_warehouse):
    scores = queries.language_model_scores(spark, small_warehouse).toPandas()
    docs = scores.merge(stored(small_warehouse, "documents"))
    assert list(docs.held_out) == [
        zlib.crc32(str(n).encode()) % 7 == 2 for n in docs.doc_id
    ]
    assert list(docs.n_tokens) == [len(tokenize_words(text)) + 1 for text in docs.text]
    assert set(docs.train_tokens) == {docs.n_tokens[~docs.held_out].sum()}
    assert docs.score[docs.held_out].sum() > docs.base_score[docs.held_out].sum()


def test_piece_id_report_matches_sentencepiece(spark, small_warehouse):
    tokenizer = SentencePieceProcessor(
        model_file=str(tokenizer_file(queries.PIECE_TOKENIZER))
    )
    docs = stored(small_warehouse, "documents")
    encoded = zip(docs.doc_id, map(tokenizer.encode, docs.text))
    expected = [(doc_id, len(ids), ids, True) for doc_id, ids in encoded]
    assert_same_rows(queries.piece_ids(spark, small_warehouse).collect(), expected)


def test_embedding_report_uses_98_percent_cosine_threshold(spark, tmp_path):
    vectors = [[1.0, 0.0], [0.9801, 0.1985], [0.9799, -0.1995]]
    embeddings = pd.DataFrame({"vec_id": [1, 2, 3], "embedding": vectors, "label": 0})
    embeddings.to_parquet(tmp_path / "embeddings.parquet")
    groups = queries.embedding_duplicates(spark, str(tmp_path)).collect()
    assert_same_rows(groups, [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)])


def test_pii_report_matches_rule_based_spans(spark, medium_warehouse):
    findings = queries.personal_data(spark, medium_warehouse).toPandas()
    docs = stored(medium_warehouse, "documents").merge(findings, how="left")
    for doc in docs.itertuples():
        spans = rule_based_spans(doc.text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            doc.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(doc.spans.split(",")) and bool(
            doc.spans
        ) == bool(spans)
        for kind in ("email", "ip", "card", "phone"):
            assert getattr(doc, f"n_{kind}") == sum(span[0] == kind for span in spans)
