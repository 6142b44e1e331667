"""Tests for the compression-based quality classifier on held-out rows and edge cases."""

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

from milemarker.llm.quality import fit_quality_classifier
from milemarker.operators.frames import create_local_dataframe
from tests.llm.corpus import (
    row_multiset,
    make_docs_df,
    edge_case_docs,
    prose,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


def make_text(n: int) -> str:
    """Generate prose, deliberately corrupted when `n` is a multiple of four."""
    text = prose(n, 40 + 7 * (n % 50))
    if n % 4:
        return text
    return text.upper().replace(" ", "!! ") if n % 8 else text.replace(" ", " | ")


def test_classifies_held_out_docs_with_bounded_training_sample(spark):
    docs = make_docs_df(
        spark, [*((n, make_text(n)) for n in range(400)), *edge_case_docs()]
    )
    clean_labels = [(n, int(n % 4 > 0)) for n in range(300)]
    noisy_labels = [
        (0, 0),
        (1, 0),
        (2, None),
        (None, 1),
        (900, 0),
        (905, 1),
        (12345, 1),
    ]
    labels = with_conflicting_columns(
        create_local_dataframe(spark, clean_labels + noisy_labels, LABELS_SCHEMA)
    )

    model = fit_quality_classifier(
        docs, labels, rows_per_class=60, bytes_per_class=60_000
    )

    accepted = model.accepted(docs.filter("doc_id BETWEEN 300 AND 399"))
    assert accepted.columns == docs.columns
    assert set(row_multiset(accepted, "doc_id", "score")) == {
        (n, "extra") for n in range(300, 400) if n % 4
    }
    scores = model.with_scores(docs).select("doc_id", "score").collect()
    assert len(scores) == 400 + len(edge_case_docs())
    assert all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[900] == dict(scores)[901]


def test_corrupted_suffix_lowers_score_of_long_text(spark):
    docs = make_docs_df(spark, [(n, make_text(n)) for n in range(8)])
    model = fit_quality_classifier(
        docs,
        docs.select("doc_id", F.sign(F.col("doc_id") % 4).cast("int").alias("quality")),
    )
    clean = prose(1, 5_000)
    long_docs = make_docs_df(spark, [(1, clean), (2, clean + make_text(4) * 100)])
    scores = dict(model.with_scores(long_docs).select("doc_id", "score").collect())
    assert scores[2] < scores[1]


def test_scores_match_compression_formula_and_are_calibrated(spark):
    # Flip every tenth label so that the calibration curve cannot be a step function.
    labels = [int((n % 4 > 0) ^ (n % 10 == 1)) for n in range(400)]
    texts = [make_text(n) for n in range(400)]
    docs = make_docs_df(spark, enumerate(texts))
    model = fit_quality_classifier(
        docs, create_local_dataframe(spark, enumerate(labels[:200]), LABELS_SCHEMA)
    )

    def compressed_size(text: bytes, dictionary: bytes) -> int:
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        compressor = zstandard.ZstdCompressor(3, zstd_dict, write_dict_id=False)
        return sum(
            len(compressor.compress(text[i : i + 256]))
            for i in range(0, len(text), 256)
        )

    def expected_score(text: bytes) -> float:
        bytes_saved = compressed_size(text, model.dictionaries.bad) - compressed_size(
            text, model.dictionaries.good
        )
        margin = (bytes_saved + 300 * model.typical_margin) / (len(text) + 300)
        return 1 / (1 + np.exp(-model.slope * margin - model.intercept))

    scores = np.array([row.score for row in sorted(model.with_scores(docs).collect())])
    np.testing.assert_allclose(
        scores, [expected_score(text.encode()) for text in texts]
    )
    held_out_scores = scores[200:]
    held_out_labels = np.array(labels[200:])
    for mask in (held_out_scores < 0.5, held_out_scores >= 0.5):
        assert held_out_scores[mask].mean() == pytest.approx(
            held_out_labels[mask].mean(), abs=0.05
        )


def test_accepts_clean_documents_with_single_positive_example(spark):
    docs = make_docs_df(spark, [(n, make_text(n)) for n in range(140)])
    labels = create_local_dataframe(
        spark, [(21, 1), (20, 0), (24, 0), (28, 0), (32, 0)], LABELS_SCHEMA
    )
    accepted = fit_quality_classifier(docs, labels).accepted(docs)
    assert set(row_multiset(accepted, "doc_id")) == {(n,) for n in range(140) if n % 4}


@pytest.mark.parametrize(
    ("known", "score"), [([], 0.5), ([(1, 1), (2, 1)], 0.75), ([(1, 0), (2, 0)], 0.25)]
)
def test_falls_back_to_prior_when_a_class_is_missing(spark, known, score):
    docs = make_docs_df(spark, [(1, "a"), (2, "b"), (3, None)])
    with pytest.warns(UserWarning, match="not judged"):
        model = fit_quality_classifier(
            docs, create_local_dataframe(spark, known, LABELS_SCHEMA)
        )
    assert model.accepted(docs).count() == 3
    assert [row.score for row in model.with_scores(docs).collect()] == pytest.approx(
        [score] * 3
    )
    assert model.accepted(make_docs_df(spark, [])).collect() == []


def test_fits_with_warning_on_tiny_training_set(spark):
    docs = make_docs_df(spark, [(1, "a"), (2, "b"), (3, None), (4, "!")])
    labels = create_local_dataframe(
        spark, [(1, 1), (2, 1), (3, 0), (4, 0)], LABELS_SCHEMA
    )
    with pytest.warns(UserWarning, match="too little text"):
        scored = fit_quality_classifier(docs, labels).with_scores(docs)
    assert scored.filter("score BETWEEN 0 AND 1").count() == 4
