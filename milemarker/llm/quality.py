"""A text quality classifier that compares compressed sizes under two zstandard dictionaries.

One dictionary is trained on good text and one on bad. The difference between the two compressed
sizes, per byte of text, is a margin that logistic regression calibrates into a probability.
"""

import warnings
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milemarker.llm.tables import ScratchStorage, unique_column_name, text_or_empty

ROWS_PER_CLASS = 2_000
BYTES_PER_CLASS = 8 << 20
DICTIONARY_BYTES = 64 << 10
# Compress in segments; otherwise back-references within a long text would outweigh the dictionary.
SEGMENT_BYTES = 256
# Smooth each margin with this many bytes of typical text, so one line cannot get a short text rejected.
PRIOR_BYTES = 300
COMPRESSION_LEVEL = 3
CALIBRATION_FOLDS = 4
# Assumed label error rate; keeps the coefficients finite when the classes are perfectly separable.
LABEL_SMOOTHING = 1e-4
ACCEPT_THRESHOLD = 0.3


class CompressionDictionaries(NamedTuple):
    """The zstandard dictionaries trained on bad and on good text."""

    bad: bytes
    good: bytes

    def savings(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the total bytes saved per text by using the good dictionary instead of the bad."""
        return _compressed_sizes(self.bad, texts) - _compressed_sizes(self.good, texts)


@dataclass(frozen=True)
class QualityClassifier:
    """Two compression dictionaries and the logistic regression that calibrates their margin."""

    dictionaries: CompressionDictionaries
    typical_margin: float
    slope: float
    intercept: float
    is_fitted: bool = True

    def with_scores(self, docs: DataFrame, output_col: str = "score") -> DataFrame:
        """Add or replace ``output_col`` with the probability that each row's text is good.

        The score depends only on the text, so duplicates tie. Null or empty text gets the typical margin.
        """

        @F.arrow_udf("double")
        def predict_probability(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                texts = batch.to_pylist()
                margins = _compute_margins(
                    self.dictionaries.savings(texts), texts, self.typical_margin
                )
                yield pa.array(_sigmoid(self.slope * margins + self.intercept))

        return docs.withColumn(
            output_col, predict_probability(text_or_empty(docs).cast("binary"))
        )

    def accepted(
        self, docs: DataFrame, threshold: float = ACCEPT_THRESHOLD
    ) -> DataFrame:
        """Return the rows that score at least ``threshold``, with all columns unchanged.

        An unfitted classifier cannot distinguish between texts, so it keeps every row.
        """
        if not self.is_fitted:
            return docs
        score_col = unique_column_name(docs, "score")
        return (
            self.with_scores(docs, score_col)
            .filter(F.col(score_col) >= threshold)
            .drop(score_col)
        )


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_class: int = ROWS_PER_CLASS,
    bytes_per_class: int = BYTES_PER_CLASS,
) -> QualityClassifier:
    """Fit a classifier on the documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    Training uses a deterministic sample of distinct, untruncated texts, capped at ``rows_per_class``
    and ``bytes_per_class`` for each class. The logistic regression is fitted to out-of-fold margins,
    with the classes reweighted to their proportions among all labelled texts.

    Null labels and ids are ignored, and a text with conflicting labels is in both classes. One text
    per class is enough. If a class is empty, this warns and returns an unfitted classifier: every
    score is the smoothed fraction of good texts (0.5 without any labels), and nothing is rejected.
    """
    class_texts, class_counts = _sample_training_texts(
        docs, labels, rows_per_class, bytes_per_class
    )
    if not all(class_texts):
        warnings.warn(
            "no good or no bad text is labelled, so quality is not judged", stacklevel=2
        )
        log_odds = float(np.log((class_counts[1] + 1) / (class_counts[0] + 1)))
        return QualityClassifier(
            CompressionDictionaries(b"", b""), 0.0, 0.0, log_odds, is_fitted=False
        )
    class_texts = [_split_for_folds(samples) for samples in class_texts]
    texts = class_texts[0] + class_texts[1]
    sample_sizes = np.array([len(samples) for samples in class_texts])
    weights = np.repeat(
        np.divide(class_counts, sum(class_counts)) / sample_sizes, sample_sizes
    )
    savings = _compute_out_of_fold_savings(class_texts)
    savings_per_byte = savings / [max(len(text), 1) for text in texts]
    typical_margin = float(
        np.quantile(savings_per_byte, 0.5, weights=weights, method="inverted_cdf")
    )
    targets = np.repeat([LABEL_SMOOTHING, 1 - LABEL_SMOOTHING], sample_sizes)
    coefs = _fit_logistic_regression(
        _compute_margins(savings, texts, typical_margin), targets, weights
    )
    return QualityClassifier(_train_dictionaries(class_texts), typical_margin, *coefs)


def _split_for_folds(texts: list[bytes]) -> list[bytes]:
    """Split each text into the fewest equal chunks that leave no fold empty, usually just one."""
    num_chunks = -(-CALIBRATION_FOLDS // len(texts))
    return [
        text[len(text) * i // num_chunks : len(text) * (i + 1) // num_chunks]
        for text in texts
        for i in range(num_chunks)
    ]


def _compute_margins(
    savings: np.ndarray, texts: Sequence[bytes], typical_margin: float
) -> np.ndarray:
    return (savings + PRIOR_BYTES * typical_margin) / [
        len(text) + PRIOR_BYTES for text in texts
    ]


def _compute_out_of_fold_savings(class_texts: Sequence[Sequence[bytes]]) -> np.ndarray:
    """Return the savings for each text of both classes, using dictionaries trained without its fold."""
    savings = [np.zeros(len(texts)) for texts in class_texts]
    for fold in range(CALIBRATION_FOLDS):
        train_texts = [
            [text for i, text in enumerate(texts) if i % CALIBRATION_FOLDS != fold]
            for texts in class_texts
        ]
        dictionaries = _train_dictionaries(train_texts)
        for class_savings, texts in zip(savings, class_texts):
            class_savings[fold::CALIBRATION_FOLDS] = dictionaries.savings(
                texts[fold::CALIBRATION_FOLDS]
            )
    return np.concatenate(savings)


def _sample_training_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> tuple[list[list[bytes]], list[int]]:
    """Return the sampled bad and good texts, and the total number of distinct texts per class.

    Sampling uses only hashes and sizes, so only the selected texts are shuffled or collected.
    """
    text = text_or_empty(docs).cast("binary")
    hashed = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("hash"))
    valid_labels = (
        labels.select("doc_id", "quality")
        .filter(F.col("quality").isin(0, 1))
        .distinct()
    )
    labelled = hashed.select("doc_id", "hash", F.length("text").alias("size")).join(
        valid_labels, "doc_id"
    )
    labelled = ScratchStorage(docs.sparkSession, "quality").store(
        labelled.drop("doc_id").distinct()
    )
    class_counts = dict(labelled.groupBy("quality").count().collect())

    sampled_hashes: list[list[int]] = [[], []]
    for quality, hashes in enumerate(sampled_hashes):
        candidates = (
            labelled.filter(F.col("quality") == quality).orderBy("hash").limit(max_rows)
        )
        remaining_bytes = max_bytes
        for row in candidates.collect():
            if row["size"] <= remaining_bytes:
                hashes.append(row["hash"])
                remaining_bytes -= row["size"]
    hash_literals = ", ".join(
        ["NULL", *(f"{value}L" for hashes in sampled_hashes for value in hashes)]
    )
    text_by_hash = dict(
        hashed.filter(f"hash IN ({hash_literals})")
        .select("hash", "text")
        .distinct()
        .collect()
    )
    class_texts = [
        [bytes(text_by_hash[value]) for value in hashes] for hashes in sampled_hashes
    ]
    return class_texts, [class_counts.get(quality, 0) for quality in (0, 1)]


def _split_segments(text: bytes) -> Iterator[bytes]:
    return (
        text[start : start + SEGMENT_BYTES]
        for start in range(0, len(text), SEGMENT_BYTES)
    )


def _train_dictionaries(
    class_texts: Sequence[Sequence[bytes]],
) -> CompressionDictionaries:
    """Train dictionaries of equal size, to avoid a bias towards the class with more text."""
    size = min(DICTIONARY_BYTES, *(sum(map(len, texts)) for texts in class_texts))
    samples = [
        [segment for text in texts for segment in _split_segments(text)]
        for texts in class_texts
    ]
    try:
        dictionaries = [
            zstandard.train_dictionary(
                size, segments, k=64, d=8, split_point=1.0, level=COMPRESSION_LEVEL
            ).as_bytes()
            for segments in samples
        ]
    except zstandard.ZstdError:
        warnings.warn(
            "too little text to train dictionaries; it is used as it is", stacklevel=2
        )
        dictionaries = [b"".join(segments)[:size] for segments in samples]
    return CompressionDictionaries(*dictionaries)


def _compressed_sizes(dictionary: bytes, texts: Sequence[bytes]) -> np.ndarray:
    compress = zstandard.ZstdCompressor(
        COMPRESSION_LEVEL,
        zstandard.ZstdCompressionDict(dictionary),
        write_dict_id=False,
    ).compress
    return np.array(
        [sum(map(len, map(compress, _split_segments(text)))) for text in texts],
        np.int64,
    )


def _fit_logistic_regression(
    margins: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> list[float]:
    """Return the weighted logistic fit's slope and intercept, using Newton's method with step halving."""
    design = np.column_stack([margins, np.ones_like(margins)])

    def loss(coefs: np.ndarray) -> float:
        return weights @ (np.logaddexp(0, design @ coefs) - targets * (design @ coefs))

    coefs = np.zeros(2)
    while True:
        predicted = _sigmoid(design @ coefs)
        hessian = (design.T * weights * predicted * (1 - predicted)) @ design
        step = np.linalg.pinv(hessian) @ design.T @ (weights * (targets - predicted))
        while loss(coefs + step) > loss(coefs):
            step /= 2
        if loss(coefs) - loss(coefs + step) < 1e-12:
            return coefs.tolist()
        coefs += step


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
