"""Detect and redact PII by scoring high-recall candidate spans with boosted trees.

Well-formed e-mail addresses, IPv4 addresses, payment cards and international phone numbers are
always accepted. For ambiguous kinds, such as a local phone number or a birth date, the format alone
is weak evidence. The trees combine format and context features, their margin is calibrated to a
probability, and each kind has its own threshold. Detection uses only built-in DataFrame functions.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milemarker.errors import ModelInputError
from milemarker.functions.columns import case_when, null_as_false
from milemarker.llm import boosting
from milemarker.llm.pii_candidates import (
    FEATURE_NAMES,
    PII_KINDS,
    RULE_BASED_KINDS,
    extract_candidates,
)
from milemarker.llm.redaction import redact_spans
from milemarker.llm.tables import (
    ScratchStorage,
    bounded_sample,
    row_key,
    unique_column_name,
)

MAX_LABELLED_TEXTS = 20_000
TARGET_PRECISION = 0.95
# Never accept a span that is more likely not to be PII, however high its kind's precision.
MIN_PROBABILITY = 0.5

_HOLDOUT_MODULUS = 3


@dataclass(frozen=True)
class PiiDetector:
    """Boosted trees, their calibration coefficients and per-kind probability thresholds."""

    forest: Sequence[boosting.Split | float]
    slope: float
    intercept: float
    thresholds: Mapping[str, float]

    def scored(self, docs: DataFrame) -> DataFrame:
        """Return candidates with ``probability`` (0 or 1 if rule-based) and ``accepted`` added."""
        margin = F.expr(boosting.build_margin_sql(self.forest, FEATURE_NAMES))
        calibrated = 1 / (1 + F.exp(-(self.slope * margin + self.intercept)))
        kind = F.col("kind")
        probability = F.col("probability")
        model_probability = F.when(kind.isNotNull(), calibrated)
        thresholds_by_kind = dict.fromkeys(RULE_BASED_KINDS, 1.0) | dict(
            self.thresholds
        )
        threshold = case_when(
            (kind == name, cutoff) for name, cutoff in thresholds_by_kind.items()
        )
        return (
            extract_candidates(docs)
            .withColumn(
                "probability",
                F.coalesce(F.col("ruled").cast("double"), model_probability),
            )
            .withColumn("accepted", null_as_false(probability >= threshold))
        )

    def find(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``spans``: kind, start, exclusive end and probability.

        Offsets are in code points, and spans are sorted by start and then in ``PII_KINDS`` order.
        Spans accepted by a rule are always kept; others are dropped if an accepted span covers them.

        Null and empty texts have no spans, and long texts are never truncated. Every input row
        yields one output row, even if it is a duplicate or its id is null or not unique. Other
        columns are ignored regardless of their names, and empty input yields empty output.
        """
        copy_number = F.explode(F.sequence(F.lit(1), "copies"))
        exploded = self._spans(docs).select("row_key.doc_id", "spans", copy_number)
        return exploded.select("doc_id", "spans")

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace each run of spans in ``text`` with one placeholder, keeping all rows and columns.

        Texts without PII, including nulls, are unchanged.
        """
        key_col = unique_column_name(docs, "row_key")
        spans_col = unique_column_name(docs, "spans")
        detections = ScratchStorage(docs.sparkSession, "pii").store(self._spans(docs))
        detections = (
            detections.filter(F.size("spans") > 0)
            .select("row_key", "spans")
            .toDF(key_col, spans_col)
        )
        joined = docs.join(detections, row_key(docs) == F.col(key_col), "left")
        redacted_text = F.when(
            F.col(spans_col).isNotNull(), redact_spans(F.col("text"), F.col(spans_col))
        )
        return joined.withColumn("text", F.coalesce(redacted_text, "text")).drop(
            key_col, spans_col
        )

    def _spans(self, docs: DataFrame) -> DataFrame:
        is_rule_based = F.col("ruled").isNotNull()
        kind_rank = F.array_position(F.lit(list(PII_KINDS)), F.col("kind"))
        sort_keys = (
            "start",
            F.desc("end"),
            ~is_rule_based,
            F.desc("probability"),
            kind_rank,
        )
        preceding_window = Window.partitionBy("row_key").orderBy(*sort_keys)
        preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
        max_accepted_end = F.max(F.when(F.col("accepted"), F.col("end"))).over(
            preceding_window
        )
        is_covered = null_as_false(max_accepted_end >= F.col("end"))
        span = F.struct("kind", "start", "end", "probability").alias("span")
        selected_span = F.when(F.col("chosen"), F.struct("start", kind_rank, span))
        return (
            self.scored(docs)
            .withColumn("chosen", F.col("accepted") & (is_rule_based | ~is_covered))
            .groupBy("row_key", "copies")
            .agg(F.sort_array(F.collect_list(selected_span))["span"].alias("spans"))
        )


def fit_pii_detector(
    labelled: DataFrame,
    precision: float = TARGET_PRECISION,
    max_texts: int = MAX_LABELLED_TEXTS,
) -> PiiDetector:
    """Fit a detector on documents whose ``spans`` list the kind, start and end of all their PII.

    At most ``max_texts`` documents are sampled, and the trees are trained on two thirds of them.
    The held-out third is used for calibration and to select each kind's lowest threshold that meets
    ``precision``; a kind that never meets it is never reported. Raises ``ModelInputError`` unless
    both splits contain positive and negative candidates. ``pii_examples`` generates labelled
    documents for a corpus that has none.
    """
    sample_key = F.xxhash64("doc_id", "text")
    sample = bounded_sample(
        labelled.select("doc_id", "text", "spans"), sample_key, max_texts
    )
    candidates = extract_candidates(sample, "spans").filter(
        ~F.col("kind").isin(*RULE_BASED_KINDS)
    )

    def matches_candidate(span: Column) -> Column:
        same_offsets = (span.start == F.col("start")) & (span.end == F.col("end"))
        return same_offsets & (span.kind == F.col("kind"))

    held_out = F.pmod(F.col("row_key.text_hash"), _HOLDOUT_MODULUS) == 0
    split_and_label = (
        held_out.cast("int"),
        null_as_false(F.exists("spans", matches_candidate)).cast("int"),
    )
    example_counts = sorted(
        candidates.groupBy(*split_and_label, *FEATURE_NAMES).count().collect()
    )
    if len({row[:2] for row in example_counts}) < 4:
        raise ModelInputError("too few labelled spans to fit and calibrate a detector")
    matrix = np.array(example_counts)
    train_set, validation_set = (
        boosting.WeightedExamples(rows[:, 2:-1], rows[:, 1], rows[:, -1])
        for rows in (matrix[matrix[:, 0] == 0], matrix[matrix[:, 0] == 1])
    )
    forest = boosting.fit_trees(train_set)
    margins = boosting.predict_margins(forest, validation_set.features)
    slope, intercept = boosting.fit_calibration(margins, validation_set)
    thresholds = _select_thresholds(
        boosting.sigmoid(slope * margins + intercept), validation_set, precision
    )
    return PiiDetector(forest, slope, intercept, thresholds)


def _select_thresholds(
    probabilities: np.ndarray,
    validation_set: boosting.WeightedExamples,
    precision: float,
) -> dict[str, float]:
    """Return each kind's lowest threshold, in 1% steps, that meets ``precision`` when held out."""
    cutoffs = np.arange(round(100 * MIN_PROBABILITY), 100) / 100
    thresholds = {}
    for kind in PII_KINDS[len(RULE_BASED_KINDS) :]:
        counts = (
            validation_set.counts
            * validation_set.features[:, FEATURE_NAMES.index(f"is_{kind}")]
        )
        predicted_positives = (probabilities >= cutoffs[:, None]) * counts
        true_positives = predicted_positives @ validation_set.labels
        meets_precision = (true_positives > 0) & (
            true_positives >= precision * predicted_positives.sum(axis=1)
        )
        if meets_precision.any():
            thresholds[kind] = float(cutoffs[meets_precision.argmax()])
    return thresholds
