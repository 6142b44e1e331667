"""Tests for PII detection. All names, addresses and numbers are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from milemarker.errors import ModelInputError
from milemarker.llm import boosting
from milemarker.llm.pii import fit_pii_detector
from milemarker.llm.pii_candidates import FEATURE_NAMES, RULE_BASED_KINDS
from milemarker.llm.pii_examples import generate_synthetic_examples
from tests.llm.corpus import row_multiset, make_docs_df, edge_case_docs, prose


def rule_based_spans(text: str | None) -> list[tuple[str, int, int]]:
    """Return the spans that must always be detected, using reference regexes and validators."""

    def extract_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_valid_card(value: str) -> bool:
        luhn_terms = (
            sum(divmod(d * (1 + n % 2), 10))
            for n, d in enumerate(extract_digits(value)[::-1])
        )
        return 12 <= len(extract_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def corpus(spark):
    return make_docs_df(spark, [(n, prose(n, 40)) for n in range(30)])


@pytest.fixture(scope="module")
def detector(corpus):
    return fit_pii_detector(generate_synthetic_examples(corpus))


def test_rule_based_spans_match_reference_regexes(spark, detector):
    rng = random.Random(3)
    fragments = [
        *"@.+- ()_\n🚗é٣",
        "a",
        "b.c",
        "@x.y",
        "0",
        "1.",
        "255.",
        "256",
        "007",
        "+49 30 1234567",
    ]
    fragments += ["4111 1111 1111 1111", "10.0.0.1", "000000000000", "378282246310005"]
    docs = [
        (n, "".join(rng.choices(fragments, k=25))) for n in range(800)
    ] + edge_case_docs()
    docs += [(None, "a@b.c_d@e.f"), *[(1, "1.2.3.4.5.6.7.8 0000255.0.00.1")] * 2]

    actual = Counter(
        (doc_id, *(span[:3] for span in spans if span.kind in RULE_BASED_KINDS))
        for doc_id, spans in detector.find(make_docs_df(spark, docs)).collect()
    )

    assert actual == Counter((doc_id, *rule_based_spans(text)) for doc_id, text in docs)
    assert {span[0] for _, *spans in actual for span in spans} == set(RULE_BASED_KINDS)


def test_classifies_ambiguous_candidates_by_format_and_context(spark, detector):
    cases = {
        "Please call 5550142 tomorrow": "Please call [REDACTED] tomorrow",
        "We sold 5550142 of them": None,
        "🚗 (202) 555-0142 is mine": "🚗 [REDACTED] is mine",
        "Your order 202-555-0142 has left": None,
        "She was born on 14.03.1988 here": "She was born on [REDACTED] here",
        "Last updated 14.03.1988 here": None,
        "SSN 000-12-3456.": "SSN [REDACTED].",
        "4111 1111 1111 1111 12 26": "[REDACTED] 12 26",
        "it is 4111111111111112 or so": None,
        "pay DE89 3704 0044 0532 0130 00 now": "pay [REDACTED] now",
        "jo [at] example [dot] com": "[REDACTED]",
        "find us at example.com": None,
        "from 2001:db8::8a2e at 12:30:45": "from [REDACTED] at 12:30:45",
        "renée.roy@example.fr, 10.0.0.1": "[REDACTED], [REDACTED]",
        "": None,
        None: None,
    }
    docs = make_docs_df(spark, enumerate(cases))
    result = detector.redact(docs)
    assert result.columns == docs.columns
    assert dict(row_multiset(result, "doc_id", "text").keys()) == {
        n: redacted or text for n, (text, redacted) in enumerate(cases.items())
    }


def test_precision_recall_and_calibration_on_held_out_examples(corpus, detector):
    held_out = generate_synthetic_examples(corpus, examples=2000, seed=9)
    true_spans = {
        (doc_id, *span) for doc_id, _, spans in held_out.collect() for span in spans
    }
    candidates = detector.scored(held_out).where("kind IS NOT NULL AND ruled IS NULL")
    span_cols = ("row_key.doc_id", "kind", "start", "end")
    rows = candidates.select(
        *span_cols, "probability", "accepted", *FEATURE_NAMES
    ).toPandas()
    y_true = np.array(
        [tuple(row) in true_spans for row in rows.iloc[:, :4].itertuples(index=False)]
    )

    assert y_true[rows.accepted].mean() > 0.95
    assert y_true[rows.accepted].sum() > 0.95 * len(true_spans)
    assert rows.probability.sum() == pytest.approx(y_true.sum(), rel=0.02)
    margins = boosting.predict_margins(
        detector.forest, rows[list(FEATURE_NAMES)].to_numpy()
    )
    expected_probs = boosting.sigmoid(detector.slope * margins + detector.intercept)
    np.testing.assert_allclose(rows.probability, expected_probs, atol=1e-12)


def test_scans_long_repetitive_text_and_many_matches_in_linear_time(spark, detector):
    fragments = ["z", "1", "1 ", "1.", "a@", "a.", "+1", "(", "a:", "AB12"]
    docs = [
        (n, f"{fragment * 100_000}\n@ at x.y 1 jo@example.org")
        for n, fragment in enumerate(fragments)
    ]
    docs += [(-1, "10.0.0.1 and " * 20_000), (-2, "é" * 3_000_000 + " jo@example.org")]
    last_span = F.element_at("spans", -1)
    result = detector.find(make_docs_df(spark, docs)).select(
        "doc_id", last_span.kind, last_span.end
    )
    assert set(map(tuple, result.collect())) == {
        (n, "ip", len(text) - 5) if n == -1 else (n, "email", len(text))
        for n, text in docs
    }


def test_scan_plan_has_no_python_udfs_and_one_shuffle(corpus, detector, capsys):
    result = detector.find(corpus)
    result.explain()
    plan = capsys.readouterr().out
    assert not re.search("Python|Arrow|Pandas", plan) and plan.count("Exchange") == 1
    assert set(row_multiset(result, "spans")) == {((),)}


def test_empty_corpus_has_no_findings_and_fit_requires_labels(spark, detector):
    empty_df = make_docs_df(spark, [])
    assert detector.find(empty_df).collect() == []
    with pytest.raises(ModelInputError):
        fit_pii_detector(generate_synthetic_examples(empty_df, examples=1))
