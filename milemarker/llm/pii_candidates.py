"""Extract candidate PII spans and their features using only built-in DataFrame functions.

Each generator scans the whole text independently, so spans can overlap. The patterns never start
inside a run that they would match and never backtrack into one, which keeps matching linear-time.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milemarker.functions.columns import case_when, make_struct
from milemarker.llm.tables import row_key, text_or_empty

CONTEXT_CHARS_BEFORE = 32
CONTEXT_CHARS_AFTER = 12


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    """Check that the value has a payment card's 12 to 19 digits and a valid Luhn checksum."""

    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (index % 2 + 1)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(F.split(F.reverse(_extract_digits(value)), ""), luhn_term)
    is_valid = F.aggregate(terms, F.lit(0), lambda acc, x: acc + x) % 10 == 0
    return F.when(F.length(_extract_digits(value)).between(12, 19), is_valid).otherwise(
        False
    )


def _passes_mod_97(value: Column) -> Column:
    """Check that the value has the IBAN format and valid mod-97 check digits."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        char_value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(char_value > 9, 100).otherwise(10) + char_value) % 97

    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "^(....)(.*)", "$2$1")
    is_valid = F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1
    return F.when(value.rlike(r"^[A-Z]{2}\d\d[A-Z\d ]{8,40}\z"), is_valid).otherwise(
        False
    )


def _has_valid_octets(value: Column) -> Column:
    return value.rlike(r"^(?:(?=\d)0*+(?:25[0-5]|2[0-4]\d|1?\d?\d)?(?:\.|\z)){4}")


@dataclass(frozen=True)
class CandidateGenerator:
    """A regex for one kind of span, run only on texts that match the cheaper ``hint`` prefilter.

    If ``rule`` is set, it alone validates the matches; otherwise the model scores them.
    """

    kind: str
    hint: str
    pattern: str
    rule: Callable[[Column], Column] | None = None


_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
# Digits and the Latin, Greek and Cyrillic letters.
_ALPHANUMERIC_CHARS = r"A-Za-z0-9\x{C0}-\x{24F}\x{370}-\x{4FF}"
_AT = r"(?: ?[\[(]at[\])] ?| at )"
_DOT = r"(?: ?[\[(]dot[\])] ?| dot |\.)"

CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        "@",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    CandidateGenerator(
        "ip", r"\d", r"(?<!\d)\d++\.\d++\.\d++\.\d++", _has_valid_octets
    ),
    CandidateGenerator("card", r"\d", r"\d(?:[ -]?\d){11,}+", _passes_luhn),
    CandidateGenerator(
        "phone",
        r"\d",
        r"\+\d[ ().\d-]+\d",
        lambda value: F.length(_extract_digits(value)).between(9, 15),
    ),
    CandidateGenerator(
        "loose_email",
        "@",
        rf"(?<![{_ALPHANUMERIC_CHARS}._%+-])[{_ALPHANUMERIC_CHARS}._%+-]++@[{_ALPHANUMERIC_CHARS}-]++(?:\.[{_ALPHANUMERIC_CHARS}-]++)*+",
    ),
    CandidateGenerator(
        "spelled_email",
        rf"at[\]) ] ?[\w-]++{_DOT}\w",
        rf"(?<![\w.+-])[\w.+-]++{_AT}[\w-]++(?:{_DOT}[\w-]++)++",
    ),
    CandidateGenerator(
        "local_phone", r"\d", r"\(?\d(?<![\d+]\d)(?:[ ./()-]{0,2}+\d){6,14}+(?!\d)"
    ),
    CandidateGenerator(
        "loose_card", r"\d", r"\d(?<!\d\d)\d{3}([ .-]?)\d{4}\1\d{4}\1\d{4}(?!\d)"
    ),
    CandidateGenerator(
        "national_id", r"\d", r"\d(?<!\d\d)\d\d([ -]?)\d\d\1\d{4}(?!\d)"
    ),
    CandidateGenerator(
        "iban",
        r"\d",
        r"[A-Z](?<!\w.)[A-Z]\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?\b",
    ),
    CandidateGenerator(
        "ipv6",
        ":[:0-9a-fA-F]",
        r"(?<![\w:])\p{XDigit}{0,4}+(?::\p{XDigit}{0,4}+){2,7}+",
    ),
    CandidateGenerator(
        "birth_date",
        r"\d",
        r"\d(?<!\d\d)(?:\d?[./-]\d\d?[./-]\d{4}|\d{3}-\d\d-\d\d)(?!\d)",
    ),
)
PII_KINDS = tuple(generator.kind for generator in CANDIDATE_GENERATORS)
RULE_BASED_KINDS = tuple(
    generator.kind for generator in CANDIDATE_GENERATORS if generator.rule
)

# Each feature below is a regex match count. Format features are matched against the span itself.
_FORMAT_PATTERNS = {
    "characters": ".",
    "digits": r"\d",
    "digit_groups": r"\d+",
    "long_digit_groups": r"\d{4,}",
    "letters": r"\p{L}",
    "spaces": " ",
    "dots": r"\.",
    "dashes": "-",
    "colons": ":",
    "double_colons": "::",
    "brackets": r"[\[(]",
    "leading_zero": r"^\(?0",
    "spelled_dots": r"\Wdot\W",
    "date_form": r"^(?:\d\d?\D\d\d?\D\d{4}|\d{4}-\d\d-\d\d)\z",
    "dialling_form": r"^\(?\d{3}\D{1,2}\d{3}\D\d{4}\z",
    "top_level_domain": r"\.[a-z]{2,6}\z",
}
# Matched against the text before the span, with cue words in English, German, French and Spanish.
_LEFT_CONTEXT_PATTERNS = {
    "phone_cue": r"\b(?:t[eé]l[eé]?(?:phone|fono?)?|phone|call|mobile?|m[oó]vil|cell|fax|handy)\b",
    "mail_cue": r"mail|\b(?:write|contact|kontakt|courriel|correo)",
    "card_cue": r"card\b|karte\b|\b(?:visa|carte|tarjeta)\b",
    "identity_cue": r"\b(?:ssn|social security|tax id|passport|ausweis|dni)\b",
    "account_cue": r"\b(?:iban|account|bank|konto|compte|cuenta)\b",
    "birth_cue": r"\b(?:born|birth|dob\b|geboren|geburts|née? le|naissance|nacid[oa]|nacimiento)",
    "trade_cue": r"\b(?:order|invoice|serial|isbn|version|tracking|ref|sku|rechnung|commande)\b",
    "glued_before": r"(?:[\w#$€£/=]|\w[.-])\z",
}
# Matched against the text after the span.
_RIGHT_CONTEXT_PATTERNS = {
    "glued_after": r"^(?:[\w/]|[.,:-]\w)",
    "unit_after": r"^ ?(?:[%€]|(?:usd|eur|km|kg|ms|bytes|units|views)\b)",
}
# Counts are capped to keep feature cardinality low.
MAX_FEATURE_VALUE = 47
FEATURE_NAMES = (
    *(f"is_{kind}" for kind in PII_KINDS[len(RULE_BASED_KINDS) :]),
    "checksum",
)
FEATURE_NAMES += (*_FORMAT_PATTERNS, *_LEFT_CONTEXT_PATTERNS, *_RIGHT_CONTEXT_PATTERNS)


def extract_candidates(docs: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per candidate span of each distinct document.

    Each row has the document's ``row_key``, number of ``copies`` and ``passthrough_cols``; the
    span's ``kind``, ``start`` and exclusive ``end`` in code points; the result of its kind's rule,
    if any, as ``ruled``; and the ``FEATURE_NAMES`` columns. A document without candidates yields
    one row with a null ``kind``. Only the spans and their context are shuffled, once, and the
    result stays partitioned by ``row_key``.
    """
    texts = docs.select(row_key(docs), text_or_empty(docs), *passthrough_cols)
    match_window = Window.partitionBy("row_key", "kind").orderBy("pos")
    value = F.col("value")
    rule_result = case_when(
        (F.col("kind") == g.kind, g.rule(value)) for g in CANDIDATE_GENERATORS if g.rule
    )
    return (
        texts.select(
            "row_key",
            _find_candidate_spans(F.col("text")).alias("proposals"),
            *passthrough_cols,
        )
        .groupBy("row_key")
        .agg(
            F.count("*").alias("copies"),
            *(F.first(c).alias(c) for c in ("proposals", *passthrough_cols)),
        )
        .select("row_key", "copies", *passthrough_cols, F.posexplode_outer("proposals"))
        .select("row_key", "copies", *passthrough_cols, "pos", "col.*")
        .withColumn("end", F.sum("advance").over(match_window))
        .withColumns(
            {
                "start": F.col("end") - F.length(value),
                "ruled": rule_result,
                **_build_features(),
            }
        )
    )


def _find_candidate_spans(text: Column) -> Column:
    def concat_matches(match_arrays: list[Column]) -> Column:
        return F.flatten(F.array_compact(F.array(*match_arrays)))

    generators_by_hint = groupby(
        sorted(CANDIDATE_GENERATORS, key=lambda g: g.hint), lambda g: g.hint
    )
    return concat_matches(
        [
            F.when(
                text.rlike(hint),
                concat_matches([_matches(g, text) for g in generators]),
            )
            for hint, generators in generators_by_hint
        ]
    )


def _matches(generator: CandidateGenerator, text: Column) -> Column:
    """Return each match with its context and ``advance``, the distance from the previous match end.

    Spark returns matched text but not offsets, so these are derived from the gaps between matches.
    """

    def build_matches(gaps: Column) -> Column:
        def build_match(value: Column, index: Column) -> Column:
            return make_struct(
                kind=F.lit(generator.kind),
                value=value,
                advance=F.length(gaps[index]) + F.length(value),
                before=F.right(gaps[index], F.lit(CONTEXT_CHARS_BEFORE)),
                after=F.left(gaps[index + 1], F.lit(CONTEXT_CHARS_AFTER)),
            )

        return F.transform(
            F.regexp_extract_all(text, F.lit(generator.pattern), 0), build_match
        )

    # Wrap the split in a one-element array so that it is evaluated once, not once per match.
    matches = F.transform(F.array(F.split(text, generator.pattern)), build_matches)[0]
    return F.when(text.rlike(generator.pattern), matches)


def _build_features() -> dict[str, Column]:
    value = F.col("value")
    flags = {
        f"is_{kind}": F.col("kind") == kind
        for kind in PII_KINDS[len(RULE_BASED_KINDS) :]
    }
    flags["checksum"] = _passes_luhn(value) | _passes_mod_97(value)
    counts = {
        name: F.expr(
            f"least(regexp_count({column}, r'(?iuU){pattern}'), {MAX_FEATURE_VALUE})"
        )
        for column, patterns in (
            ("value", _FORMAT_PATTERNS),
            ("before", _LEFT_CONTEXT_PATTERNS),
            ("after", _RIGHT_CONTEXT_PATTERNS),
        )
        for name, pattern in patterns.items()
    }
    return {name: flag.cast("int") for name, flag in flags.items()} | counts
