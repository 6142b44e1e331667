"""Incremental secret scanning with cached results, using only built-in DataFrame functions.

Each file version is stored as a *blob*, identified by the SHA-256 of its content. The ledger caches
the result of each rule version on each blob, including empty results. A scan processes only the
(blob, rule version) pairs missing from the ledger, so copies, renames, reverts and unchanged rules
need no pattern matching. The ledger stores offsets, never the secrets themselves.
"""

import hashlib
import uuid
from collections.abc import Sequence
from dataclasses import astuple, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from milemarker.llm.redaction import redact_spans
from milemarker.llm.tables import ScratchStorage, unique_column_name, text_or_empty
from milemarker.operators.frames import create_local_dataframe
from milemarker.operators.joins import salted_join
from milemarker.sources import storage

# Clusters often disable this, and a scan without a _SUCCESS marker would report its texts as clean.
_SUCCESS_MARKER_CONF = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_CACHE_ENTRY_SCHEMA = "blob_id binary, rule_version string, spans array<struct<kind: string, start: long, end: long>>"


@dataclass(frozen=True)
class Rule:
    """A regex rule that reports capture ``group`` when it has at least ``min_length`` characters.

    The group must end where the match ends, and a match must not be empty. With ``whole_match``,
    the span covers the entire match, but ``min_length`` still applies to the group alone.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    @property
    def version(self) -> str:
        """A hash of the rule's fields, so that any change invalidates its cached results."""
        return hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:16]


# Credential assignments, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# A key's body may have header lines, and its line breaks may be escaped as in a JSON string.
_KEY_LABEL = r"[A-Z ]*PRIVATE KEY(?: BLOCK)?-----"
_KEY_BODY = r"(?:[A-Za-z0-9+/=\s\\:,.]++|-(?!-))++"
# The base rules plus private keys, JSON web tokens, bearer tokens and passwords in URLs.
RULES = (
    *BASE_RULES,
    Rule("private_key", f"-----BEGIN {_KEY_LABEL}{_KEY_BODY}-----END {_KEY_LABEL}"),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("bearer", r"Bearer ([\w.~+/-]{20,}=*)", group=1),
    Rule("url_password", r"://[^\s:/@]++:([^\s/@\[]++)(?=@)", group=1),
)
# Reports include the credential name in an assignment's span; redaction leaves the name readable.
REPORT_RULES = tuple(replace(rule, whole_match=rule.kind == "assign") for rule in RULES)


@dataclass(frozen=True)
class SecretLedger:
    """An append-only cache of scan results in a folder on shared storage.

    Each scan writes a subfolder, which is ignored until it has a ``_SUCCESS`` marker. Failed scans
    are therefore safe to retry, and concurrent scans at worst write duplicate entries.
    """

    spark: SparkSession
    folder: str
    rules: Sequence[Rule] = RULES

    def entries(self) -> DataFrame:
        """Return one row per scanned ``blob_id`` and ``rule_version``, with the ``spans`` found."""
        names = storage.list_folder(self.spark, self.folder)
        scan_dirs = [storage.join_path(self.folder, name) for name in names]
        committed_dirs = [
            scan_dir
            for scan_dir in scan_dirs
            if storage.exists(self.spark, f"{scan_dir}/_SUCCESS")
        ]
        if not committed_dirs:
            return create_local_dataframe(self.spark, [], _CACHE_ENTRY_SCHEMA)
        return self.spark.read.schema(_CACHE_ENTRY_SCHEMA).parquet(*committed_dirs)

    def scan(
        self, docs: DataFrame, path_cols: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Scan uncached ``text`` values, and return the findings for every row, cached or not.

        ``path_cols`` locate a file version, e.g. by file name and commit; their values may be null
        or duplicated. The result has them as the struct ``path``, then ``blob_id`` and ``spans``.
        Each span has a kind, start and exclusive end in code points. Spans are sorted by start,
        then by rule order. A null text is treated as the empty blob, which has no spans.
        """
        scratch = ScratchStorage(self.spark, "secrets")
        blobs = docs.select(
            _path_blob_key(docs, path_cols).alias("address"), text_or_empty(docs)
        )
        paths = scratch.store(blobs.select("address.*"))
        unscanned = scratch.store(self._unseen(paths))
        if not unscanned.isEmpty():
            # Fetch each blob through a single path, so heavily duplicated blobs don't cause skew.
            blobs_to_scan = unscanned.join(blobs, "address").dropDuplicates(["address"])
            writer = self._match(blobs_to_scan).write.option(_SUCCESS_MARKER_CONF, True)
            writer.parquet(storage.join_path(self.folder, uuid.uuid4().hex))
        findings = salted_join(
            paths, scratch.store(self._findings()), ["blob_id"], spread_by="path"
        )
        return findings.select(
            "path", "blob_id", F.coalesce("spans", F.array()).alias("spans")
        )

    def redact(
        self, docs: DataFrame, path_cols: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Replace each run of secrets in ``text`` with a placeholder, keeping all rows and columns.

        Null texts and texts without secrets are unchanged.
        """
        key_col = unique_column_name(docs, "address")
        spans_col = unique_column_name(docs, "spans")
        findings = self.scan(docs, path_cols).filter(F.size("spans") > 0)
        findings = (
            findings.select(F.struct("path", "blob_id"), "spans")
            .toDF(key_col, spans_col)
            .distinct()
        )
        joined = docs.join(
            findings, _path_blob_key(docs, path_cols) == F.col(key_col), "left"
        )
        redacted = F.when(
            F.col(spans_col).isNotNull(), redact_spans(F.col("text"), F.col(spans_col))
        )
        return joined.withColumn("text", F.coalesce(redacted, "text")).drop(
            key_col, spans_col
        )

    @property
    def _versions(self) -> list[str]:
        return [rule.version for rule in self.rules]

    def _unseen(self, paths: DataFrame) -> DataFrame:
        """Return one ``address`` per blob not yet fully scanned, with its ``pending`` rules."""
        current_entries = self.entries().filter(
            F.col("rule_version").isin(self._versions)
        )
        scanned = current_entries.groupBy("blob_id").agg(
            F.collect_set("rule_version").alias("seen")
        )
        blobs = paths.groupBy("blob_id").agg(F.min("path").alias("path"))
        pending = F.array_except(F.lit(self._versions), F.coalesce("seen", F.array()))
        return (
            blobs.join(scanned, "blob_id", "left")
            .select(
                F.struct("path", "blob_id").alias("address"), pending.alias("pending")
            )
            .filter(F.size("pending") > 0)
        )

    def _match(self, blobs: DataFrame) -> DataFrame:
        """Apply each blob's pending rules and return the new ledger entries.

        Spark returns matched text but no offsets, so end offsets are computed as running sums of
        matched and skipped lengths. This takes linear time regardless of the number of secrets.
        """
        rule_results = [
            F.when(
                F.array_contains("pending", rule.version),
                F.struct(
                    F.lit(rule.version).alias("rule_version"),
                    F.lit(rule.kind).alias("kind"),
                    F.lit(rule.min_length).alias("min_length"),
                    _matches(rule, F.col("text")).alias("matches"),
                ),
            )
            for rule in self.rules
        ]
        key_cols = ["address", "rule_version"]
        end = F.sum("match.advance").over(
            Window.partitionBy(*key_cols).orderBy("number")
        )
        span = F.struct(
            "kind", (F.col("end") - F.col("match.length")).alias("start"), "end"
        )
        spans = F.collect_list(
            F.when(F.col("match.secret_length") >= F.col("min_length"), span)
        )
        return (
            blobs.select("address", F.inline_outer(F.array(*rule_results)))
            .filter(F.col("rule_version").isNotNull())
            .select("*", F.posexplode_outer("matches").alias("number", "match"))
            .select(*key_cols, "kind", "min_length", "match", end.alias("end"))
            .groupBy(*key_cols)
            .agg(spans.alias("spans"))
            .select("address.blob_id", "rule_version", "spans")
        )

    def _findings(self) -> DataFrame:
        """Return the sorted ``spans`` from the current rules for each blob that has any."""
        rank = F.array_position(F.lit(self._versions), F.col("rule_version")).alias(
            "rank"
        )
        findings = self.entries().select(
            "blob_id", rank, F.explode("spans").alias("span")
        )
        sorted_spans = F.sort_array(
            F.collect_set(F.struct("span.start", "rank", "span"))
        )
        return (
            findings.filter(F.col("rank") > 0)
            .groupBy("blob_id")
            .agg(sorted_spans["span"].alias("spans"))
        )


def _path_blob_key(docs: DataFrame, path_cols: Sequence[str]) -> Column:
    blob_id = F.unhex(F.sha2(text_or_empty(docs), 256))
    path_struct = F.struct(*(docs[name] for name in path_cols))
    return F.struct(path_struct.alias("path"), blob_id.alias("blob_id"))


def _matches(rule: Rule, text: Column) -> Column:
    """Return each match's ``advance`` from the previous match end, span length and secret length."""
    full_matches, secrets = (
        F.regexp_extract_all(text, F.lit(rule.pattern), n) for n in (0, rule.group)
    )
    advance = F.zip_with(
        F.split(text, rule.pattern),
        full_matches,
        lambda a, b: F.length(a) + F.length(b),
    )
    length_sources = {
        "length": full_matches if rule.whole_match else secrets,
        "secret_length": secrets,
    }
    lengths = (
        F.transform(strings, F.length).alias(name)
        for name, strings in length_sources.items()
    )
    matches = F.arrays_zip(advance.alias("advance"), *lengths)
    return F.when(text.rlike(rule.pattern), matches)
