"""Ready-made queries that run each corpus operator on a folder of tables."""

from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milemarker.llm import (
    chat_trees,
    quality,
    secret_scan,
    sentence_pieces,
    simhash,
    warc,
)
from milemarker.llm.chat_parts import TOKENS_PER_PART, aggregate_parts
from milemarker.llm.conversation_repair import (
    FAULT_TYPES,
    repair_conversations,
    explode_repaired_turns,
)
from milemarker.llm.decontamination import compute_benchmark_overlap
from milemarker.llm.embedding_dedup import group_similar_embeddings
from milemarker.llm.hard_negatives import mine_hard_negatives
from milemarker.llm.language_model import score_documents
from milemarker.llm.pii import fit_pii_detector
from milemarker.llm.pii_candidates import RULE_BASED_KINDS
from milemarker.llm.pii_examples import generate_synthetic_examples
from milemarker.llm.tables import read_table, select_texts, tokenizer_file
from milemarker.llm.token_counts import count_tokens
from milemarker.sources.storage import new_scratch_path

SQL_FOLDER = Path(__file__).with_name("sql")

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 2048
ANCHOR_INTERVAL = 100


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context length."""
    counts = count_tokens(
        read_table(spark, folder, "documents"), tokenizer_file(WORD_TOKENIZER)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a language model of the corpus, holding out one of seven folds."""
    return score_documents(
        read_table(spark, folder, "documents"), held_out=_in_fold(2, of=7)
    )


def encode_documents(docs: DataFrame) -> DataFrame:
    """Return each document's SentencePiece ids, piece count and round-trip check result."""
    encoded = sentence_pieces.encode(docs, tokenizer_file(PIECE_TOKENIZER))
    n_pieces = F.size("ids").cast("long").alias("n_pieces")
    return encoded.select("doc_id", n_pieces, "ids", "round_trip")


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Encode the folder's documents as SentencePiece ids."""
    return encode_documents(read_table(spark, folder, "documents"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, folder, "documents"))
    fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint.alias("fingerprint"), "component_id")


def train_quality_classifier(docs: DataFrame, folder: str) -> quality.QualityClassifier:
    """Train a classifier on the folder's labels, holding out one of five folds for evaluation."""
    labels = read_table(docs.sparkSession, folder, "labels")
    return quality.fit_quality_classifier(docs, labels.filter(~_in_fold(0, of=5)))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and whether it meets the acceptance threshold."""
    docs = select_texts(read_table(spark, folder, "documents"))
    predicted = (
        (F.col("score") >= quality.ACCEPT_THRESHOLD).cast("int").alias("predicted")
    )
    scored = train_quality_classifier(docs, folder).with_scores(docs)
    return scored.select(
        "doc_id", _in_fold(0, of=5).alias("held_out"), "score", predicted
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and hash the matched item ids."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return compute_benchmark_overlap(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def archived_pages(
    spark: SparkSession, folder: str, archives: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, read them back, and report payload sizes and digests."""
    archives = archives or new_scratch_path(spark, "archives")
    index = warc.write_archives(read_table(spark, folder, "pages"), archives)
    summary_cols = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": F.sha1("payload"),
    }
    records = (
        warc.read_records(index, archives).withColumns(summary_cols).drop("payload")
    )
    resolved = warc.resolve_revisits(records, list(summary_cols))
    return resolved.select("page_id", *summary_cols, "record_type", "refers_to")


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's near-duplicate count, its group, and whether deduplication keeps it."""
    return group_similar_embeddings(read_table(spark, folder, "embeddings"))


def conversation_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Build training sequences with shared prefixes from the folder's conversations."""
    turns = read_table(spark, folder, "conversations")
    return chat_trees.build_trees(turns, tokenizer_file(PIECE_TOKENIZER))


def compute_chat_digests(
    turns: DataFrame, part_tokens: int = TOKENS_PER_PART
) -> DataFrame:
    """Format the conversations, decode them again, and hash each one's turns and loss text."""
    model_path = tokenizer_file(PIECE_TOKENIZER)
    trees = chat_trees.build_trees(turns, model_path, part_tokens=part_tokens)
    lines = F.transform(
        "turns", lambda turn: F.format_string("%s\n%s\n", turn.role, turn.text)
    )
    count_cols = {
        "n_turns": F.size("turns"),
        "loss_chars": F.length("loss_text"),
        "formatted_chars": F.length("formatted"),
    }
    digest_cols = {
        "turns_sha256": F.array_join(lines, ""),
        "loss_sha256": F.col("loss_text"),
    }
    return aggregate_parts(
        chat_trees.decode_conversations(trees, model_path), count_cols, digest_cols
    ).select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
        "formatted_chars",
    )


def secret_findings(
    spark: SparkSession, folder: str, ledger: str | None = None
) -> DataFrame:
    """Find the secrets in each document, incrementally if given an earlier run's ``ledger``."""
    ledger = ledger or new_scratch_path(spark, "ledger")
    scanner = secret_scan.SecretLedger(spark, ledger, secret_scan.REPORT_RULES)
    findings = scanner.scan(read_table(spark, folder, "documents")).select(
        "path.doc_id", "spans"
    )
    return _summarize_spans(findings, [rule.kind for rule in secret_scan.BASE_RULES])


def repaired_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the folder's conversations with no blank or duplicate turns and valid role order."""
    return explode_repaired_turns(
        repair_conversations(read_table(spark, folder, "conversations"))
    )


def compute_repair_digests(
    turns: DataFrame, expected: DataFrame, **options: int
) -> DataFrame:
    """Return each ``expected`` conversation's faults, minimum-cost edits and post-repair digest.

    A conversation with no turns gets zero counts, an empty audit and the empty string's digest.
    """
    count_names = ("gaps", *FAULT_TYPES, "illegal", "cost")

    def format_turn(turn: Column) -> Column:
        separator = F.when(turn.turn > 0, "\n").otherwise("")
        return F.concat(separator, turn.role, F.lit(":"), turn.text)

    summaries = aggregate_parts(
        repair_conversations(turns, **options),
        {name: F.col(name) for name in count_names},
        {"repaired_sha256": F.array_join(F.transform("turns", format_turn), "")},
        joined=["audit"],
    )
    expected_ids = expected.select(
        F.col("conv_id").cast("long").alias("expected_id")
    ).distinct()
    return expected_ids.join(
        summaries, F.col("expected_id").eqNullSafe(F.col("conv_id")), "left"
    ).select(
        F.col("expected_id").alias("conv_id"),
        *(F.zeroifnull(name).alias(name) for name in count_names),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )


def mine_triplets(embeddings: DataFrame) -> DataFrame:
    """Mine hard negatives for the top five matches of every row whose id is a multiple of 100."""
    return mine_hard_negatives(
        embeddings, is_anchor=F.col("vec_id") % ANCHOR_INTERVAL == 0
    )


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Mine (anchor, positive, hard negative) triplets from the folder's labelled embeddings."""
    return mine_triplets(read_table(spark, folder, "embeddings"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Detect PII in each document, training on synthetic values injected into the corpus."""
    docs = read_table(spark, folder, "documents")
    return _summarize_spans(
        fit_pii_detector(generate_synthetic_examples(docs)).find(docs), RULE_BASED_KINDS
    )


def without_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Redact all PII that ``personal_data`` detects from the folder's documents."""
    docs = read_table(spark, folder, "documents")
    return fit_pii_detector(generate_synthetic_examples(docs)).redact(docs)


def _summarize_spans(findings: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Per document, count spans for each of ``kinds``, hash those spans, and list all spans."""

    def filter_spans(*selected_kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*selected_kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)
        )
        return F.array_join(formatted, ",")

    return findings.select(
        "doc_id",
        *(F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        F.sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold`` out of ``of`` folds. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
