"""Corpus pipeline: filter, deduplicate, decontaminate, redact and tokenize raw documents.

Every stage takes the session, the previous stage's output, and the directory containing the
``labels`` and ``benchmark`` tables. All but the last preserve the input columns. Null and empty
texts, null and duplicate ids, extra columns of any name and empty tables are all valid input.
Each text is processed in full by a single task, so task memory grows linearly with text length.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milemarker.llm import queries
from milemarker.llm.decontamination import decontaminate
from milemarker.llm.secret_scan import SecretLedger
from milemarker.llm.simhash import drop_near_duplicates
from milemarker.llm.tables import ScratchStorage, read_table, unique_column_name
from milemarker.sources.storage import new_scratch_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with the compression classifier; keep all rows if either label class is missing."""
    return queries.train_quality_classifier(docs, sf_dir).accepted(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each SimHash near-duplicate group, including empty texts."""
    return drop_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose overlap with the benchmark is 5% or more."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and update ``n_chars``; other rows are unchanged."""
    original_length_col = unique_column_name(docs, "length_before")
    ledger = SecretLedger(spark, new_scratch_path(spark, "ledger"))
    redacted_df = ledger.redact(docs.withColumn(original_length_col, F.length("text")))
    new_length = F.when(
        F.length("text") != F.col(original_length_col), F.length("text")
    )
    if "n_chars" in docs.columns:
        redacted_df = redacted_df.withColumn(
            "n_chars", F.coalesce(new_length, "n_chars")
        )
    return redacted_df.drop(original_length_col)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode documents as SentencePiece ids, verified by decoding; a null text yields no ids."""
    return queries.encode_documents(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_text),
    ("secret_scan", redact_secrets),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    scratch = ScratchStorage(spark, "pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch.store(stage(spark, docs, sf_dir))
        scratch.keep_only(docs)
    return docs
