"""End-to-end tests for the pipeline and reports. The injected credential is fake."""

import hashlib
import zlib

from pyspark.sql import functions as F

import corpus_pipeline
from milemarker.llm import queries
from milemarker.llm.sentence_pieces import decode
from milemarker.llm.tables import tokenizer_file
from milemarker.operators.frames import create_local_dataframe
from tests.llm.corpus import make_docs_df, prose

TEXT_WITH_SECRET = f"{prose(204, 200)} password=made-up"


def write_tables(spark, tables_dir, docs, labels, benchmark_items):
    tables = {
        "documents": make_docs_df(spark, docs).withColumn(
            "n_chars", F.length("text").cast("long")
        ),
        "labels": create_local_dataframe(spark, labels, "doc_id long, quality int"),
        "benchmark": create_local_dataframe(
            spark, benchmark_items, "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{tables_dir}/{name}.parquet")
    return str(tables_dir)


def test_applies_all_stages_and_keeps_clean_documents(spark, tmp_path):
    clean = {n: prose(n, 200) for n in range(40)}
    low_quality = {
        n: prose(n, 200).upper().replace(" ", "!! ") for n in range(100, 120)
    }
    benchmark_text = prose(300, 30)
    injected = {
        201: clean[1],
        202: f"{clean[2]}\n",
        203: f"{prose(203, 200)} {benchmark_text}",
        204: TEXT_WITH_SECRET,
    }
    edge_cases = [(3, clean[3]), (205, None), (206, ""), (None, prose(207, 20_000))]
    labels = [*((n, 1) for n in range(30)), *((n, 0) for n in range(100, 115))]
    docs = [*(clean | low_quality | injected).items(), *edge_cases]
    tables_dir = write_tables(spark, tmp_path, docs, labels, [(1, benchmark_text)])

    result = corpus_pipeline.run(spark, tables_dir)

    decoded_text = decode(F.col("ids"), tokenizer_file(queries.PIECE_TOKENIZER))
    actual = result.select("doc_id", decoded_text).collect()
    expected = clean | {
        204: TEXT_WITH_SECRET.replace("made-up", "[REDACTED]"),
        205: "",
        None: edge_cases[3][1],
    }
    assert (dict(actual), len(actual)) == (expected, len(expected))


def test_empty_tables_produce_empty_output(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [], [])).collect()
        == []
    )


def test_redaction_updates_n_chars_only_for_modified_rows(spark):
    rows = [(1, "token=made-up", 13), (2, "clean", None), (3, None, 7)]
    docs = create_local_dataframe(spark, rows, "doc_id long, text string, n_chars long")
    redacted = corpus_pipeline.redact_secrets(spark, docs, "unused")
    assert redacted.dtypes == docs.dtypes
    assert sorted(redacted.collect()) == [(1, "token=[REDACTED]", 16), *rows[1:]]


def test_reports_summarize_operator_results(spark, tmp_path):
    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    tables_dir = write_tables(
        spark, tmp_path, [(7, "token=made-up")], [], [(9, "up"), (10, "made")]
    )
    turns = create_local_dataframe(
        spark,
        [(1, 0, "assistant", "é")],
        "conv_id long, turn long, role string, text string",
    )

    assert queries.secret_findings(spark, tables_dir).collect() == [
        (7, 1, 0, 0, sha256("assign:0:13"), "assign:0:13")
    ]
    assert queries.benchmark_contamination(spark, tables_dir).collect() == [
        (7, 3, 2, 2, sha256("10,9"), True)
    ]
    assert queries.quality_scores(spark, tables_dir).collect() == [
        (7, zlib.crc32(b"7") % 5 == 0, 0.5, 1)
    ]
    assert queries.compute_chat_digests(turns).collect() == [
        (1, 1, sha256("assistant\né\n"), 1, sha256("é"), len("<s>[ANSWER]é</s>"))
    ]
