"""Tests for redacting spans in long texts. The credential is fake."""

import random
import re
import subprocess
import sys
from pathlib import Path

from pyspark.sql import functions as F

from milemarker.llm.redaction import PLACEHOLDER, redact_spans
from milemarker.operators.frames import create_local_dataframe

SMALL_HEAP_SCRIPT = """
import sys
from milemarker.llm.secret_scan import SecretLedger
from milemarker.session import create_session

settings = {"spark.driver.memory": "1800m", "spark.sql.shuffle.partitions": "1"}
spark = create_session("local[2]", settings)
half = "repeat('some prose', 2000000 + id)"
docs = spark.range(1).selectExpr("id doc_id", f"{half} || ' token=abcdefgh ' || {half} text")
redacted = SecretLedger(spark, sys.argv[1]).redact(docs)
print(*redacted.selectExpr("length(text)", "instr(text, '[REDACTED]')").collect()[0])
"""


def test_redacts_spans_across_chunk_boundaries(spark):
    rng, rows, expected = random.Random(6), [], []
    for size in (1, 255, 256, 257, 512, 1500) * 30:
        characters = rng.choices("ab é🚗\n", k=size)
        offsets = [
            offset
            for offset in (0, 1, 255, 256, 257, 511, 512, 900, size)
            if offset <= size
        ]
        spans = sorted(
            tuple(sorted(rng.sample(sorted(set(offsets)), 2))) for _ in range(2)
        )
        rows.append(("".join(characters), [{"start": a, "end": b} for a, b in spans]))
        for start, end in spans:
            characters[start:end] = "#" * (end - start)
        expected.append((re.sub("#+", PLACEHOLDER, "".join(characters)),))
    df = create_local_dataframe(
        spark, rows, "text string, spans array<struct<start: long, end: long>>"
    )
    assert df.select(redact_spans(F.col("text"), F.col("spans"))).collect() == expected


def test_redacts_40mb_document_with_small_heap(tmp_path):
    command = [sys.executable, "-c", SMALL_HEAP_SCRIPT, str(tmp_path)]
    result = subprocess.run(
        command,
        cwd=Path(__file__).parents[2],
        capture_output=True,
        text=True,
        timeout=600,
    )
    assert result.stdout.split()[-2:] == ["40000018", "20000008"], result.stderr[-2000:]
