"""Small test corpora. All text is synthetic."""

import random
import re
import string
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milemarker.operators.frames import create_local_dataframe

Doc = tuple[int | None, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row_key score spans address count node root frequency n_words path".split()
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ka lo mi ne su ta ri on ver sch qué ß ing the".split()


def prose(seed: int, n_words: int) -> str:
    """Generate ``n_words`` pseudo-words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def edge_case_docs() -> list[Doc]:
    """Return documents with null, empty or long text, null or shared IDs, and a duplicate row."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\n "),
        (None, "No id at all."),
        (None, None),
        (903, "One row, delivered twice."),
        (903, "One row, delivered twice."),
        (903, "Another text under the same id"),
        (-904, "ÉCOLE İstanbul ΟΔΟΣ 東京 🚗 é x y \x00 z\r\n"),
        (905, prose(905, 20_000)),
        (906, "z" * 3_000),
    ]


def make_docs_df(spark: SparkSession, docs: Iterable[Doc]) -> DataFrame:
    """Create a multi-partition DataFrame of the documents with extra conflicting columns."""
    return with_conflicting_columns(
        create_local_dataframe(spark, list(docs), "doc_id long, text string")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Coalesce to at most three partitions and add columns that expose name collisions."""
    return df.coalesce(3).withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS}
    )


def tokenize_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    """Lowercase ASCII letters and return all matches of the pattern."""
    return re.findall(pattern, (text or "").translate(_LOWER))


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the columns into a Counter of row tuples, converting arrays to tuples."""
    rows = df.select(*columns).collect()
    return Counter(
        tuple(tuple(x) if isinstance(x, list) else x for x in row) for row in rows
    )
