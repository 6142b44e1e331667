"""Mask confidential text before external export. Matching is literal and case-sensitive."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milemarker.errors import ConfigurationError
from milemarker.functions.columns import make_struct, explode_structs
from milemarker.operators.frames import union_all

MASK_PLACEHOLDER = "[withheld]"


def mask_terms(df: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Replace the entire value with ``MASK_PLACEHOLDER`` wherever a string contains a term."""
    if not terms or any(term in MASK_PLACEHOLDER for term in terms):
        raise ConfigurationError(
            f"give at least one term, and none that is part of {MASK_PLACEHOLDER}"
        )
    return df.withColumns(
        {
            name: F.when(_contains_any(name, terms), MASK_PLACEHOLDER).otherwise(
                F.col(name)
            )
            for name in _text_columns(df)
        }
    )


def find_term_matches(
    tables: Mapping[str, DataFrame], terms: Sequence[str]
) -> DataFrame:
    """Return the table, row id, column and term of every match; the row id is the first column."""

    def find_table_matches(table_name: str, df: DataFrame) -> DataFrame:
        match_structs = (
            F.when(
                F.col(name).contains(term),
                make_struct(column_name=F.lit(name), term=F.lit(term)),
            )
            for name in _text_columns(df)
            for term in terms
        )
        row_id = F.col(df.columns[0]).alias("row_id")
        exploded_matches = F.inline(F.array_compact(F.array(*match_structs)))
        return df.select(
            F.lit(table_name).alias("table_name"), row_id, exploded_matches
        )

    return union_all(
        find_table_matches(table_name, df) for table_name, df in tables.items()
    )


def screening_summary(
    tables: Mapping[str, DataFrame], terms: Sequence[str]
) -> DataFrame:
    """Count rows, masked values and values still containing a term, per table and string column."""

    def summarize_table(table_name: str, df: DataFrame) -> DataFrame:
        column_stats = (
            make_struct(
                column_name=F.lit(name),
                exported_rows=F.count("*"),
                withheld_values=F.count_if(F.col(name) == MASK_PLACEHOLDER),
                leaked_values=F.count_if(_contains_any(name, terms)),
            )
            for name in _text_columns(df)
        )
        return df.select(
            F.lit(table_name).alias("table_name"), explode_structs(column_stats)
        )

    return union_all(
        summarize_table(table_name, df) for table_name, df in tables.items()
    )


def _text_columns(df: DataFrame) -> list[str]:
    return [name for name, dtype in df.dtypes if dtype == "string"]


def _contains_any(column_name: str, terms: Sequence[str]) -> Column:
    return reduce(or_, (F.col(column_name).contains(term) for term in terms))
