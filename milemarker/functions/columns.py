"""General-purpose column helpers for flags, conditionals, structs and hash bucketing."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def null_as_false(condition: Column) -> Column:
    """Coalesce a nullable condition to false."""
    return F.coalesce(condition, F.lit(False))


def as_indicator(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 otherwise, never null."""
    return F.when(condition, 1).otherwise(0)


def case_when(rules: Iterable[tuple[Column, object]], default: object = None) -> Column:
    """Return the value of the first matching ``(condition, value)`` rule, or ``default``."""
    first_rule, *other_rules = rules
    return reduce(
        lambda acc, rule: acc.when(*rule), other_rules, F.when(*first_rule)
    ).otherwise(default)


def make_struct(**fields: ColumnOrName) -> Column:
    """Build a struct with the given field names; structs compare field by field, in this order."""
    return F.struct(*(as_column(value).alias(name) for name, value in fields.items()))


def explode_structs(structs: Iterable[Column]) -> Column:
    """Explode the structs into one row each, with their fields as columns."""
    return F.inline(F.array(*structs))


def hash_bucket(key: ColumnOrName, salt: str, num_buckets: int) -> Column:
    """Assign a deterministic, zero-based hash bucket from the key and the salt.

    The bucket is the first 60 bits of ``sha256(salt + ":" + key)`` modulo ``num_buckets``, so a
    service outside Spark can reproduce it, and different salts give independent assignments.
    """
    digest = F.sha2(F.concat(F.lit(f"{salt}:"), as_column(key).cast("string")), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long") % num_buckets
