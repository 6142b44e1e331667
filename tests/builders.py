"""Builders for test rows and tables. Omitted columns default to null."""

import datetime
from collections.abc import Iterable
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from milemarker.sources.schemas import TABLES

BASE_DATE = datetime.date(2025, 1, 1)


def day(offset: int | None) -> datetime.date | None:
    return None if offset is None else BASE_DATE + datetime.timedelta(days=offset)


def money(amount: float | None) -> Decimal | None:
    return None if amount is None else Decimal(f"{amount:.2f}")


def user(user_id: str, registered: int = 0, **columns) -> dict:
    return {"user_id": user_id, "register_date": day(registered), **columns}


def assignment(user_id: str, variant: str, on: int = 0) -> dict:
    return {
        "user_id": user_id,
        "experiment_id": "trial",
        "variant": variant,
        "assigned_at": day(on),
    }


def event(
    event_id: str, user_id: str | None, name: str, on: int, delay: int = 0, **columns
) -> dict:
    return {
        "event_id": event_id,
        "user_id": user_id,
        "event_name": name,
        "event_timestamp": day(on),
        "received_at": datetime.datetime.combine(day(on + delay), datetime.time(12)),
        **columns,
    }


def touch(
    touchpoint_id: str, user_id: str, channel: str, on: int | None, **columns
) -> dict:
    return {
        "touchpoint_id": touchpoint_id,
        "user_id": user_id,
        "campaign_id": "CA01",
        "channel": channel,
        "touchpoint_time": day(on),
        "touchpoint_status": "delivered",
        **columns,
    }


def order(order_id: str, user_id: str, on: int, revenue: float, **columns) -> dict:
    return {
        "order_id": order_id,
        "user_id": user_id,
        "product_id": "P001",
        "order_timestamp": day(on),
        "order_status": "paid",
        "gross_revenue": money(revenue),
        **columns,
    }


def subscription_period(
    subscription_id: str, user_id: str, start: int, expiry: int | None, **columns
) -> dict:
    return {
        "subscription_id": subscription_id,
        "user_id": user_id,
        "product_id": "P001",
        "start_date": day(start),
        "expiry_date": day(expiry),
        **columns,
    }


def arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[name]))


def table(spark: SparkSession, name: str, rows: Iterable[dict] = ()) -> DataFrame:
    return spark.createDataFrame(arrow_table(name, rows), TABLES[name])


def write_warehouse(folder: Path, **rows: Iterable[dict]) -> str:
    """Write the rows as a Parquet warehouse and return its path. Omitted tables are empty."""
    folder.mkdir(exist_ok=True)
    for name in TABLES:
        pq.write_table(
            arrow_table(name, rows.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` (default: all) as tuples, preserving row order."""
    return [tuple(row) for row in df.select(*(columns or df.columns)).collect()]
