"""Small hand-built shop tables for edge-case tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from shoplake.schema import SCHEMAS


def table(spark, name: str, rows: list[tuple]):
    return spark.createDataFrame(rows, SCHEMAS[name])


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def money(s: str) -> Decimal:
    return Decimal(s)
