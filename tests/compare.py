"""Multiset comparison of Spark and DuckDB results."""

from __future__ import annotations

import datetime
import decimal
import math


def _norm(value):
    if isinstance(value, (bytes, bytearray, memoryview)):
        return ("b", bytes(value))
    if isinstance(value, float):
        if math.isnan(value):
            return ("f", "nan")
        return ("f", round(value, 4))
    if isinstance(value, decimal.Decimal):
        return ("f", round(float(value), 4))
    if isinstance(value, (list, tuple)):
        return ("l", tuple(_norm(v) for v in value))
    if isinstance(value, dict):
        return ("d", tuple(sorted((k, _norm(v)) for k, v in value.items())))
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return ("t", value.isoformat())
    if isinstance(value, bool):
        return ("i", int(value))
    if isinstance(value, int):
        return ("i", value)
    return ("s", value)


def normalise(rows) -> list:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=repr)


def spark_rows(df) -> list:
    return normalise([tuple(r) for r in df.collect()])


def duck_rows(con, sql: str) -> list:
    return normalise(con.sql(sql).fetchall())


def duck_connection(folder: str, tables: list[str], zone: str = "UTC"):
    import duckdb
    con = duckdb.connect()
    con.sql(f"SET TimeZone = '{zone}'")
    for name in tables:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con
