"""Multiset comparison of a DataFrame with DuckDB SQL over the stored tables."""

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("article_lines", "article_files", "grade_lines", "feed_messages", "delivered_messages")


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    return v


def duck(tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


# DuckDB result types and the Spark types they correspond to.
DUCK_TO_SPARK = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "TIMESTAMP": "timestamp_ntz",
    "DATE": "date",
}


def assert_same(df, sql, tables_dir):
    rel = duck(tables_dir).sql(sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns]
    assert [t for _, t in df.dtypes] == [DUCK_TO_SPARK.get(str(t), str(t)) for t in rel.types]
    got = Counter(tuple(_norm(x) for x in r) for r in df.collect())
    want = Counter(tuple(_norm(x) for x in r) for r in rel.fetchall())
    assert sum(got.values()) == sum(want.values())
    assert got == want
