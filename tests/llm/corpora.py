"""Helpers for building small synthetic corpora and inspecting results and query plans."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Edge-case texts that every operator must handle.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "\n\n",
    "x",
    "12 34",
    "\x00﻿",
    "😀 naïve 日本語",
    "É" * 3000,
]


def table(spark, schema_ddl: str, rows) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def documents(spark, texts) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return table(spark, "doc_id bigint, text string", enumerate(texts))


def collect_column(df: DataFrame, column: str, sort_key: str = "doc_id") -> list:
    """Collect one column as a list ordered by ``sort_key``, which must not contain nulls."""
    return [
        row[1]
        for row in sorted(df.select(sort_key, column).collect(), key=lambda row: row[0])
    ]


def stored(tables_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{table_name}.parquet").to_pylist()


def words(count: int, rng: random.Random) -> list[str]:
    """Generate random six-letter words. Duplicates are possible but rare."""
    return ["".join(rng.choices("abcdefghijklmnopqrstuvw", k=6)) for _ in range(count)]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df: DataFrame) -> bool:
    return bool(re.search("EvalPython|InPandas|InArrow", get_executed_plan(df)))
