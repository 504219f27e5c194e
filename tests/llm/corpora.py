"""Small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "row",
    "row_id",
    "key",
    "size",
    "Score",
    "salt",
    "label",
    "draw",
    "position",
    "a.b",
]


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema)).coalesce(
        3
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a ``DOCUMENTS_SCHEMA`` DataFrame plus ``CONFLICTING_COLUMNS``, null-padding short rows."""
    extra_cols = [f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS]
    return table(spark, DOCUMENTS_SCHEMA, rows).selectExpr("*", *extra_cols)


def generate_text(
    seed: int, n_words: int, syllables: str = "ba do fi gu ke lo mi nu pa re si tu"
) -> str:
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls in every column, blank and very long texts, and duplicate rows and IDs."""
    return [
        (9001, None, None, None),
        (9002, "", "en", "web"),
        (9003, " \t\n", "en", None),
        (9004, "12 + 34", None, "web"),
        (9005, generate_text(9005, 40_000), "en", "books"),
        (9006, "x" * 100_000, "en", "web"),
        (9007, generate_text(9007, 30), "en", "web"),
        (9007, generate_text(9007, 30), "en", "web"),
        (9008, generate_text(1, 30) + " \U0001f600\x00", "en", "web"),
        (9008, generate_text(2, 30), "en", "books"),
        (None, generate_text(3, 30), "en", "web"),
        (None, None, None, None),
    ]


def run_duckdb_query(data_dir: str, table_name: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
        )
        return connection.sql(query).to_arrow_table()
