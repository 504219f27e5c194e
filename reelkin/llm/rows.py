"""Identify and deduplicate corpus rows, regardless of schema and of null or duplicate ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    max_by,
    monotonically_increasing_id,
    struct,
)

from reelkin.llm.text import sanitize_text
from reelkin.plans.scratch import materialize_with_count
from reelkin.plans.skew import look_up


def wrap_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest all columns of ``df`` in a ``row`` struct to avoid name collisions, and add ``columns``."""
    aliased_columns = [column.alias(name) for name, column in columns.items()]
    return df.select(struct("*").alias("row"), *aliased_columns)


def unwrap_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the ``row`` struct. Each of ``columns`` replaces its same-named field or is appended."""
    fields = df.schema["row"].dataType.names
    names = [name.lower() if name.lower() in columns else name for name in fields]
    row_columns = [columns.pop(name, col("row")[name]).alias(name) for name in names]
    return df.select(
        *row_columns, *(column.alias(name) for name, column in columns.items())
    )


def materialize_with_row_ids(df: DataFrame, **columns: Column) -> tuple[DataFrame, int]:
    """Materialize the ``wrap_rows`` output with a unique ``row_id``, and return it with its count.

    Writing the rows makes the generated ids stable.
    """
    return materialize_with_count(
        wrap_rows(df, row_id=monotonically_increasing_id(), **columns)
    )


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id`` and keep the row whose text sorts last for each id.

    Only rows with duplicate ids are shuffled with their texts.
    """
    docs = docs.filter("doc_id IS NOT NULL")
    duplicate_ids, n_duplicate_ids = materialize_with_count(
        docs.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    if not n_duplicate_ids:
        return docs
    rows = wrap_rows(docs, doc_id=col("doc_id"))
    deduplicated = (
        look_up(rows, duplicate_ids, "doc_id", n_duplicate_ids, "left_semi")
        .groupBy("doc_id")
        .agg(max_by("row", sanitize_text("row.text")).alias("row"))
    )
    return unwrap_rows(
        look_up(
            rows, duplicate_ids, "doc_id", n_duplicate_ids, "left_anti"
        ).unionByName(deduplicated)
    )


def clean_binary_labels(labels: DataFrame, label_column: str) -> DataFrame:
    """Return ``(doc_id, label)`` for non-null ids labelled 0 or 1, resolving conflicts to 1."""
    parsed_labels = labels.select(
        "doc_id", col(label_column).try_cast("int").alias("label")
    )
    valid_labels = parsed_labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
    return valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))


def in_fold(n_folds: int, fold: int) -> Column:
    """Test whether the CRC-32 of the ``doc_id`` string modulo ``n_folds`` is ``fold``; false for null."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
