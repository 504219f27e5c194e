"""Jobs that export the rating matrix as pivot tables, sparse vectors and spreadsheets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelkin.operators import wide
from reelkin.operators.matrix import RatingMatrix
from reelkin.sources.dataset import Dataset
from reelkin.sources.output import Output, Replace

DEFAULT_SLOTS = 8


def _slot_columns(data: Dataset, slots: int) -> wide.Columns:
    """Map each ``slot_<n>`` column name to its featured movie id, or None if the slot is empty."""
    item_id_by_slot = dict(
        data.featured_movies().filter(col("slot").between(1, slots)).collect()
    )
    return {f"slot_{slot}": item_id_by_slot.get(slot) for slot in range(1, slots + 1)}


def rating_pivot(
    spark: SparkSession, data_dir: str, *, slots: int = DEFAULT_SLOTS
) -> DataFrame:
    """Pivot each user's mean rating of each featured movie, with null where unrated."""
    data = Dataset(spark, data_dir)
    return wide.pivot_ratings(data.ratings(), _slot_columns(data, slots))


def rating_pivot_filled(
    spark: SparkSession, data_dir: str, *, slots: int = DEFAULT_SLOTS
) -> DataFrame:
    """Return ``rating_pivot`` with nulls filled with 0, for use in distance metrics."""
    return rating_pivot(spark, data_dir, slots=slots).fillna(0.0)


def interaction_crosstab(
    spark: SparkSession, data_dir: str, *, slots: int = DEFAULT_SLOTS
) -> DataFrame:
    """Count each user's ratings per featured movie and in total across all movies."""
    data = Dataset(spark, data_dir)
    return wide.pivot_counts(data.ratings(), _slot_columns(data, slots))


def seen_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a seen flag for every pair of user and featured movie."""
    data = Dataset(spark, data_dir)
    return wide.build_seen_flags(data.ratings(), data.featured_movies())


def user_vectors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each user's rating counts as a sparse vector over rated movies, one row per entry.

    Publishes the packed ``vectors``, and ``positions``, which maps vector indices to movie ids.
    Use ``wide.to_ml_features`` to convert the vectors to Spark ML input.
    """
    matrix = RatingMatrix.of(Dataset(spark, data_dir).ratings())
    item_index = wide.build_item_index(matrix)
    vectors = Output(spark, out_dir).publish(
        vectors=wide.build_sparse_vectors(matrix, item_index),
        positions=item_index.select("position", "item_id"),
    )
    entries_expr = "inline(arrays_zip(positions, values)) AS (position, value)"
    return vectors.selectExpr("user_id", entries_expr, "size")


def rating_matrix_wide(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    sheet_width: int = 0,
) -> DataFrame:
    """Export all mean ratings and rating counts with one row per user.

    Publishes ``matrix``, which stores sparse rows as ``item_ids``, ``ratings`` and ``counts``.
    If ``sheet_width`` is set, also publishes dense ``ratings`` and ``counts`` as compressed CSV
    with headers and that many movies per sheet. Spreadsheets fit at most 16,383 movie columns.
    """
    matrix = RatingMatrix.of(Dataset(spark, data_dir).ratings())
    tables = {"matrix": wide.build_sparse_rows(matrix)}
    if sheet_width:
        csv_rows = wide.build_csv_sheet_rows(
            matrix, wide.build_item_index(matrix), sheet_width
        )
        partition_cols = ["sheet", "part"]
        for table in ("ratings", "counts"):
            tables[table] = Replace(
                csv_rows.select(*partition_cols, table), partition_cols, "text", "gzip"
            )
    return Output(spark, out_dir, start_empty=True).publish(**tables)


def read_sheet(output: Output, table: str, sheet: int = 0) -> DataFrame:
    """Read one sheet of exported ``ratings`` or ``counts``, with columns named by movie id."""
    (table_path,) = output.paths(table)
    raw_df = output.spark.read.csv(f"{table_path}/sheet={sheet}", header=True).drop(
        "part"
    )
    value_type = {"ratings": "double", "counts": "long"}[table]
    movie_cols = (raw_df[name].cast(value_type) for name in raw_df.columns[1:])
    return raw_df.select(raw_df["user_id"].cast("long"), *movie_cols)
