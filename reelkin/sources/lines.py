"""Read headerless delimited text as numbered lines and parse them into typed columns.

Every parser keeps all lines and adds a ``status``, so a job can quarantine invalid lines or fail.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    decode,
    desc,
    expr,
    get,
    inline,
    lit,
    map_from_arrays,
    struct,
    trim,
    try_element_at,
    upper,
    when,
)

from reelkin.functions.fields import (
    SEPARATOR,
    decimal_number,
    split_fields,
    whole_number,
)
from reelkin.plans.ranking import top_per_group, add_running_sums
from reelkin.plans.scratch import materialize, materialize_with_aggregates
from reelkin.sources import schemas

RATING_COLUMNS = list(schemas.RATING_FIELDS)

_NUMBER_PARSERS = {int: whole_number, float: decimal_number}


@dataclass(frozen=True)
class TextFormat:
    """The field delimiter, the catalogue encoding, and whether an invalid line fails the job."""

    separator: str = SEPARATOR
    encoding: str = schemas.CATALOGUE_ENCODING
    strict: bool = False

    @classmethod
    def of(cls, spark: SparkSession, **overrides) -> "TextFormat":
        """Read the session's ``spark.reelkin.text.<field>`` and apply non-None ``overrides``."""
        options = {}
        for name, default in vars(cls()).items():
            value = spark.conf.get(f"spark.reelkin.text.{name}", str(default))
            options[name] = (
                value.lower() == "true" if isinstance(default, bool) else value
            )
        return cls(
            **options
            | {name: value for name, value in overrides.items() if value is not None}
        )


def read_lines(spark: SparkSession, path: str, binary: bool = False) -> DataFrame:
    """Read text files as ``(line_id, file_name, line)``, numbered from 1 across files by path.

    With ``binary``, lines are kept as raw bytes, for files that are not UTF-8. To avoid a global
    sort, line numbers in each file block are offset by the line count of the preceding blocks.
    """
    lines = materialize(
        spark.read.text(path).selectExpr(
            "_metadata.file_path",
            "_metadata.file_name",
            "_metadata.file_block_start",
            "monotonically_increasing_id() AS read_order",
            f"CAST(value AS {'BINARY' if binary else 'STRING'}) AS line",
        )
    )
    block_keys = ["file_path", "file_block_start"]
    block_sizes_df = lines.groupBy(*block_keys).agg(
        count("*").alias("length"), F.max("read_order").alias("last_read")
    )
    block_offsets_df, _ = add_running_sums(
        block_sizes_df, block_keys, last_line=col("length")
    )
    return lines.join(block_offsets_df, block_keys).selectExpr(
        "last_line - (last_read - read_order) AS line_id", "file_name", "line"
    )


def parse_delimited(
    lines: DataFrame,
    fields: Mapping[str, type],
    separator: str = SEPARATOR,
    line_col: Column | str = "line",
) -> DataFrame:
    """Parse each line into the declared ``fields`` and add a ``status``: short, bad_number or ok.

    ``int`` and ``float`` fields are null unless they are plain unsigned numbers, ``str`` fields
    are kept verbatim, and extra fields are ignored.
    """
    lines = lines.withColumn("texts", split_fields(line_col, len(fields), separator))
    raw_fields = [get("texts", index) for index in range(len(fields))]
    typed_fields = [
        (
            raw_field if field_type is str else _NUMBER_PARSERS[field_type](raw_field)
        ).alias(name)
        for raw_field, (name, field_type) in zip(raw_fields, fields.items())
    ]
    # A generator blocks predicate pushdown, so downstream filters do not parse the line again.
    record = inline(
        array(struct(*typed_fields, raw_fields[-1].isNull().alias("is_short")))
    )
    null_checks = [
        f"{name} IS NULL"
        for name, field_type in fields.items()
        if field_type is not str
    ]
    status = expr(
        f"CASE WHEN is_short THEN 'short' WHEN {' OR '.join(null_checks) or 'false'} THEN 'bad_number' "
        "ELSE 'ok' END"
    )
    return (
        lines.select("*", record).withColumn("status", status).drop("texts", "is_short")
    )


def parse_rating_lines(lines: DataFrame, text: TextFormat = TextFormat()) -> DataFrame:
    """Parse the four rating fields and add a status: short, bad_number, off_scale or ok."""
    out_of_range = f"rating NOT BETWEEN {schemas.MIN_RATING} AND {schemas.MAX_RATING}"
    status = expr(f"if(status = 'ok' AND {out_of_range}, 'off_scale', status)")
    parsed_df = parse_delimited(lines, schemas.RATING_FIELDS, text.separator)
    return parsed_df.withColumn("status", status)


def parse_movie_lines(lines: DataFrame, text: TextFormat = TextFormat()) -> DataFrame:
    """Decode binary catalogue lines and add their three fields (strings verbatim) and a status."""
    decoded_line = decode("line", text.encoding)
    return parse_delimited(lines, schemas.MOVIE_FIELDS, text.separator, decoded_line)


def parse_user_lines(lines: DataFrame, text: TextFormat = TextFormat()) -> DataFrame:
    """Add the five profile fields and a status. Unknown codes are nulled rather than rejected."""
    gender = upper(trim("gender"))
    age, occupation = (
        whole_number(col(name), 2).cast("int") for name in ("age", "occupation")
    )
    return parse_delimited(lines, schemas.USER_FIELDS, text.separator).withColumns(
        {
            "gender": when(gender.isin(*schemas.GENDERS), gender),
            "age": when(age.isin(*schemas.AGE_BANDS), age),
            "occupation": when(occupation <= schemas.MAX_OCCUPATION_CODE, occupation),
            "zip_code": expr("nullif(trim(zip_code), '')"),
        }
    )


def materialize_parsed_lines(
    parsed_df: DataFrame, strict: bool = False
) -> tuple[DataFrame, dict[str, int]]:
    """Materialize parsed lines and count ``n_lines`` and ``n_rejected``.

    Raw text is kept only for rejected lines. With ``strict``, any rejected line raises a
    ``ValueError`` that reports the first one.
    """
    materialized_df, counts = materialize_with_aggregates(
        parsed_df.withColumn("line", expr("if(status = 'ok', NULL, line)")),
        n_lines=count("*"),
        n_rejected=expr("count_if(status != 'ok')"),
    )
    if strict and counts["n_rejected"]:
        first_rejected = (
            select_rejected_lines(materialized_df).orderBy("line_id").first().asDict()
        )
        raise ValueError(
            f"{counts['n_rejected']} lines are bad. The first is {first_rejected!r:.400}"
        )
    return materialized_df, counts


def select_accepted_ratings(parsed_df: DataFrame, *extra_cols: str) -> DataFrame:
    return parsed_df.filter("status = 'ok'").select(*extra_cols, *RATING_COLUMNS)


def select_new_ratings(parsed_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the deduplicated accepted ratings that are not already in ``existing_df``."""
    incoming_df = select_accepted_ratings(parsed_df).distinct()
    return incoming_df.join(
        existing_df.distinct().hint("merge"), RATING_COLUMNS, "left_anti"
    )


def select_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines to quarantine, with their source, raw text and rejection reason."""
    source_cols = [
        name for name in ("line_id", "file_name") if name in parsed_df.columns
    ]
    return parsed_df.filter("status != 'ok'").select(*source_cols, "line", "status")


def _get_latest_accepted(parsed_df: DataFrame, key: str) -> DataFrame:
    return top_per_group(parsed_df.filter("status = 'ok'"), [key], [desc("line_id")], 1)


def build_catalogue(parsed_df: DataFrame) -> DataFrame:
    """Return the latest accepted record for each movie."""
    return _get_latest_accepted(parsed_df, "item_id").select(
        "item_id", "title", "genres", "line_id"
    )


def build_user_profiles(parsed_df: DataFrame) -> DataFrame:
    """Return the latest accepted record for each user, with the age code's ``age_band`` label."""
    age_band_map = map_from_arrays(
        lit(list(schemas.AGE_BANDS)), lit(list(schemas.AGE_BANDS.values()))
    )
    return _get_latest_accepted(parsed_df, "user_id").select(
        "user_id",
        "gender",
        "age",
        try_element_at(age_band_map, "age").alias("age_band"),
        "occupation",
        "zip_code",
    )
