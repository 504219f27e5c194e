"""Jobs that parse raw text lines into typed tables and quarantine rejected lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from reelkin.plans.parallel import run_concurrently
from reelkin.plans.scratch import materialize, materialize_with_count
from reelkin.plans.skew import look_up
from reelkin.sources import lines
from reelkin.sources.dataset import Dataset
from reelkin.sources.output import Append, Output, Upsert
from reelkin.sources.schemas import RATING_FIELDS


def typed_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parseable fields of each rating line, for debugging a bad batch.

    Unlike ``load_ratings``, keeps the valid fields of malformed lines and skips the rating range
    check.
    """
    data = Dataset(spark, data_dir)
    parsed = lines.parse_delimited(
        data.rating_lines(), RATING_FIELDS, data.text.separator
    )
    if data.text.strict:
        parsed, _ = lines.materialize_parsed_lines(parsed, strict=True)
    return parsed.select("line_id", *RATING_FIELDS, "status")


def load_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load rating lines and return each line's status, with parsed values for accepted lines.

    Publishes ``ratings`` and ``quarantine`` only if their row counts reconcile with the input.
    """
    parsed, counts = Dataset(spark, data_dir).parsed_ratings()
    output = Output(spark, out_dir)
    output.stage(
        ratings=lines.select_accepted_ratings(parsed, "line_id"),
        quarantine=lines.select_rejected_lines(parsed),
    )
    accepted = output.read("ratings")
    rejected = output.read("quarantine")
    n_lines = counts["n_lines"]
    n_accepted, n_rejected = run_concurrently(spark, accepted.count, rejected.count)
    if n_accepted + n_rejected != n_lines:
        raise RuntimeError(
            f"Read {n_lines} lines, but wrote {n_accepted} + {n_rejected}."
        )
    output.note(n_lines=n_lines, n_accepted=n_accepted, n_rejected=n_rejected)
    output.commit()

    accepted = accepted.selectExpr("line_id", "'ok' AS status", *lines.RATING_COLUMNS)
    return accepted.unionByName(
        rejected.select("line_id", "status"), allowMissingColumns=True
    )


def load_movies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load catalogue lines (Latin-1 by default), keeping the last accepted line per movie.

    Publishes ``movies`` and ``quarantine``.
    """
    parsed, counts = Dataset(spark, data_dir).parsed_movies()
    output = Output(spark, out_dir)
    output.note(**counts)
    return output.publish(
        movies=lines.build_catalogue(parsed),
        quarantine=lines.select_rejected_lines(parsed),
    )


def load_users(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load profile lines and validate their codes, keeping the last accepted line per user.

    Publishes ``user_profiles`` and ``quarantine``.
    """
    parsed, counts = Dataset(spark, data_dir).parsed_users()
    output = Output(spark, out_dir)
    output.note(**counts)
    return output.publish(
        user_profiles=lines.build_user_profiles(parsed),
        quarantine=lines.select_rejected_lines(parsed),
    )


def check_rating_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load only the files in which every line parses, and report the first bad line of the rest.

    Appends to ``ratings`` and upserts each file's validation result into ``files``. Both commit
    atomically, so reruns are idempotent and a rejected file can be resubmitted once it is fixed.
    """
    data = Dataset(spark, data_dir)
    parsed = lines.parse_delimited(
        data.rating_lines(), RATING_FIELDS, data.text.separator
    )
    parsed = materialize(parsed.drop("line"))
    file_stats, n_files = materialize_with_count(
        parsed.groupBy("file_name").agg(
            expr("count_if(status != 'ok') AS n_bad"),
            expr("min(line_id) FILTER (WHERE status != 'ok') AS first_bad_id"),
        )
    )
    validation_results = (
        look_up(parsed, file_stats, "file_name", n_files)
        .groupBy("file_name")
        .agg(
            expr("count(*) AS n_lines"),
            expr("max(n_bad) AS n_bad"),
            expr("nullif(count_if(line_id <= first_bad_id), 0) AS first_bad_line"),
            expr("max(n_bad) = 0 AS accepted"),
        )
    )

    output = Output(spark, out_dir)
    files_to_load = file_stats.filter("n_bad = 0")
    results_to_upsert = validation_results
    if "files" in output:
        loaded_files = output.read("files").filter("accepted")
        files_to_load = files_to_load.join(loaded_files, "file_name", "left_anti")
        results_to_upsert = results_to_upsert.join(
            loaded_files, "file_name", "left_anti"
        )
    new_ratings = look_up(
        parsed, files_to_load, "file_name", n_files, "left_semi"
    ).drop("status")
    output.publish(
        ratings=Append(new_ratings), files=Upsert(results_to_upsert, ["file_name"])
    )
    return validation_results
