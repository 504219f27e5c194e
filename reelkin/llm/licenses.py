"""Detect license notices anywhere in a text, using MinHash LSH over sliding windows.

There is one window size per power of two of template length, and windows overlap by half, so any
passage of roughly a template's length fits entirely in one. This gives a lower bound on the
similarity between a window and a template it contains. The number of bands is derived from that
bound and the accepted false negative rate. Every candidate is then verified by exact containment.

Two optimizations save work without reducing recall. Shingles that appear in no template are dropped
before windowing, which can only increase similarity, and windows with identical shingles are hashed
once. Only built-in Spark functions are used.
"""

import math
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    array_min,
    broadcast,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    get,
    lit,
    log1p,
    lower,
    min_by,
    nullif,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from reelkin.llm.license_texts import TEMPLATES
from reelkin.llm.text import sanitize_text
from reelkin.plans.parallel import repartition_for_output
from reelkin.plans.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_aggregates,
    scratch_scope,
)
from reelkin.plans.skew import broadcast_if_fits, look_up

WORD_PATTERN = r"[\p{L}\p{N}]+"

# A passage with inserted words can be this many times its template's length and still fit a window.
_SLACK_FACTOR = 1.25


def _extract_shingles(texts: DataFrame, width: int) -> DataFrame:
    """Explode ``text`` into lowercase word shingles: position (``place``) and hash (``shingle``)."""
    other_columns = [name for name in texts.columns if name != "text"]
    words = regexp_extract_all(lower(sanitize_text("text")), lit(WORD_PATTERN), 0)
    next_words = [get("words", col("place") + offset) for offset in range(1, width)]
    return (
        texts.select(*other_columns, words.alias("words"))
        # Plain posexplode would add an inferred filter that tokenizes each text a second time.
        .select("*", posexplode_outer("words").alias("place", "word"))
        .filter(col("place") + width <= size("words"))
        .select(*other_columns, "place", xxhash64("word", *next_words).alias("shingle"))
    )


def min_bands_required(
    similarity: Column, rows: int, miss_probability: float
) -> Column:
    """Return the fewest bands of ``rows`` MinHash values that stay within ``miss_probability``."""
    return ceil(math.log(miss_probability) / log1p(-F.pow(similarity, rows))).cast(
        "int"
    )


def _explode_bands(rows: int) -> Column:
    """Explode ``shingles`` into one row for each of its ``n_bands`` LSH band hashes."""

    def hash_band(band_index: Column) -> Column:
        def compute_minhash(row: int) -> Column:
            seed = band_index * rows + row
            return array_min(
                transform("shingles", lambda shingle: xxhash64(seed, shingle))
            )

        return xxhash64("stride", band_index, *map(compute_minhash, range(rows)))

    return explode(transform(sequence(lit(1), "n_bands"), hash_band)).alias("band")


def _create_template_df(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> DataFrame:
    records = [
        (name, text) for name, texts in sorted(templates.items()) for text in texts
    ]
    columns = {
        "template_id": pa.array(range(len(records)), pa.int32()),
        "license": pa.array([name for name, _ in records], pa.string()),
        "text": pa.array([text for _, text in records], pa.string()),
    }
    return spark.createDataFrame(pa.table(columns))


class _TemplateIndex:
    """Holds the template shingle sets and the LSH parameters for each window ``stride``."""

    def __init__(
        self,
        texts: DataFrame,
        width: int,
        min_containment: float,
        rows: int,
        miss_probability: float,
    ):
        self.width, self.rows = width, rows
        stride = expr(f"int(pow(2, ceil(log2({_SLACK_FACTOR} * count(*))))) AS stride")
        self.templates, totals = materialize_with_aggregates(
            _extract_shingles(texts, width)
            .groupBy("template_id", "license")
            .agg(collect_set("shingle").alias("shingles"), stride)
            .withColumn("needed", ceil(F.round(size("shingles") * min_containment, 9))),
            shingles=expr("nvl(sum(size(shingles)), 0)"),
            templates=count("*"),
        )
        min_similarity = expr("needed / (2 * stride + size(shingles) - needed)")
        self.scales, maxima = materialize_with_aggregates(
            self.templates.groupBy("stride").agg(
                min_bands_required(F.min(min_similarity), rows, miss_probability).alias(
                    "n_bands"
                ),
                F.min("needed").alias("least_needed"),
            ),
            bands=expr("nvl(max(n_bands), 0)"),
        )
        self.n_shingles = totals["shingles"]
        self.most_bands = maxima["bands"]
        self.n_band_rows = totals["templates"] * self.most_bands

    def _with_scales(self, df: DataFrame) -> DataFrame:
        """Broadcast join the per-stride parameters: at most 31 rows, one per power of two."""
        return df.join(broadcast(self.scales), "stride")

    def windows(self, texts: DataFrame) -> DataFrame:
        """Return the windows with enough template shingles to possibly contain a template."""
        template_shingles = self.templates.selectExpr(
            "stride", "explode(shingles) AS shingle"
        ).distinct()
        windows = (
            _extract_shingles(texts, self.width)
            .join(broadcast_if_fits(template_shingles, self.n_shingles), "shingle")
            .withColumn(
                "window", expr("explode(array(place DIV stride - 1, place DIV stride))")
            )
            .groupBy("doc_id", "text_id", "stride", "window")
            .agg(collect_set(struct("place", "shingle")).alias("hits"))
            .withColumn("shingles", sort_array(array_distinct("hits.shingle")))
        )
        candidate_windows = self._with_scales(windows).filter(
            "size(shingles) >= least_needed"
        )
        return candidate_windows.withColumn("content", xxhash64("stride", "shingles"))

    def matches(self, windows: DataFrame) -> DataFrame:
        """Return ``(content, found)``: each window's LSH candidates that pass exact containment."""
        unique_windows = windows.select("content", "stride", "n_bands", "shingles")
        unique_windows, n_unique_windows = materialize_with_count(
            unique_windows.dropDuplicates(["content"])
        )
        band_index = self._with_scales(self.templates).select(
            "template_id", _explode_bands(self.rows)
        )
        candidate_pairs = (
            repartition_for_output(
                unique_windows, n_unique_windows * self.most_bands, "content"
            )
            .select("content", _explode_bands(self.rows))
            .join(broadcast_if_fits(band_index, self.n_band_rows), "band")
            .select("content", "template_id")
            .distinct()
        )
        template_sets = self.templates.selectExpr(
            "template_id", "license", "needed", "shingles AS wanted"
        )
        return (
            candidate_pairs.join(unique_windows, "content")
            .join(broadcast_if_fits(template_sets, self.n_shingles), "template_id")
            .withColumn("common", array_intersect("shingles", "wanted"))
            .filter("size(common) >= needed")
            .withColumn("containment", size("common") / size("wanted"))
            .groupBy("content")
            .agg(
                collect_list(struct("license", "containment", "common")).alias("found")
            )
        )


def _select_best_matches(matched_windows: DataFrame) -> DataFrame:
    """Return ``(doc_id, matches)``, best first, dropping matches that overlap a better one."""
    positions_expr = "filter(hits, hit -> array_contains(common, hit.shingle)).place"
    sort_key = expr(
        "struct(-containment AS lack, -size(common) AS brevity, array_min(places) AS first_word,"
        " array_max(places) AS last_place, license)"
    )
    overlap_condition = (
        "other.first_word <= one.last_place AND one.first_word <= other.last_place"
    )
    non_overlapping_expr = f"filter(ranked, (one, i) -> NOT exists(slice(ranked, 1, i), other -> {overlap_condition}))"
    return (
        matched_windows.selectExpr("doc_id", "hits", "inline(found)")
        .withColumn("places", expr(positions_expr))
        .groupBy("doc_id", "license")
        .agg(F.min(sort_key).alias("best"))
        .groupBy("doc_id")
        .agg(sort_array(collect_list("best")).alias("ranked"))
        .selectExpr("doc_id", f"{non_overlapping_expr} AS matches")
    )


def find_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    *,
    width: int = 3,
    containment: float = 0.8,
    band_rows: int = 2,
    miss: float = 1e-4,
) -> DataFrame:
    """Return ``(doc_id, rank, license, containment, first_word, n_words)`` per document and license.

    A passage matches if it contains at least the fraction ``containment`` of a template's
    ``width``-word shingles, ignoring case and punctuation. The false negative probability is at
    most ``miss``. Each license is reported with its best passage, unless that overlaps a better
    match for another license. Matches are ranked by highest containment, then most shingles,
    earliest position and license name.

    Null or empty texts and templates with fewer than ``width`` words never match. Rows with the
    same ``doc_id``, including null, are scanned separately and reported together. Other columns are
    ignored.
    """
    if not (0 < containment <= 1 and 0 < miss < 1):
        raise ValueError(
            "containment must be above 0 and at most 1, and miss between 0 and 1."
        )
    with scratch_scope() as keep:
        template_df = _create_template_df(docs.sparkSession, templates)
        index = _TemplateIndex(template_df, width, containment, band_rows, miss)
        texts = docs.select("doc_id", xxhash64("text").alias("text_id"), "text")
        windows = keep(materialize(index.windows(texts)))
        matches, totals = materialize_with_aggregates(
            index.matches(windows),
            load=expr("nvl(sum(size(flatten(found.common))), 0)"),
        )
        keep(matches)
    best_matches = _select_best_matches(
        look_up(windows, matches, "content", totals["load"])
    )
    return best_matches.select("doc_id", posexplode("matches")).selectExpr(
        "doc_id",
        "pos + 1 AS rank",
        "col.license",
        "-col.lack AS containment",
        "col.first_word",
        f"col.last_place + {width} - col.first_word AS n_words",
    )


def scan_licenses(
    docs: DataFrame, templates: Mapping[str, Sequence[str]] = TEMPLATES, **options
) -> DataFrame:
    """Return one row per distinct ``doc_id`` with its best ``find_licenses`` match, or nulls.

    ``n_licenses`` counts all matched licenses, and ``licenses`` is their sorted, comma-separated list.
    """
    matches = find_licenses(docs, templates, **options)
    match_columns = ["license", "containment", "first_word", "n_words"]
    license_names = array_join(sort_array(collect_list("license")), ",")
    return (
        matches.unionByName(docs.select("doc_id"), allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            *(min_by(name, "rank").alias(name) for name in match_columns),
            count("license").alias("n_licenses"),
            nullif(license_names, lit("")).alias("licenses"),
        )
    )
