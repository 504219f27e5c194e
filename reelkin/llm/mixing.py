"""Mix the sources of a corpus to target weights, in blocks of a fixed number of words.

The documents of each source are concatenated and split into blocks. Each slot of an output shard
samples a source, so the shard's source counts are multinomial. A source's n-th slot takes the
block that a pseudorandom permutation maps n to. Each pass uses a new permutation, so no block
repeats until every block has been used. Slots are then joined to documents on the block.

Only built-in functions are used, and no step collects a whole source into one task.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from reelkin.llm.rows import materialize_with_row_ids, unwrap_rows
from reelkin.plans.parallel import estimate_task_count
from reelkin.plans.ranking import rank_large_groups, add_row_index, add_running_sums
from reelkin.plans.scratch import materialize, materialize_with_count, scratch_scope
from reelkin.plans.skew import broadcast_if_fits, hash_join, look_up

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_WORD_WITH_SPACE_PATTERN = r"[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++[\x20\x09-\x0D]*+"

_SHUFFLE_ROUNDS = 48


def word_count(text: Column | str = "text") -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return regexp_count(coalesce(text, lit("")), lit(WORD_PATTERN)).cast("long")


def _source_join_key() -> Column:
    """Return a null-safe join key for ``source``, treating null as a distinct source."""
    return expr("nvl(concat('=', string(source)), '')")


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)``, assigning the weights in ``cycle`` round-robin.

    Sources are ordered by code point, nulls last.
    """
    sources, n_sources = materialize_with_count(docs.select("source").distinct())
    ranked, _ = add_row_index(sources, [asc_nulls_last("source")], n_sources)
    weights = lit([float(weight) for weight in cycle])
    return ranked.select(
        "source", weights[col("position") % len(cycle)].alias("weight")
    )


def permute_index(index: Column, n: Column, key: Column) -> Column:
    """Map ``index`` through a pseudorandom permutation of 0 to ``n - 1``, seeded by ``key``.

    Uses the swap-or-not shuffle: each round pairs up all positions and swaps about half of the
    pairs, which works for any ``n`` (Hoang, Morris and Rogaway, "An Enciphering Scheme Based on a
    Card Shuffle", 2012).
    """

    def swap_or_not(position: Column, round_number: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, round_number), n) - position, n)
        should_swap = xxhash64(key, round_number, greatest(position, partner)) < 0
        return when(should_swap, partner).otherwise(position)

    return aggregate(sequence(lit(1), lit(_SHUFFLE_ROUNDS)), index, swap_or_not)


def _allocate_targets(
    sources: DataFrame, n_sources: int, scale: float, max_passes: int
) -> DataFrame:
    """Compute each source's ``target`` word count by weight, redistributing any excess over a cap.

    This is water-filling: sources reach their caps in order of cap per unit weight. Capping any
    prefix of that order gives a lower bound on the words per unit weight for the remaining sources,
    and the correct prefix gives the highest bound.
    """
    sources = sources.withColumn(
        "cap", expr(f"if(weight > 0, source_size * {max_passes}, 0)")
    )
    cumulative, totals = add_running_sums(
        sources,
        [expr("try_divide(cap, weight)"), "key"],
        n_sources,
        caps=col("cap"),
        weights=col("weight"),
        words=col("source_size"),
    )
    remaining_words = totals["words"] * scale - expr("caps - cap")
    remaining_weight = totals["weights"] - col("weights") + col("weight")
    words_per_weight = (
        cumulative.filter("weight > 0")
        .agg(F.max(remaining_words / remaining_weight))
        .first()[0]
        or 0.0
    )
    target = least(col("cap").cast("double"), col("weight") * words_per_weight)
    return cumulative.select("key", "source_size", target.alias("target"))


def _compute_source_stats(
    rows: DataFrame, weights: DataFrame, scale: float, max_passes: int, block_size: int
) -> tuple[DataFrame, int, int]:
    """Return per-source word, block, target and slot counts, plus the source and slot totals."""
    valid_weights = weights.filter("weight > 0 AND weight < double('inf')")
    source_weights = valid_weights.groupBy(_source_join_key().alias("key")).agg(
        expr("double(max(weight)) AS weight")
    )
    sizes = rows.groupBy("key").agg(F.sum("size").alias("source_size"))
    sources, n_sources = materialize_with_count(
        sizes.join(source_weights, "key", "left").fillna(0, "weight")
    )

    last_pass_slots_sql = f"(quota % source_size + {block_size - 1}) DIV {block_size}"
    n_slots_sql = (
        f"if(quota = 0, 0, quota DIV source_size * n_blocks + {last_pass_slots_sql})"
    )
    stats = (
        _allocate_targets(sources, n_sources, scale, max_passes)
        .withColumn("quota", expr("bigint(round(target))"))
        .withColumn(
            "n_blocks", expr(f"(source_size + {block_size - 1}) DIV {block_size}")
        )
        .withColumn("n_slots", expr(n_slots_sql))
    )
    stats, totals = add_running_sums(
        stats, ["key"], n_sources, words=col("source_size"), tickets=col("n_slots")
    )
    stats = stats.withColumn("source_start", expr("words - source_size"))
    return materialize(stats.drop("words")), n_sources, totals["tickets"]


def _binned_range_join(
    points: DataFrame, ranges: DataFrame, n_ranges: int, n_tickets: int
) -> DataFrame:
    """Join each ``ticket`` in ``points`` to the row whose range ``[low, high)`` contains it.

    The join key is a bin of tickets. There are as many bins as ranges, so a bin overlaps two ranges
    on average.
    """
    bin_width = max(1, -(-n_tickets // max(1, n_ranges)))
    bins = expr(f"explode(sequence(low DIV {bin_width}, (high - 1) DIV {bin_width}))")
    binned_ranges = broadcast_if_fits(
        ranges.filter("high > low").withColumn("bin", bins), 2 * n_ranges
    )
    joined = points.withColumn("bin", expr(f"ticket DIV {bin_width}")).join(
        binned_ranges, "bin"
    )
    return joined.filter("ticket >= low AND ticket < high")


def _sample_sources(
    sources: DataFrame, n_sources: int, n_slots: int, seed: int
) -> DataFrame:
    """Sample a source for each slot, returning ``(slot_id, key, ordinal)``.

    ``ordinal`` is the slot's index within its source. Random sampling leaves some sources over
    their slot count and others under it. The surplus, about the square root of the total number of
    slots, is reassigned at the end so that the totals are exact.
    """
    spark = sources.sparkSession
    slots = spark.range(0, n_slots, 1, estimate_task_count(spark, n_slots)).toDF(
        "slot_id"
    )
    ticket = pmod(xxhash64(lit(seed), "slot_id"), lit(max(1, n_slots)))
    source_ranges = sources.selectExpr(
        "key", "n_slots", "tickets - n_slots AS low", "tickets AS high"
    )
    sampled = _binned_range_join(
        slots.withColumn("ticket", ticket), source_ranges, n_sources, n_slots
    )
    ranked = rank_large_groups(
        sampled.select("slot_id", "key", "n_slots"), ["key"], ["slot_id"]
    )
    ranked = materialize(ranked)

    counts = sources.join(ranked.groupBy("key").count(), "key", "left").fillna(
        0, "count"
    )
    deficits = counts.filter("count < n_slots").selectExpr(
        "key", "count", "n_slots - count AS lacking"
    )
    deficits, totals = add_running_sums(
        deficits, ["key"], n_sources, high=col("lacking")
    )
    surplus = ranked.filter("rank > n_slots").select("slot_id")
    surplus, _ = add_row_index(
        surplus, [xxhash64("slot_id"), "slot_id"], totals["high"]
    )
    reassigned = _binned_range_join(
        surplus.withColumnRenamed("position", "ticket"),
        deficits.withColumn("low", expr("high - lacking")),
        n_sources,
        totals["high"],
    )
    within_quota = ranked.filter("rank <= n_slots").selectExpr(
        "slot_id", "key", "rank - 1 AS ordinal"
    )
    return within_quota.union(
        reassigned.selectExpr("slot_id", "key", "count + ticket - low")
    )


def _sample_blocks(slots: DataFrame, block_size: int, seed: int) -> DataFrame:
    """Assign a block to each slot, returning ``(slot_id, pass, block_start, block_stop)``.

    Block bounds are word offsets into the whole corpus. A source's partial final block stays last
    in every pass, and its last slot is truncated at the quota.
    """
    index = col("index")
    n_full_blocks = expr(f"source_size DIV {block_size}")
    block_index = when(
        index < n_full_blocks, permute_index(index, n_full_blocks, col("shuffle"))
    ).otherwise(index)
    n_words_sql = f"least({block_size}, least(source_size, quota - pass * source_size) - index * {block_size})"
    return (
        slots.withColumn("pass", expr("ordinal DIV n_blocks"))
        .withColumn("index", expr("ordinal % n_blocks"))
        .withColumn("shuffle", xxhash64(lit(seed), "key", "pass"))
        .withColumn("block_start", col("source_start") + block_index * block_size)
        .selectExpr(
            "slot_id",
            "pass",
            "block_start",
            f"block_start + {n_words_sql} AS block_stop",
        )
    )


def _extract_passages(spans: Column) -> Column:
    """Extract each ``(first_word, n_words)`` span from ``row.text``, splitting the text only once."""

    def slice_spans(words: Column) -> Column:
        return transform(
            spans,
            lambda span: array_join(
                F.slice(words, span.first_word + 1, span.n_words), ""
            ),
        )

    words = regexp_extract_all("row.text", lit(_WORD_WITH_SPACE_PATTERN), 0)
    return transform(array(words), slice_spans)[0]


@dataclass(frozen=True)
class SourceMix:
    """A sampled mix of the materialized ``rows``.

    ``spans`` has the schema ``(shard, slot_id, pass, row_id, place, first_word, n_words)``. Each
    row is one document's word range in one slot, and ``place`` is its word offset in the block.
    """

    rows: DataFrame
    sources: DataFrame
    spans: DataFrame
    n_rows: int
    n_sources: int
    n_spans: int

    def _with_rows(self, spans_by_row: DataFrame) -> DataFrame:
        """Hash join with the spans as the build side, so texts are streamed and never sorted."""
        return hash_join(self.rows, spans_by_row, ["row_id"], self.n_spans)

    def usage(self) -> DataFrame:
        """Return every input row with usage statistics, replacing columns of the same names.

        Adds the row's ``size``, its source's ``source_size`` and ``target``, and the number of
        words ``taken`` from the row, including repeats.
        """
        words_taken = self.spans.groupBy("row_id").agg(F.sum("n_words").alias("taken"))
        rows = look_up(self.rows, self.sources, "key", self.n_sources)
        rows = look_up(rows, words_taken, "row_id", self.n_rows, "left").fillna(
            0, "taken"
        )
        stat_columns = ("size", "source_size", "target", "taken")
        return unwrap_rows(rows, **{name: col(name) for name in stat_columns})

    def documents(self) -> DataFrame:
        """Return the mix as input rows, with one copy per pass that includes the whole document.

        A source's last pass may include only some blocks of a document. Each such block produces a
        row whose ``text`` is just that passage.
        """
        spans = sort_array(collect_list(struct("first_word", "n_words")))
        passes = self.spans.groupBy("row_id", "pass").agg(
            struct(F.sum("n_words").alias("n_words"), spans.alias("spans")).alias(
                "taken"
            )
        )
        passes_by_row = passes.groupBy("row_id").agg(
            collect_list("taken").alias("passes")
        )
        rows = self._with_rows(passes_by_row).selectExpr(
            "row",
            "array_repeat(row.text, size(filter(passes, one -> one.n_words = size))) AS whole",
            "flatten(filter(passes, one -> one.n_words < size).spans) AS parts",
        )
        texts = when(
            F.size("parts") > 0, concat("whole", _extract_passages(col("parts")))
        )
        rows = rows.select("row", explode(texts.otherwise(col("whole"))).alias("text"))
        return unwrap_rows(rows, text=col("text"))

    def blocks(self) -> DataFrame:
        """Return the mix as ``(shard, slot_id, source, n_words, doc_ids, passages)``.

        ``shard`` and ``slot_id`` define the training order.
        """
        spans = self.spans.groupBy("row_id").agg(
            collect_list(struct("*")).alias("spans")
        )
        with_passages = self._with_rows(spans).withColumn(
            "text", _extract_passages(col("spans"))
        )
        passages = with_passages.selectExpr(
            "row.source", "row.doc_id", "inline(arrays_zip(spans, text))"
        )
        sorted_passages = sort_array(
            collect_list(struct("spans.place", "doc_id", "text"))
        )
        return passages.groupBy("spans.shard", "spans.slot_id", "source").agg(
            F.sum("spans.n_words").alias("n_words"),
            sorted_passages["doc_id"].alias("doc_ids"),
            sorted_passages["text"].alias("passages"),
        )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    size: Column | None = None,
    scale: float = 1.0,
    max_passes: int = 3,
    block_words: int = 2048,
    shard_blocks: int = 1024,
    seed: int = 42,
) -> SourceMix:
    """Sample ``scale`` times the word count of ``(doc_id, source, text)`` by ``(source, weight)``.

    Each source is capped at ``max_passes`` passes, and any shortfall is redistributed by weight.
    Each source then meets its target to the nearest word. If word counts are precomputed, pass that
    column as ``size`` so that ``usage`` does not need the text.

    Null is treated as a distinct source. Sources without a positive weight and documents without
    words contribute nothing. Every row counts as a document, even if its id is null or duplicated.
    """
    block_size = block_words
    with scratch_scope() as keep:
        rows, n_rows = materialize_with_row_ids(
            docs,
            key=_source_join_key(),
            size=greatest(word_count() if size is None else size.cast("long"), lit(0)),
            draw=xxhash64(lit(seed), "doc_id"),
        )
        sources, n_sources, n_slots = _compute_source_stats(
            rows, weights, scale, max_passes, block_size
        )
        slots = materialize(_sample_sources(sources, n_sources, n_slots, seed))
        sampled_blocks = materialize(
            _sample_blocks(look_up(slots, sources, "key", n_sources), block_size, seed)
        )

        sort_keys = ["key", "draw", "size", "row_id"]
        non_empty_rows = rows.drop("row").filter("size > 0")
        doc_offsets, _ = add_running_sums(
            non_empty_rows, sort_keys, n_rows, stop=col("size")
        )
        block_starts_sql = f"sequence(start - (start - source_start) % {block_size}, stop - 1, {block_size})"
        spans = (
            look_up(
                doc_offsets, sources.select("key", "source_start"), "key", n_sources
            )
            .withColumn("start", expr("stop - size"))
            .selectExpr(
                "row_id", "start", "stop", f"explode({block_starts_sql}) AS block_start"
            )
            .join(sampled_blocks, "block_start")
            .filter("start < block_stop")
            .selectExpr(
                f"slot_id DIV {shard_blocks} AS shard",
                "slot_id",
                "pass",
                "row_id",
                "int(greatest(start - block_start, 0)) AS place",
                "int(greatest(block_start - start, 0)) AS first_word",
                "int(least(stop, block_stop) - greatest(start, block_start)) AS n_words",
            )
        )
        spans, n_spans = materialize_with_count(spans)
        return SourceMix(
            keep(rows), keep(sources), keep(spans), n_rows, n_sources, n_spans
        )
