"""Order MinHash fingerprints, whose similarity decreases as the edit distance between texts grows.

Each k-mer is tagged with its occurrence number so that repeats count. Each slot of a fingerprint
applies its own random permutation to the tagged k-mers, samples the first few, and hashes them in
text order (Marçais et al., "Locality-sensitive hashing for the edit distance", 2019). Unlike
plain MinHash, this distinguishes a text from a reordering of its sentences.

All permutations are generated in one pass: in each round, every k-mer draws a different slot, and
slots prefer draws from earlier rounds. A long text fills all slots in the first round, so the cost
does not grow with the slot count. This is a single expression of built-in functions, with no shuffle.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    concat,
    expr,
    flatten,
    get,
    greatest,
    least,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from reelkin.llm.text import sanitize_text

# Tokenization patterns for k-mers. ``WORD_PATTERN`` matches up to 16 characters plus trailing
# whitespace, or a single Thai, Lao, Chinese or Japanese character. Neither drops any character.
WORD_PATTERN = r"[^\s\u0e00-\u0eff\u2e80-\u9fff]{1,16}+\s*+|(?s:.)"
CHARACTER_PATTERN = r"(?s:.)"

SLOT_DIGITS = 4

# Fields are bit-packed into longs so that a numeric sort orders by field, most significant first.
# A k-mer is (hash, position in the text), and a draw is (slot, round, random priority, k-mer index).
_INDEX_BITS = 31
_PRIORITY_BITS = 17
_TURN_SHIFT = 48
_SLOT_SHIFT = 56
_INDEX_MASK = (1 << _INDEX_BITS) - 1

# Oversampling factor: a slot gets this many draws per k-mer it needs, or one from every k-mer.
_DRAWS_PER_SAMPLE = 5


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. If inlined, every lambda would recompute it."""
    return transform(array(value), lambda bound: body(bound))[0]


def _sorted_kmers(symbols: Column, k: int) -> Column:
    """Return one packed k-mer per symbol, sorted by hash and position. Trailing k-mers are shorter."""

    def pack_kmer(symbol: Column, position: Column) -> Column:
        next_symbols = [get(symbols, position + offset) for offset in range(1, k)]
        return shiftleft(xxhash64(symbol, *next_symbols), _INDEX_BITS).bitwiseOR(
            position
        )

    return sort_array(transform(symbols, pack_kmer))


def _hash_kmer_occurrences(kmers: Column, seed: int) -> Column:
    """Hash each of the sorted k-mers together with its occurrence number."""
    n_kmers = size(kmers)

    def get_hash(index: Column) -> Column:
        return shiftright(get(kmers, index), _INDEX_BITS)

    def number_occurrences(boundaries: Column) -> Column:
        stops = F.slice(boundaries, 2, size(boundaries))
        return flatten(
            transform(stops, lambda stop, i: sequence(lit(1), stop - boundaries[i]))
        )

    boundaries = F.filter(
        sequence(lit(0), n_kmers), lambda i: ~get_hash(i).eqNullSafe(get_hash(i - 1))
    )
    return transform(
        _let(boundaries, number_occurrences),
        lambda occurrence, i: xxhash64(get_hash(i), occurrence + seed * _INDEX_MASK),
    )


def _generate_sorted_draws(kmer_hashes: Column, slots: int, picks: int) -> Column:
    """Return sorted draws from enough rounds to fill the slots, padding each with ``picks`` sentinels."""
    rounds_needed = ceil(
        _DRAWS_PER_SAMPLE * picks * slots / greatest(size(kmer_hashes), lit(1))
    )
    rounds = sequence(lit(0), least(rounds_needed, lit(slots)) - 1)

    def generate_round(round_id: Column) -> Column:
        def pack_draw(kmer_hash: Column, index: Column) -> Column:
            # The slot count is a power of two, so an odd stride visits each slot exactly once.
            stride = shiftrightunsigned(kmer_hash, 48).bitwiseOR(1)
            slot = (round_id * stride).bitwiseXOR(kmer_hash).bitwiseAND(slots - 1)
            priority = shiftrightunsigned(
                xxhash64(kmer_hash.bitwiseXOR(round_id)), 64 - _PRIORITY_BITS
            )
            high_bits = shiftleft(slot, _SLOT_SHIFT).bitwiseOR(
                shiftleft(round_id, _TURN_SHIFT)
            )
            return high_bits.bitwiseOR(shiftleft(priority, _INDEX_BITS)).bitwiseOR(
                index
            )

        return transform(kmer_hashes, pack_draw)

    sentinels = ", ".join(
        f"{(slot + 1 << _SLOT_SHIFT) - 1}L" for slot in list(range(slots)) * picks
    )
    draws = flatten(transform(rounds, generate_round))
    return sort_array(concat(draws, expr(f"array({sentinels})")))


def _first_draws_per_slot(draws: Column, picks: int) -> Column:
    """Return the first ``picks`` draws of each slot."""

    def get_slot(draw: Column) -> Column:
        return shiftright(draw, _SLOT_SHIFT)

    return F.filter(
        draws,
        lambda draw, i: ~get_slot(draw).eqNullSafe(get_slot(get(draws, i - picks))),
    )


def _build_signature(kmers: Column, samples: Column, slots: int, picks: int) -> Column:
    """Hash each slot's sampled k-mers in text order and concatenate the hashes as hex digits."""

    def unpack_kmer(draw: Column) -> Column:
        kmer = get(kmers, draw.bitwiseAND(_INDEX_MASK).cast("int"))
        position = kmer.bitwiseAND(_INDEX_MASK)
        kmer_hash = shiftright(kmer, _INDEX_BITS)
        return struct(position.alias("place"), kmer_hash.alias("content"))

    def hash_slot(slot: Column) -> Column:
        ordered_kmers = sort_array(
            transform(F.slice(samples, slot * picks + 1, picks), unpack_kmer)
        )
        slot_hash = xxhash64(slot, ordered_kmers["content"]).bitwiseAND(
            16**SLOT_DIGITS - 1
        )
        return lpad(F.hex(slot_hash), SLOT_DIGITS, "0")

    return lower(array_join(transform(sequence(lit(0), lit(slots - 1)), hash_slot), ""))


def fingerprint(
    text: Column | str,
    *,
    k: int = 2,
    picks: int = 2,
    slots: int = 64,
    symbol: str = WORD_PATTERN,
    seed: int = 42,
) -> Column:
    """Compute the Order MinHash fingerprint of a whole text, with ``SLOT_DIGITS`` hex digits per slot.

    A k-mer is ``k`` consecutive matches of the regex ``symbol``. Each slot hashes ``picks`` k-mers,
    or all of them if the text has fewer. Null is treated as an empty string, and identical texts
    get identical fingerprints.
    """
    if slots not in [2**power for power in range(8)] or min(k, picks) < 1:
        raise ValueError(
            "slots must be a power of two up to 128, and k and picks at least 1."
        )

    def fingerprint_kmers(kmers: Column) -> Column:
        draws = _let(
            _hash_kmer_occurrences(kmers, seed),
            lambda arr: _generate_sorted_draws(arr, slots, picks),
        )
        samples = _let(draws, lambda arr: _first_draws_per_slot(arr, picks))
        return _let(samples, lambda arr: _build_signature(kmers, arr, slots, picks))

    symbols = regexp_extract_all(sanitize_text(text), lit(symbol), 0)
    return _let(_let(symbols, lambda arr: _sorted_kmers(arr, k)), fingerprint_kmers)


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of slots that match between two fingerprints, or null if either is null."""
    slot_hashes = [
        regexp_extract_all(col, lit("." * SLOT_DIGITS), 0) for col in (left, right)
    ]
    matches = zip_with(*slot_hashes, lambda x, y: x == y)
    return _let(
        matches, lambda arr: size(F.filter(arr, lambda is_match: is_match)) / size(arr)
    )
