"""Fixed-size signatures of a user's set of movies.

The bitmap bound follows Sandes, Teodoro and Melo, "Bitmap Filter: Speeding up Exact Set
Similarity Joins with Bitwise Operations" (2017).
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import bit_xor, expr, xxhash64

_BITS_PER_ITEM = 8

# With many more words, the code that Spark generates for a join is too long for the JVM to compile.
_MIN_WORDS, _MAX_WORDS = 2, 12


def set_fingerprint(*cols: str) -> Column:
    """Aggregate a set of rows into an order-independent hash of the given columns."""
    return bit_xor(xxhash64(*cols))


@dataclass(frozen=True)
class Bitmap:
    """A bitmap signature, stored in bigint columns, in which each item hashes to one bit."""

    words: int

    @classmethod
    def for_sets_of(cls, typical_size: float) -> "Bitmap":
        """Size a bitmap so that most bits stay unset for a set of the typical size."""
        words = math.ceil(typical_size * _BITS_PER_ITEM / 64)
        return cls(min(_MAX_WORDS, max(_MIN_WORDS, words)))

    @property
    def columns(self) -> list[str]:
        return [f"bits_{word}" for word in range(self.words)]

    def aggregates(self) -> list[Column]:
        """Return the aggregate expressions that build the bitmap columns from ``item_id``."""
        bit = f"pmod(hash(item_id), {64 * self.words})"
        return [
            expr(
                f"bit_or(if({bit} div 64 = {word}, shiftleft(1L, {bit} % 64), 0L)) AS {name}"
            )
            for word, name in enumerate(self.columns)
        ]

    def hidden(self) -> str:
        """Return SQL for the hash collision count: the set's ``size`` minus the bits set."""
        return f"size - {' - '.join(f'bit_count({name})' for name in self.columns)} AS hidden"

    def most_in_common(self) -> str:
        """Return SQL for an upper bound on the overlap with the set in the ``other_*`` columns.

        Each shared item either accounts for a shared bit or is a hash collision in both sets.
        """
        shared_bits = " + ".join(
            f"bit_count({name} & other_{name})" for name in self.columns
        )
        return f"({shared_bits} + least(hidden, other_hidden))"
