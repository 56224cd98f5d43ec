"""Duplicate key detection for mostly unique data, using a Bloom filter to avoid a full shuffle."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punctua.session import tuned_for_counting
from punctua.sources.workspace import materialized

# The Bloom filter is capped at this many 64-bit words for any input, so it can be broadcast.
# With ten million duplicate keys, the false positive rate is about 1 in 15.
FILTER_WORDS = 2**20


@dataclass(frozen=True)
class RepeatedKeys:
    """The ``hashes`` of duplicate keys and a Bloom filter built from them."""

    key_hash: Column
    hashes: DataFrame
    words: DataFrame
    n_words: int

    @classmethod
    def of(
        cls, df: DataFrame, key: Sequence[str], n_words: int = FILTER_WORDS
    ) -> "RepeatedKeys":
        """Find the duplicate keys in ``df``, shuffling an eight-byte hash per row."""
        key_hash = F.xxhash64(*key)
        hash_col = F.col("_hash")
        counts = df.groupBy(key_hash.alias("_hash")).count()
        with tuned_for_counting(df.sparkSession):
            hashes = materialized(counts.filter(F.col("count") > 1).drop("count"))
        words = hashes.groupBy(F.pmod(hash_col, n_words).alias("_word")).agg(
            F.bit_or(_bits(hash_col)).alias("_bits")
        )
        return cls(key_hash, hashes, words, n_words)

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` by key into definitely unique rows and possible duplicates, with no shuffle."""
        condition = F.pmod(self.key_hash, self.n_words) == F.col("_word")
        mask = _bits(self.key_hash)
        joined = df.join(F.broadcast(self.words), condition, "left")
        might_contain = F.zeroifnull("_bits").bitwiseAND(mask) == mask
        unique = joined.filter(~might_contain)
        candidates = joined.filter(might_contain)
        return unique.select(*df.columns), candidates.select(*df.columns)

    def among(self, df: DataFrame) -> DataFrame:
        """Return the rows with a duplicate key, including false positives from hash collisions."""
        _, candidates = self.split(df)
        return candidates.join(
            self.hashes, self.key_hash == F.col("_hash"), "left_semi"
        )


def _bits(key_hash: Column) -> Column:
    """Build a three-bit mask from the high bits of the hash; the low bits select the word."""
    offsets = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (46, 52, 58)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), offset)
        for offset in offsets
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
