"""Column helpers for texts: words as arrays, local names and size-checked broadcasts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters between words that are cut at white space.
SPACE = r"[\x20\x09-\x0D]+"
#: Characters between words made of ASCII letters, digits and any non-ASCII character.
PUNCTUATION = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Bits that tell which hashed ids a table holds: 8 MB.
_ID_BITS = 1 << 26


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once per row, also when lambdas inside use it."""
    return F.transform(F.array(value), body)[0]


def ascii_lower(text: Column) -> Column:
    """A-Z to a-z; other letters keep their case."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text: Column, between: str = SPACE) -> Column:
    """The words of a text in order; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), between), "")


def shingle_hashes(words: Column, width: int) -> Column:
    """A 64-bit hash of every ``width`` words in a row; empty if there are fewer words."""
    at = lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(width)])
    positions = F.sequence(F.lit(0), F.size(words) - width)
    return F.when(F.size(words) >= width, F.transform(positions, at)).otherwise(F.array().cast("array<bigint>"))


def broadcast_up_to(df: DataFrame, rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only if it has at most ``rows`` rows; else Spark joins by shuffle."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df.hint("merge")


def join_ids(df: DataFrame, ids: DataFrame, key: str, rows: int) -> DataFrame:
    """Join ``df`` with a table of distinct ids, which is broadcast if it has at most ``rows`` rows.

    Else Spark joins by shuffle, but leaves rows in place that can't match: a bitmap of fixed size knows the hashes of all ids.
    """
    if ids.limit(rows + 1).count() <= rows:
        return df.join(F.broadcast(ids), key)
    number = F.pmod(F.xxhash64(key), F.lit(_ID_BITS)) + 1
    bitmaps = ids.groupBy(F.bitmap_bucket_number(number).alias("_bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("_bits"))
    place = F.bitmap_bit_position(number)
    byte = F.conv(F.hex(F.substring("_bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    possible = df.withColumn("_bucket", F.bitmap_bucket_number(number)).join(F.broadcast(bitmaps), "_bucket").where(F.getbit(byte, (place % 8).cast("int")) == 1)
    return possible.drop("_bucket", "_bits").join(ids.hint("merge"), key)
