"""Shards of bounded size by extendible hashing.

A directory is indexed by the leading bits of a row's hash. One shard holds
everything at first; a shard over its byte limit splits on the next bit, and only
that one. A shard is therefore named by the bits its rows share, and several
entries of the directory may point to it. When data is added later, only shards
that outgrow the limit split again.

Bytes are summed per directory entry first, so the splits are worked out from
sums, and rows of one hot source never meet in one task.
"""

from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlens.session import stored

HASH_BITS = 64
#: Bits by which the directory grows when an entry itself is over the limit.
GROWTH = 3


def _leading(bits: int) -> Column:
    """The leading bits of the column ``hash``, as zeros and ones."""
    return F.substring(F.lpad(F.bin("hash"), HASH_BITS, "0"), 1, bits)


def _summed(frame: DataFrame, key: str) -> DataFrame:
    """Bytes, rows and the lowest and highest hash by ``key``."""
    return frame.groupBy(key).agg(F.sum("n_bytes").alias("n_bytes"), F.sum("n_rows").alias("n_rows"),
                                  F.min("low").alias("low"), F.max("high").alias("high"))


def directory(sizes: DataFrame, limit: int) -> tuple[DataFrame, int]:
    """The directory (entry, shard, shard_bytes, shard_rows) and its number of bits.

    ``sizes`` has a row (hash, n_bytes) for each row to place. A shard exceeds
    ``limit`` only if all its rows have one hash, such as a single large row.
    """
    fits = (F.col("n_bytes") <= limit) | (F.col("low") == F.col("high"))
    total = sizes.agg(F.sum("n_bytes")).first()[0] or 0
    bits = ceil(log2(max(1, total / limit))) + GROWTH
    rows = sizes.select("hash", "n_bytes", F.lit(1).alias("n_rows"), F.col("hash").alias("low"),
                        F.col("hash").alias("high"))
    while True:
        bits = min(bits, HASH_BITS)
        entries = stored(_summed(rows.withColumn("entry", _leading(bits)), "entry"), "entries")
        if entries.where(~fits).isEmpty():
            break
        bits += GROWTH
    prefixes = entries.select("*", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(bits)), lambda n: F.substring("entry", F.lit(1), n))).alias("shard"))
    shards = _summed(prefixes, "shard").where(fits).select(
        F.length("shard").alias("depth"), "shard", F.col("n_bytes").alias("shard_bytes"),
        F.col("n_rows").alias("shard_rows"))
    shortest = F.min(F.struct("depth", "shard", "shard_bytes", "shard_rows")).alias("found")
    return (prefixes.select("entry", "shard").join(shards, "shard").groupBy("entry").agg(shortest)
            .select("entry", "found.shard", "found.shard_bytes", "found.shard_rows")), bits


def assign_shards(documents: DataFrame, limit: int = 64 << 20, key: str = "doc_id") -> DataFrame:
    """(key, n_bytes, shard, shard_bytes, shard_rows) for every row of ``documents``.

    ``n_bytes`` is the size of ``text`` in UTF-8, 0 for null. Shards hold at most
    ``limit`` bytes, except for a single larger row. Rows with one key share a hash, and so
    a shard, unless they exceed an eighth of the limit: then they are hashed in several
    parts. Rows without a key count as having the same one. The only shard of a small
    table has the empty name; no rows give no shards.
    """
    sizes = stored(documents.select(
        key, F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.monotonically_increasing_id().alias("row")), "sizes")
    parts = F.ceil(F.sum("n_bytes") * 8 / limit)
    heavy = (sizes.groupBy(F.col(key).alias("heavy")).agg(parts.alias("parts"), F.count("*").alias("n"))
             .where("parts > 1 AND n > 1").drop("n"))
    part = F.pmod(F.xxhash64("row"), F.col("parts"))
    sizes = stored(sizes.join(heavy, F.col(key).eqNullSafe(F.col("heavy")), "left").select(
        key, "n_bytes", F.when(part > 0, F.xxhash64(key, part)).otherwise(F.xxhash64(key)).alias("hash")),
        "hashed-sizes")
    entries, bits = directory(sizes, limit)
    return (sizes.withColumn("entry", _leading(bits)).join(entries, "entry")
            .select(key, "n_bytes", "shard", "shard_bytes", "shard_rows"))
