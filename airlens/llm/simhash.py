"""Near-duplicate groups by SimHash fingerprints, found with vantage-point trees.

Two documents are linked if their 64-bit fingerprints differ in few bits. A
vantage-point tree splits points by their Hamming distance from one of them. By
the triangle inequality, partners of a point lie on its own side of the border
unless it is close to it, so points near a border go to both sides and every
other pair across it is never compared.

Fingerprints of unrelated texts lie 32 bits apart give or take 4, which leaves a
tree over all of them nearly nothing to prune at 4 bits. So the outermost split
uses distance zero on part of the bits: of six groups of bits, a pair that
differs in 4 bits agrees on two groups, and each of the 15 choices of two groups
deals the fingerprints into shards by their value there. Points of different
shards can't agree on those groups, and nothing overlaps. A crowded shard is split
further by distance from a vantage point, with overlapping borders, and every
shard is searched by a tree of its own.

Equal fingerprints are one point from the start, so copies cost nothing further.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlens.llm.common import map_batches, texts_of
from airlens.llm.components import connected_components
from airlens.session import stored

#: Points above which a shard is dealt over several tasks.
CROWDED = 4_000
#: Points that are compared directly, without a further split.
LEAF = 256


def fingerprint(text: str, words: int = 4) -> int:
    """The 64-bit SimHash of a text's shingles of so many words, repeats included.

    A-Z are lower-cased and words are separated by ASCII white space. A shorter
    text is one shingle; a text without words has the fingerprint 0.
    """
    found = text.encode().lower().split()
    if not found:
        return 0
    line, ends = b" ".join(found), np.cumsum([len(word) + 1 for word in found]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends.tolist()[words - 1:] or [len(line)]
    ones = np.zeros(64, np.int64)
    for first in range(0, len(ends), 1 << 14):
        hashes = [xxhash.xxh64_intdigest(line[a:b], 42)
                  for a, b in zip(starts[first:], ends[first:first + (1 << 14)], strict=False)]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1,
                             bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(ends), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, words: int = 4) -> DataFrame:
    """(doc_id, fingerprint as a signed long) of every whole text; null counts as empty."""
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        values = np.array([fingerprint(text, words) for text in texts_of(batch)], np.uint64)
        return pa.record_batch([batch.column("doc_id"), pa.array(values.view(np.int64))],
                               ["doc_id", "fingerprint"])
    return map_batches(documents.select("doc_id", "text"), run, "doc_id long, fingerprint long")


def _leaves(points: np.ndarray, distance: int) -> Iterator[np.ndarray]:
    """Indices of points by leaf of a vantage-point tree; each close pair shares a leaf."""
    waiting = [np.arange(len(points))]
    while waiting:
        members = waiting.pop()
        if len(members) > LEAF:
            away = np.bitwise_count(points[members] ^ points[members[0]]).astype(np.int64)
            border = np.median(away)
            inner, outer = members[away <= border], members[away > border - distance]
            if len(inner) ** 2 + len(outer) ** 2 < 0.8 * len(members) ** 2:
                waiting += [inner, outer]
                continue
        yield members


def close_links(points: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links (index, index) that connect exactly the points which close pairs connect.

    A group of n points gets n - 1 links from each leaf, not one for every pair.
    """
    links = []
    for left in _leaves(points, distance):
        reached: list[int] = []
        while len(left):
            if not reached:
                reached, left = [int(left[0])], left[1:]
                continue
            point = reached.pop()
            close = np.bitwise_count(points[left] ^ points[point]) <= distance
            if close.any():
                found = left[close].tolist()
                links += [(point, other) for other in found]
                reached += found
                left = left[~close]
    return links


def _search(distance: int):
    """Links of each shard; rows of a shard stand together, across batches too."""
    def links(shard: np.ndarray, points: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
        first = np.flatnonzero(np.concatenate([[True], shard[1:] != shard[:-1]]))
        last = np.append(first[1:], len(shard))
        several = last - first > 1
        found = [(ids[a + i], ids[a + j])
                 for a, b in zip(first[several], last[several], strict=True)
                 for i, j in close_links(points[a:b], distance)]
        pairs = np.array(found, np.int64).reshape(-1, 2)
        return pa.record_batch([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None  # rows of the shard that may go on in the next batch
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = [batch.column(name).to_numpy() for name in ("shard", "fingerprint", "id")]
            rows[1] = rows[1].view(np.uint64)
            if rest:
                rows = [np.concatenate(both) for both in zip(rest, rows, strict=True)]
            begun = int(np.flatnonzero(rows[0] == rows[0][-1])[0])
            if begun:
                yield links(*(x[:begun] for x in rows))
            rest = [x[begun:] for x in rows]
        if rest:
            yield links(*rest)
    return run


def _shards(points: DataFrame, distance: int) -> DataFrame:
    """Points (fingerprint, id) with each ``shard`` they belong to; close points share one."""
    bits = np.array_split(np.arange(64), distance + 2)
    masks = [int(np.bitwise_or.reduce(np.uint64(1) << np.concatenate(pair).astype(np.uint64))
                 .view(np.int64)) for pair in combinations(bits, 2)]
    cells = points.select("fingerprint", "id", F.posexplode(F.array(
        *(F.col("fingerprint").bitwiseAND(F.lit(mask)) for mask in masks))).alias("table", "cell"))
    crowded = (cells.groupBy("table", "cell")
               .agg(F.count("*").alias("size"), F.min("fingerprint").alias("vantage"))
               .where(F.col("size") > CROWDED).drop("size"))
    width = 2 * distance or 1
    away = F.coalesce(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("vantage"))), F.lit(0))
    band = F.floor(away / width)
    bands = F.when(away % width < distance, F.array(band, band - 1)).otherwise(F.array(band))
    return (cells.join(crowded, ["table", "cell"], "left")
            .select("table", "cell", "fingerprint", "id", F.explode(
                F.when(F.col("vantage").isNull(), F.array(band)).otherwise(bands)).alias("band"))
            .select(F.xxhash64("table", "cell", "band").alias("shard"), "fingerprint", "id"))


def near_duplicates(documents: DataFrame, distance: int = 4, words: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document.

    Documents whose fingerprints differ in at most ``distance`` bits are linked;
    ``component_id`` is the smallest ``doc_id`` reachable by links, itself included.
    ``fingerprint`` is 16 hexadecimal digits. Null and empty texts have the
    fingerprint 0 and are linked like any other. Rows without a ``doc_id`` link
    nothing and get the group of the documents with their fingerprint, if any.
    """
    prints = stored(fingerprints(documents, words), "fingerprints")
    points = (prints.where("doc_id IS NOT NULL").groupBy("fingerprint")
              .agg(F.min("doc_id").alias("id")))
    links = (_shards(points, distance).repartition("shard").sortWithinPartitions("shard")
             .mapInArrow(_search(distance), "a long, b long"))
    groups = (points.join(connected_components(links), F.col("id") == F.col("node"), "left")
              .select("fingerprint", F.coalesce("component", "id").alias("component_id")))
    return prints.join(groups, "fingerprint", "left").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id")
