"""Removal of passages that an earlier document already holds.

A passage counts as repeated from ``WINDOW`` words on. Each document is cut into
reference blocks of ``BLOCK`` words that don't overlap. Any run of 13 words holds
a whole block of 7 wherever it starts, so if two documents share such a run, some
rolling window of 7 words in one equals a reference block in the other. Hence:

1. Every rolling 7-word window is looked up among the reference blocks.
2. Around each hit the 13-word windows are compared, which extends the hit as far
   as the passages agree, and the smallest ``doc_id`` that holds each is found.
3. Words inside a window that an earlier document holds are removed.

Documents are dealt into parts of about ``PART_BYTES`` of text, however large the
corpus and whatever the session's number of partitions; only a single longer text
exceeds that. A part sends each window once, however often it occurs there, so a
passage in a million documents costs a row per part, and what is shuffled in step 1
is about four bytes a word. The parts themselves are shuffled once.

Words are known by two independent hashes. Windows count as equal only if the sums
of both agree, 96 bits in all.
"""

import re
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlens.llm.common import extended

WINDOW = 13
BLOCK = (WINDOW + 1) // 2
#: Bytes of text that one group of documents holds in memory.
PART_BYTES = 8 << 20
#: Tasks per stage. With more parts than this, a task works on several in turn.
MOST_TASKS = 20_000
#: Odd factors of the two rolling sums; sums wrap at 64 bits.
FACTOR, CHECK_FACTOR = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
#: Bits of a block's hash that are sent beside its bucket; two more are flags.
KEY_BITS = 30
LAST = np.iinfo(np.int64).max
#: What lies between ASCII white space.
WORD = re.compile(rb"\S+")


def _bucket(sums: np.ndarray, buckets: int) -> np.ndarray:
    return ((sums >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)


class Part:
    """The words of one part's documents in a row, by ascending ``doc_id``."""

    def __init__(self, documents: pa.Array):
        ids = documents.field("doc_id").fill_null(LAST).to_numpy(zero_copy_only=False)
        texts = documents.field("text")
        self.order = np.argsort(ids, kind="stable")
        digests = [b"".join(map(xxhash.xxh3_128_digest, self.words(texts[int(i)])))
                   for i in self.order]
        self.texts, self.sizes = texts, np.array([len(x) // 16 for x in digests], np.int64)
        both = np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2)
        self.hashes, self.checks = np.ascontiguousarray(both[:, 0]), both[:, 1]
        self.ends = np.cumsum(self.sizes)
        self.place = np.arange(len(self.hashes)) - np.repeat(self.ends - self.sizes, self.sizes)
        self.left = np.repeat(self.sizes, self.sizes) - self.place
        self.ids = np.repeat(ids[self.order], self.sizes)

    @staticmethod
    def words(text: pa.Scalar) -> list[bytes]:
        return (text.as_py() or "").encode().split()

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Where windows of ``size`` words start, and a 64-bit hash of each."""
        starts = np.flatnonzero(self.left >= size)
        total = max(0, len(self.hashes) - size + 1)
        sums = np.zeros(total, np.uint64)
        for i in range(size):
            sums = sums * FACTOR + self.hashes[i:i + total]
        return starts, sums[starts]

    def second(self, starts: np.ndarray, size: int) -> np.ndarray:
        """An independent 32-bit hash of the windows of ``size`` words at ``starts``."""
        sums = np.zeros(len(starts), np.uint64)
        for i in range(size):
            sums = sums * CHECK_FACTOR + self.checks[starts + i]
        return (sums >> np.uint64(32)).astype(np.uint32)

    def blocks(self, buckets: int) -> tuple[np.ndarray, np.ndarray]:
        """Where rolling block-sized windows start, and bucket and key of each as one number."""
        starts, sums = self.windows(BLOCK)
        key = (sums & np.uint64((1 << KEY_BITS) - 1)).astype(np.int64)
        return starts, _bucket(sums, buckets) << KEY_BITS | key


def _runs(ordered: np.ndarray) -> np.ndarray:
    """Where runs of equal values start."""
    return np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])[:len(ordered)])


def _equal_pairs(sums: np.ndarray, checks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order in which equal (sum, check) pairs stand together, and where runs of them start.

    Equal pairs keep the order they come in.
    """
    order = np.argsort(sums, kind="stable")
    new, other = (x[order][1:] != x[order][:-1] for x in (sums, checks))
    if (~new & other).any():  # different windows with the same first hash
        order = np.lexsort((checks, sums))
        new, other = (x[order][1:] != x[order][:-1] for x in (sums, checks))
    return order, np.flatnonzero(np.concatenate([[True], new | other])[:len(order)])


def _by(owner: np.ndarray, *values: np.ndarray) -> list[tuple]:
    """(owner, bytes of its values...) for each owner; equal owners stand together."""
    starts = _runs(owner)
    ends = np.append(starts, len(owner))[1:]
    return [(int(owner[a]), *(v[a:b].tobytes() for v in values))
            for a, b in zip(starts, ends, strict=True)]


def _table(rows: list[tuple], kinds: dict[str, pa.DataType]) -> pa.Table:
    columns = zip(*rows, strict=True) if rows else [[] for _ in kinds]
    return pa.table([pa.array(c, t) for c, t in zip(columns, kinds.values(), strict=True)],
                    list(kinds))


def _gather(packets: pa.Table, column: str, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """All values of a bucket's packets, and for each the row of its packet."""
    parts = [np.frombuffer(x.as_buffer(), kind) for x in packets.column(column)]
    return np.concatenate(parts), np.repeat(np.arange(len(parts)), [len(x) for x in parts])


def _send_blocks(buckets: int):
    """Each distinct rolling window of a part, flagged if repeated and if a reference block."""
    def run(table: pa.Table) -> pa.Table:
        part = Part(table.column("document").combine_chunks())
        starts, keys = part.blocks(buckets)
        marked = np.sort(keys << 1 | (part.place[starts] % BLOCK == 0))
        first = _runs(marked >> 1)
        last = np.append(first[1:], len(marked)) - 1 if len(first) else first
        keys, reference, again = marked[first] >> 1, marked[last] & 1, last > first
        sent = ((keys & ((1 << KEY_BITS) - 1)) << 2 | again << 1 | reference).astype(np.uint32)
        number = table.column("part")[0].as_py()
        return _table([(b, number, v) for b, v in _by(keys >> KEY_BITS, sent)],
                      {"bucket": pa.int32(), "part": pa.int32(), "keys": pa.binary()})
    return run


def _match_blocks(packets: pa.Table) -> pa.Table:
    """Keys that occur twice or more and at least once as a reference block, for each part."""
    sent, row = _gather(packets, "keys", np.uint32)
    ordered = np.sort(sent.astype(np.int64) << 30 | row)
    keys = ordered >> 32
    first = _runs(keys)
    size = np.diff(np.append(first, len(keys)))
    flags = np.bitwise_or.reduceat(ordered >> 30 & 3, first)
    hit = np.repeat((flags & 1 > 0) & ((size > 1) | (flags & 2 > 0)), size)
    found = np.sort((ordered[hit] & ((1 << 30) - 1)) << 32 | keys[hit])
    parts, bucket = packets.column("part").to_numpy(), packets.column("bucket")[0].as_py()
    return _table([(int(parts[i]), bucket, v)
                   for i, v in _by(found >> 32, (found & 0xFFFFFFFF).astype(np.uint32))],
                  {"part": pa.int32(), "bucket": pa.int32(), "keys": pa.binary()})


def _send_windows(buckets: int):
    """Each distinct long window around a hit, with the first document of the part that has it."""
    def run(table: pa.Table, hits: pa.Table) -> pa.Table:
        part, kinds = Part(table.column("document").combine_chunks()), {
            "bucket": pa.int32(), "part": pa.int32(), "hashes": pa.binary(), "checks": pa.binary(),
            "ids": pa.binary()}
        if not hits.num_rows:
            return _table([], kinds)
        keys, row = _gather(hits, "keys", np.uint32)
        known = np.sort(hits.column("bucket").to_numpy().astype(np.int64)[row] << KEY_BITS | keys)
        starts, blocks = part.blocks(buckets)
        at = np.searchsorted(known, blocks).clip(max=len(known) - 1)
        hit = np.zeros(len(part.hashes) + 1, np.int64)
        hit[starts[known[at] == blocks] + 1] = 1
        before = np.cumsum(hit)
        starts, sums = part.windows(WINDOW)
        near = before[starts + WINDOW - BLOCK + 1] > before[starts]
        starts, sums = starts[near], sums[near]
        checks = part.second(starts, WINDOW)
        order, first = _equal_pairs(sums, checks)
        first = order[first]  # the first of equal windows has the smallest id
        first = first[np.argsort(_bucket(sums[first], buckets), kind="stable")]
        number = table.column("part")[0].as_py()
        return _table([(b, number, *v) for b, *v in _by(
            _bucket(sums[first], buckets), sums[first], checks[first], part.ids[starts[first]])], kinds)
    return run


def _match_windows(packets: pa.Table) -> pa.Table:
    """For each part, the windows that a document of another part holds with a smaller id."""
    sums, row = _gather(packets, "hashes", np.uint64)
    checks, _ = _gather(packets, "checks", np.uint32)
    ids, _ = _gather(packets, "ids", np.int64)
    order, first = _equal_pairs(sums, checks)
    smallest = np.repeat(np.minimum.reduceat(ids[order], first),
                         np.diff(np.append(first, len(order))))
    order = order[ids[order] > smallest]
    order = order[np.argsort(row[order], kind="stable")]
    parts = packets.column("part").to_numpy()
    return _table([(int(parts[i]), *v) for i, *v in _by(row[order], sums[order], checks[order])],
                  {"part": pa.int32(), "hashes": pa.binary(), "checks": pa.binary()})


def cut(text: bytes, keep: np.ndarray) -> bytes:
    """The text without the words not kept, and without one space behind each run of them."""
    places = [word.span() for word in WORD.finditer(text)]
    edges = np.flatnonzero(np.diff(keep, prepend=True, append=True)).tolist()
    left, start = [], 0
    for first, end in zip(edges[::2], edges[1::2], strict=True):
        left.append(text[start:places[first][0]])
        start = places[end - 1][1]
        start += text[start:start + 1] == b" "
    return b"".join([*left, text[start:]])


def _repeated_windows(part: Part, earlier: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Whether a smaller id holds each long window, here or in another part; where they start."""
    starts, sums = part.windows(WINDOW)
    repeated = np.zeros(len(starts), bool)
    if not len(starts):
        return repeated, starts
    checks = part.second(starts, WINDOW)
    order, first = _equal_pairs(sums, checks)
    sizes = np.diff(np.append(first, len(order)))
    repeated[order] = part.ids[starts[order]] > np.repeat(part.ids[starts[order[first]]], sizes)
    if earlier.num_rows:
        known = [_gather(earlier, column, kind)[0]
                 for column, kind in (("hashes", np.uint64), ("checks", np.uint32))]
        near = np.flatnonzero(np.isin(sums, known[0]))
        order, first = _equal_pairs(np.concatenate([sums[near], known[0]]),
                                    np.concatenate([checks[near], known[1]]))
        held = np.maximum.reduceat(order, first) >= len(near)  # one of the run is from outside
        held = order[np.repeat(held, np.diff(np.append(first, len(order))))]
        repeated[near[held[held < len(near)]]] = True
    return repeated, starts


def _remove(table: pa.Table, earlier: pa.Table) -> pa.Table:
    """The documents of a part with what is left of their words and texts."""
    documents = table.column("document").combine_chunks()
    part = Part(documents)
    repeated, starts = _repeated_windows(part, earlier)
    change = np.zeros(len(part.hashes) + 1, np.int64)
    change[starts[repeated]] += 1
    np.subtract.at(change, starts[repeated] + WINDOW, 1)
    keep = np.cumsum(change)[:-1] == 0
    removed, kept = np.zeros(len(part.order), np.int64), [b""] * len(part.order)
    sizes, rest = np.zeros(len(part.order), np.int64), [None] * len(part.order)
    for row, end, size in zip(part.order, part.ends, part.sizes, strict=True):
        own = keep[end - size:end]
        sizes[row], removed[row] = size, size - own.sum()
        kept[row] = b" ".join(compress(part.words(part.texts[int(row)]), own.tolist()))
        if removed[row]:
            rest[row] = cut(part.texts[int(row)].as_py().encode(), own)
    return pa.table({"document": documents, "n_words": sizes, "n_removed": removed,
                     "kept": pa.array(kept, pa.binary()).cast(pa.string()),
                     "rest": pa.array(rest, pa.binary()).cast(pa.string())})


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Remove every word inside a run of 13 words that a smaller ``doc_id`` also holds.

    Words are separated by ASCII white space and compared as they are. All runs
    are judged on the given texts, not on what is left of them.

    Returns (document, n_words, n_removed, kept, rest): ``document`` is the whole
    input row, ``kept`` the remaining words joined by single spaces. ``rest`` is the
    text with only the repeated passages cut out, its line breaks and indentation
    as they were; it is null where nothing is removed. A null or empty text has no
    words. A null ``doc_id`` counts as larger than any other. Rows that share a
    ``doc_id`` don't remove each other's words.

    ``documents`` is read twice: first only to add up the bytes of text.
    """
    size = documents.select(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + F.lit(64))).first()[0]
    buckets = -(-(size or 0) // PART_BYTES) or 1
    tasks = min(buckets, MOST_TASKS)
    part = F.pmod(F.xxhash64("doc_id", "text"), F.lit(buckets)).cast("int")
    parts = (documents.select(part.alias("part"), F.struct("*").alias("document"))
             .repartition(tasks, "part"))

    def grouped(frame: DataFrame, key: str):
        return frame.repartition(tasks, key).groupBy(key)

    by_part = parts.groupBy("part")
    blocks = by_part.applyInArrow(_send_blocks(buckets), "bucket int, part int, keys binary")
    hits = grouped(blocks, "bucket").applyInArrow(_match_blocks,
                                                  "part int, bucket int, keys binary")
    windows = by_part.cogroup(grouped(hits, "part")).applyInArrow(
        _send_windows(buckets), "bucket int, part int, hashes binary, checks binary, ids binary")
    earlier = grouped(windows, "bucket").applyInArrow(_match_windows,
                                                      "part int, hashes binary, checks binary")
    schema = extended(parts.select("document"), n_words="long", n_removed="long", kept="string",
                      rest="string")
    return by_part.cogroup(grouped(earlier, "part")).applyInArrow(_remove, schema)
