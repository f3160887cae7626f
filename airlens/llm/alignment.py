"""How the tokens of two vocabularies lie over each other in the same texts.

Both tokenisations cover a text's bytes, so every token start of one side falls into
a token of the other. An as-of merge finds that covering token for all starts of a
batch, keyed by document, in both directions; together the pairs found are all pairs
of tokens that share a byte (links). Where tokens of both sides end at the same byte,
the text falls into groups that can be exchanged for each other.

``align`` returns these links and groups per document. ``link_counts`` adds up how
often each pair of ids is linked in the whole corpus, and ``score_links`` judges the
links of each document by that. Frequent pairs are looked up in a broadcast table
of at most ``FREQUENT_PAIRS``; only links of rarer pairs are shuffled.
"""

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlens.llm.byte_bpe import SPLIT_PATTERN, byte_characters
from airlens.llm.common import Cache, extended, texts_of
from airlens.llm.token_counts import SPACE, parts_of
from airlens.session import stored

#: Bytes of text whose tokens are merged together; a single longer text exceeds it.
BLOCK_BYTES = 1 << 20
#: Pairs of ids in the broadcast table, 16 bytes each.
FREQUENT_PAIRS = 400_000
#: Parts of texts that a worker remembers.
CACHED_PARTS = 300_000
#: A pair of ids as one number: the second id in the lower bits.
ID_BITS = 32


class ByteSide:
    """Byte-level BPE from a tokenizers file; its special strings are ordinary text."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        special = {token["content"] for token in content["added_tokens"]}
        value = {character: byte for byte, character in enumerate(byte_characters())}
        ranks = {bytes(map(value.__getitem__, piece)): rank
                 for piece, rank in content["model"]["vocab"].items() if piece not in special}
        self.encoding = tiktoken.Encoding("byte_side", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                          special_tokens={})
        self.pieces = [b""] * (max(ranks.values()) + 1)
        for piece, rank in ranks.items():
            self.pieces[rank] = piece

    def encode(self, text: str) -> np.ndarray:
        return self.encoding.encode_to_numpy(" " + text, disallowed_special=()).astype(np.int64)


class PieceSide:
    """A sentencepiece model, which puts a space before each text by itself."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.pieces = [bytes([int(name[3:5], 16)]) if self.model.is_byte(i)
                       else name.replace(SPACE, " ").encode() for i, name in enumerate(names)]
        self.space = np.array([names.index(SPACE)], np.int32).tobytes()
        self.parts = Cache(self._encode_part, CACHED_PARTS)

    def _encode_part(self, part: str) -> bytes:
        return np.array(self.model.encode(part), np.int32).tobytes() if part else self.space

    def encode(self, text: str) -> np.ndarray:
        ids = b"".join(map(self.parts.__getitem__, parts_of(text)))
        return np.frombuffer(ids, np.int32).astype(np.int64)


class Aligner:
    """Aligns whole texts; the first side is A, the second B."""

    def __init__(self, byte_path: str, piece_path: str):
        self.sides = ByteSide(byte_path), PieceSide(piece_path)
        self.bytes = [pa.array(side.pieces, pa.large_binary()) for side in self.sides]
        self.sizes = [np.array([len(piece) for piece in side.pieces]) for side in self.sides]
        # Each id as text: within a group, and as the last one of its side there.
        ends = ("|", ";")
        self.written = pa.array([f"{i}{end}" for side, last in zip(self.sides, ends, strict=True)
                                 for i in range(len(side.pieces)) for end in (",", last)],
                                pa.large_string())

    def tokens(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of all texts in a row for each side, and the number of ids of each text.

        A text that either side doesn't give back byte for byte has no tokens.
        """
        found = [[side.encode(text) if text else np.zeros(0, np.int64) for text in texts]
                 for side in self.sides]
        given = [b" " + text.encode() if text else b"" for text in texts]
        whole = np.ones(len(texts), bool)
        for own, pieces in zip(found, self.bytes, strict=True):
            for row, ids in enumerate(own):
                joined = pieces.take(pa.array(ids)).buffers()[2]
                whole[row] &= (joined.to_pybytes() if joined else b"") == given[row]
        own = [[ids if keep else ids[:0] for ids, keep in zip(side, whole, strict=True)]
               for side in found]
        return ([np.concatenate([*side, np.zeros(0, np.int64)]) for side in own],
                [np.array([len(ids) for ids in side], np.int64) for side in own])

    def align(self, texts: list[str]) -> tuple[dict[str, np.ndarray], pd.DataFrame]:
        """Counts and groups of each text, and all links as (row, a, b)."""
        ids, counts = self.tokens(texts)
        rows = [np.repeat(np.arange(len(texts)), count) for count in counts]
        ends = [np.cumsum(sizes[own]) for sizes, own in zip(self.sizes, ids, strict=True)]
        starts = [end - sizes[own] for end, sizes, own in zip(ends, self.sizes, ids, strict=True)]
        total = int(ends[0][-1]) if len(ends[0]) else 0
        shared = np.zeros(total + 1, np.int8)  # how many sides have a token end at a byte
        for end in ends:
            shared[end] += 1
        a, b = (pd.DataFrame({"row": row, "start": start, name: own, f"{name}_start": start})
                for row, start, own, name in zip(rows, starts, ids, "ab", strict=True))
        links = pd.concat([
            pd.merge_asof(a, b, on="start", by="row")[["row", "a", "b"]],
            pd.merge_asof(b, a, on="start", by="row").query("a_start != b_start")[["row", "a", "b"]]])
        before = np.cumsum(shared == 2)
        group = [before[start] for start in starts]
        text, bounds = self._write(ids, [shared[end] == 2 for end in ends], group,
                                   int(before[-1]), counts)
        digests = [hashlib.sha256(text[i:j - 1]).hexdigest() if j > i else ""
                   for i, j in zip(bounds, bounds[1:], strict=False)]
        n_groups = np.bincount(rows[0][shared[ends[0]] == 2], minlength=len(texts))
        return {"n_a": counts[0], "n_b": counts[1], "n_groups": n_groups,
                "n_links": np.bincount(links["row"], minlength=len(texts)),
                "groups_sha256": digests}, links

    def _write(self, ids: list, last: list, group: list, groups: int,
               counts: list) -> tuple[memoryview, list[int]]:
        """All groups as text, ``a1,a2|b1;`` each, and where those of each text start."""
        until = [np.append(0, np.cumsum(np.bincount(own, minlength=groups))) for own in group]
        codes = np.zeros(len(ids[0]) + len(ids[1]), np.int64)
        codes[np.arange(len(ids[0])) + until[1][group[0]]] = 2 * ids[0] + last[0]
        codes[np.arange(len(ids[1])) + until[0][group[1] + 1]] = (
            2 * (ids[1] + len(self.sizes[0])) + last[1])
        written = self.written.take(pa.array(codes))
        offsets = np.frombuffer(written.buffers()[1], np.int64)
        bounds = np.append(0, np.cumsum(counts[0] + counts[1]))
        text = memoryview(written.buffers()[2] or b"")
        return text, (offsets[bounds] if len(codes) else np.zeros_like(bounds)).tolist()


@lru_cache(maxsize=1)
def _aligner(byte_path: str, piece_path: str) -> Aligner:
    return Aligner(byte_path, piece_path)


def _blocks(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Bounds of runs of texts that are merged together."""
    first = size = 0
    for row, text in enumerate(texts):
        size += len(text)
        if size >= BLOCK_BYTES:
            yield first, row + 1
            first, size = row + 1, 0
    if first < len(texts):
        yield first, len(texts)


def align(documents: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """Align the tokens of whole texts under two vocabularies.

    Returns (doc_id, n_a, n_b, n_groups, n_links, groups_sha256, pairs, times): the
    tokens of each side, the groups between common ends and a digest of their ids, and
    each distinct pair of linked ids (A's above ``ID_BITS``) with how often it occurs.
    Null and empty texts, and texts that a vocabulary can't give back exactly, have no
    tokens: zeros and an empty digest. Repeated rows are aligned one by one.
    """
    columns = {"n_a": "long", "n_b": "long", "n_groups": "long", "n_links": "long",
               "groups_sha256": "string", "pairs": "array<long>", "times": "array<int>"}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = texts_of(batch)
            for first, end in _blocks(texts):
                found, links = _aligner(byte_path, piece_path).align(texts[first:end])
                keys = links["a"].to_numpy() << ID_BITS | links["b"].to_numpy()
                order = np.lexsort((keys, links["row"].to_numpy()))
                keys, rows = keys[order], links["row"].to_numpy()[order]
                new = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]) | (rows[1:] != rows[:-1]))
                                     [:len(keys)])
                times = np.diff(np.append(new, len(keys))).astype(np.int32)
                bounds = pa.array(np.searchsorted(rows[new], np.arange(end - first + 1)), pa.int32())
                yield pa.record_batch([
                    batch.column("doc_id").slice(first, end - first), *map(pa.array, found.values()),
                    pa.ListArray.from_arrays(bounds, pa.array(keys[new])),
                    pa.ListArray.from_arrays(bounds, pa.array(times))], ["doc_id", *columns])
    rows = documents.select("doc_id", "text")
    return rows.mapInArrow(run, extended(rows.select("doc_id"), **columns))


def link_counts(aligned: DataFrame) -> DataFrame:
    """(pair, count, best): how often ids are linked in all documents.

    ``best`` marks the pairs with the highest count of their B id; several may share it.
    """
    counts = stored(aligned.select(F.inline(F.arrays_zip("pairs", "times")))
                    .groupBy(F.col("pairs").alias("pair")).agg(F.sum("times").alias("count")),
                    "link-counts")
    b_id = F.col("pair").bitwiseAND((1 << ID_BITS) - 1)
    highest = counts.groupBy(b_id.alias("b")).agg(F.max("count").alias("highest"))
    # One row per id of the vocabulary, however large the corpus.
    return (counts.withColumn("b", b_id).join(F.broadcast(highest), "b")
            .select("pair", "count", (F.col("count") == F.col("highest")).alias("best")))


def _look_up(aligned: DataFrame, frequent: pa.Table) -> DataFrame:
    """Judge links by the table of frequent pairs, and list those that it lacks."""
    frequent = frequent.sort_by("pair")
    sent = aligned.sparkSession.sparkContext.broadcast(
        [frequent.column(name).to_numpy() for name in ("pair", "count", "best")])
    kept = aligned.drop("pairs", "times")
    names = kept.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts, best = sent.value
        for batch in batches:
            if not batch.num_rows:
                continue
            lists = batch.column("pairs")
            own = lists.flatten().to_numpy()
            times = batch.column("times").flatten().to_numpy().astype(np.int64)
            sizes = pc.list_value_length(lists).to_numpy()
            rows = np.repeat(np.arange(batch.num_rows), sizes)
            place = np.searchsorted(pairs, own).clip(max=max(0, len(pairs) - 1))
            hit = pairs[place] == own if len(pairs) else np.zeros(len(own), bool)
            sums = np.zeros((2, batch.num_rows), np.int64)
            np.add.at(sums[0], rows[hit], times[hit] * counts[place[hit]])
            np.add.at(sums[1], rows[hit], times[hit] * best[place[hit]])
            bounds = pa.array(np.searchsorted(rows[~hit], np.arange(batch.num_rows + 1)), pa.int32())
            yield pa.record_batch([
                *(batch.column(name) for name in names), pa.array(sums[0]), pa.array(sums[1]),
                pa.ListArray.from_arrays(bounds, pa.array(own[~hit])),
                pa.ListArray.from_arrays(bounds, pa.array(times[~hit]))],
                [*names, "count_sum", "n_best", "pairs", "times"])
    return aligned.mapInArrow(run, extended(kept, count_sum="long", n_best="long",
                                            pairs="array<long>", times="array<long>"))


def score_links(aligned: DataFrame) -> DataFrame:
    """Replace ``pairs`` and ``times`` of aligned documents by ``n_best`` and ``count_sum``.

    ``count_sum`` adds up the corpus-wide counts of a document's links, ``n_best``
    counts its links whose pair is the most frequent one of its B id. ``aligned`` is
    read several times, so it should be a stored table.
    """
    counts = stored(link_counts(aligned), "link-scores")
    frequent = counts.orderBy(F.desc("count"), "pair").limit(FREQUENT_PAIRS).toArrow()
    judged = stored(_look_up(aligned.withColumn("row", F.monotonically_increasing_id()), frequent),
                    "judged-links")
    rare = (judged.select("row", F.inline(F.arrays_zip("pairs", "times")))
            .withColumnRenamed("pairs", "pair").join(counts, "pair").groupBy("row")
            .agg(F.sum(F.col("times") * F.col("count")).alias("rare_sum"),
                 F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("rare_best")))
    return (judged.drop("pairs", "times").join(rare, "row", "left")
            .withColumn("count_sum", F.col("count_sum") + F.coalesce("rare_sum", F.lit(0)))
            .withColumn("n_best", F.col("n_best") + F.coalesce("rare_best", F.lit(0)))
            .drop("row", "rare_sum", "rare_best"))


def align_documents(documents: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """Align whole texts and judge their links by the corpus; see ``align`` and ``score_links``."""
    return score_links(stored(align(documents, byte_path, piece_path), "aligned"))
