"""Packing tokenised documents into training sequences of a fixed length.

Documents over the sequence length are cut; every piece then goes whole into one
sequence. Of the sequences with room for a piece, it goes where the squared
counts of open sequences per residual gap end up smallest. That keeps gaps of
many sizes at hand, so that later pieces find one they fill. The longest pieces
are placed first, and a sequence is opened only when no gap is large enough.

Pieces are dealt evenly over tasks of about ``GROUP_PIECES``, and each task packs
its own. On prose a task leaves about two sequences partly empty.
"""

import json
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

from airlens.llm.byte_bpe import SPLIT_PATTERN, byte_characters
from airlens.llm.common import extended, map_batches, texts_of
from airlens.session import stored

#: Pieces that one task packs.
GROUP_PIECES = 20_000


@lru_cache(maxsize=2)
def _encoding(path: str) -> tiktoken.Encoding:
    """The byte-level BPE of a tokenizers file. Its special strings are found in texts."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {token["content"]: token["id"] for token in content["added_tokens"]}
    value = {character: byte for byte, character in enumerate(byte_characters())}
    ranks = {bytes(map(value.__getitem__, piece)): rank
             for piece, rank in content["model"]["vocab"].items() if piece not in special}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens=special)


def cut_starts(length: int, limit: int) -> list[int]:
    """Where the pieces of a document start: all are full but perhaps the first."""
    return [0, *range(length % limit or limit, length, limit)]


def token_pieces(documents: DataFrame, tokenizer_path: str, limit: int = 1024,
                 end_id: int = 2, keep_ids: bool = False) -> DataFrame:
    """Tokenise whole texts, end each with ``end_id`` and cut those over ``limit`` tokens.

    Returns (doc_id, piece, start, length, ids_crc32), and the ids themselves
    with ``keep_ids``. A null or empty text is one piece holding ``end_id``.
    """
    names = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * keep_ids]

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoding, rows, pieces = _encoding(tokenizer_path), [], []
        for row, text in enumerate(texts_of(batch)):
            ids = np.append(encoding.encode_to_numpy(text, allowed_special="all"), end_id)
            ids = ids.astype("<u4")
            starts = cut_starts(len(ids), limit)
            for piece, (start, end) in enumerate(zip(starts, [*starts[1:], len(ids)], strict=True)):
                rows.append(row)
                part = ids[start:end]
                pieces.append((piece, start, end - start, zlib.crc32(part.tobytes()),
                               *[part.astype(np.int32)] * keep_ids))
        kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
        columns = [pa.array(values, kind)
                   for values, kind in zip(zip(*pieces, strict=True), kinds, strict=False)]
        return pa.record_batch([batch.column("doc_id").take(pa.array(rows)), *columns], names)
    return map_batches(documents.select("doc_id", "text"), run,
                       "doc_id long, piece int, start long, length long, ids_crc32 long"
                       + ", ids array<int>" * keep_ids)


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset in it for each length, by the sum-of-squares rule."""
    counts = np.zeros(capacity + 1, np.int64)  # open sequences by gap
    waiting: dict[int, list[int]] = defaultdict(list)  # the sequences themselves
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    opened = 0
    for i in np.argsort(-lengths, kind="stable"):
        length = int(lengths[i])
        fitting = np.flatnonzero(counts[length:])  # gaps left behind in sequences with room
        if len(fitting):
            before = counts[fitting + length]
            change = np.where(fitting == 0, 1 - 2 * before, 2 * (counts[fitting] - before + 1))
            left = int(fitting[change.argmin()])
            counts[left + length] -= 1
            chosen = waiting[left + length].pop()
        else:
            chosen, left = opened, capacity - length
            opened += 1
        sequence[i], offset[i] = chosen, capacity - left - length
        if left:
            counts[left] += 1
            waiting[left].append(chosen)
    return sequence, offset


def pack(pieces: DataFrame, limit: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``limit``.

    Pieces of a sequence follow each other without gaps from offset 0. All other
    columns are kept, and repeated rows are packed one by one. No rows give no
    sequences. ``pieces`` is read twice, so it should be a stored table.
    """
    groups = -(-pieces.count() // GROUP_PIECES) or 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [batch for batch in batches if batch.num_rows]
        if not rows:
            return
        table = pa.Table.from_batches(rows)
        sequence, offset = place(table.column("length").to_numpy(), limit)
        sequence += TaskContext.get().partitionId() << 32
        yield from (table.append_column("sequence_id", pa.array(sequence))
                    .append_column("offset", pa.array(offset)).to_batches())
    return pieces.repartition(groups).mapInArrow(
        run, extended(pieces, sequence_id="long", offset="long"))


def pack_documents(documents: DataFrame, tokenizer_path: str, limit: int = 1024,
                   keep_ids: bool = False) -> DataFrame:
    """Tokenise, cut and pack whole documents; see ``token_pieces`` and ``pack``."""
    pieces = token_pieces(documents, tokenizer_path, limit, keep_ids=keep_ids)
    return pack(stored(pieces, "pieces"), limit)
