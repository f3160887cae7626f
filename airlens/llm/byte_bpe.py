"""Byte-level BPE encoding and decoding through a generated sentencepiece model.

A rank file lists byte strings; the lower a string's rank, the earlier it is
merged. Sentencepiece merges the pair whose joined piece scores highest, so a
model whose pieces score minus their rank merges in the same order. It works on
characters, not bytes, hence every byte is written as one printable character.
The model is assembled here from the ranks alone: nothing is trained.

Texts are first split by the vocabulary's pattern, and each part is encoded by
itself. Parts repeat a lot, so every worker remembers the ones it met last.
"""

import base64
import struct
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import DataFrame

from airlens.llm.common import Cache, extended, map_batches, texts_of

#: How a text is cut into parts that are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Parts that a worker remembers.
CACHED_PARTS = 300_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Byte strings and their ranks, from a file of base64 text and number."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


def byte_characters() -> list[str]:
    """One printable, non-space character for each byte value."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = iter(range(0x100, 0x200))
    return [chr(b) if b in visible else chr(next(hidden)) for b in range(256)]


def _varint(number: int) -> bytes:
    number &= (1 << 64) - 1
    out = bytearray()
    while number > 0x7F:
        out.append(number & 0x7F | 0x80)
        number >>= 7
    return bytes([*out, number])


def _field(number: int, value: int | float | bytes) -> bytes:
    """One protocol buffer field: an integer, a 32-bit float or bytes."""
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, bytes):
        return _varint(number << 3 | 2) + _varint(len(value)) + value
    return _varint(number << 3) + _varint(value)


def serialise_model(ranks: dict[bytes, int]) -> bytes:
    """A sentencepiece BPE model whose piece ids are the ranks.

    The unknown piece, which the format requires, follows the last rank.
    """
    shown = byte_characters()
    pieces = sorted((rank, piece) for piece, rank in ranks.items())
    if [rank for rank, _ in pieces] != list(range(len(pieces))):
        raise ValueError("ranks must run from 0 without gaps")
    normal, unknown, bpe = 1, 2, 2
    model = [_field(1, _field(1, "".join(map(shown.__getitem__, piece)).encode())
                    + _field(2, float(-rank)) + _field(3, normal)) for rank, piece in pieces]
    model.append(_field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, unknown)))
    trainer = (_field(3, bpe) + _field(4, len(pieces) + 1) + _field(40, len(pieces))
               + _field(41, -1) + _field(42, -1) + _field(43, -1))
    normalizer = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join([*model, _field(2, trainer), _field(3, normalizer)])


class ByteBpe:
    """Encodes texts to ids and decodes ids to bytes."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.split = regex.compile(pattern).findall
        self.ranks = ranks
        self.pieces = [piece for piece, _ in sorted(ranks.items(), key=lambda item: item[1])]
        self.shown = dict(enumerate(byte_characters()))
        self.model = sentencepiece.SentencePieceProcessor(model_proto=serialise_model(ranks))

    def encode_part(self, part: str) -> list[int]:
        data = part.encode()
        if data in self.ranks:  # a part that is a piece is never cut
            return [self.ranks[data]]
        return self.model.encode(data.decode("latin-1").translate(self.shown))

    def encode(self, text: str) -> list[int]:
        return [token for part in self.split(text) for token in self.encode_part(part)]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.pieces.__getitem__, ids))


@lru_cache(maxsize=2)
def _coder(path: str) -> tuple[ByteBpe, Cache, pa.Array]:
    """The coder of a rank file, the ids of each part as 32-bit numbers, and all pieces."""
    coder = ByteBpe(read_ranks(path))
    parts = Cache(lambda part: np.array(coder.encode_part(part), np.int32).tobytes(), CACHED_PARTS)
    return coder, parts, pa.array(coder.pieces, pa.large_binary())


def encode(documents: DataFrame, ranks_path: str) -> DataFrame:
    """(doc_id, ids) of every whole text.

    A null text is the empty text and has no ids. Other columns are ignored, repeated
    rows are repeated.
    """
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        coder, parts, _ = _coder(ranks_path)
        found = [b"".join(map(parts.__getitem__, coder.split(text))) for text in texts_of(batch)]
        ends = np.cumsum([0, *(len(ids) // 4 for ids in found)])
        ids = np.frombuffer(b"".join(found), np.int32)
        return pa.record_batch([batch.column("doc_id"), pa.ListArray.from_arrays(
            pa.array(ends, pa.int32()), pa.array(ids))], ["doc_id", "ids"])
    return map_batches(documents.select("doc_id", "text"), run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``decoded``, the bytes that each row's ``ids`` stand for; none for null ids.

    Ids cut out of a text may begin or end inside a character, hence bytes.
    """
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = batch.column("ids")
        pieces = _coder(ranks_path)[2].take(ids.flatten())
        places = np.cumsum([0, *pc.fill_null(pc.list_value_length(ids), 0).to_numpy()])
        ends = np.append(0, np.cumsum(pc.binary_length(pieces).to_numpy()))[places]
        decoded = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(ids), [None, pa.py_buffer(ends.astype(np.int64)), pieces.buffers()[2]])
        return pa.record_batch([*batch.columns, decoded.cast(pa.binary())],
                               [*batch.schema.names, "decoded"])
    return map_batches(encoded, run, extended(encoded, decoded="binary"))
