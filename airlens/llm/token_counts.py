"""Token counts of texts under a sentencepiece BPE vocabulary, without a shuffle.

No piece of such a vocabulary continues past a word into the space behind it, so
a text's count is the sum over its parts: a word with the spaces before it. The
counts of frequent parts are broadcast as one small table, whose size is a
parameter; each worker encodes other parts itself and remembers the last ones.
"""

import re
from collections import Counter
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from airlens.llm.common import Cache, map_batches, sampled_text, texts_of

#: A space and what belongs to it. The encoder puts back the space left out of the group.
PART = re.compile(" ( *[^ ]*)")
#: The character by which the vocabulary writes a space; in a text it means the same.
SPACE = "▁"
#: Parts that a worker remembers beside the broadcast table.
CACHED_PARTS = 400_000


def parts_of(text: str) -> list[str]:
    """The parts of a text, each without its first space."""
    if not text:
        return []
    text = text.replace(SPACE, " ")
    words = text.split(" ")
    return PART.findall(" " + text) if "" in words else words


class PartLengths:
    """Tokens per part: from the table of frequent parts, else from the encoder."""

    def __init__(self, model_path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        if any(SPACE in piece.lstrip(SPACE) for piece in pieces):
            raise ValueError("a piece of this vocabulary spans words; its parts don't add up")
        self.cache = Cache(self.encode_part, CACHED_PARTS)

    def encode_part(self, part: str) -> int:
        return len(self.model.encode(part)) if part else 1  # a lone space is one piece

    def count(self, text: str, frequent: dict[str, int]) -> int:
        parts = parts_of(text)
        known = [frequent.get(part) for part in parts]
        return sum(self.cache[part] if n is None else n
                   for part, n in zip(parts, known, strict=True))


@lru_cache(maxsize=2)
def _lengths(model_path: str) -> PartLengths:
    return PartLengths(model_path)


def frequent_parts(documents: DataFrame, model_path: str, sample_texts: int = 2_000,
                   entries: int = 50_000) -> dict[str, int]:
    """Token counts of up to ``entries`` parts that are common in ``sample_texts`` texts.

    Of a very long text, the sample holds ``SAMPLED_CHARACTERS``.
    The table only saves work: any sample gives the same counts of documents.
    """
    counts: Counter[str] = Counter()
    for row in documents.select(sampled_text()).take(sample_texts):
        counts.update(part for part in parts_of(row.text or "") if len(part) <= 64)
    lengths = _lengths(model_path)
    return {part: lengths.encode_part(part) for part, _ in counts.most_common(entries)}


def count_tokens(documents: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) of every whole text.

    Counts are those of the vocabulary's own encoder, without begin and end
    tokens. A null or empty text has none. ``over_limit``: more than ``limit``
    tokens. Other columns are ignored, repeated rows are repeated.
    """
    table = documents.sparkSession.sparkContext.broadcast(frequent_parts(documents, model_path))

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        lengths, frequent, texts = _lengths(model_path), table.value, texts_of(batch)
        tokens = [lengths.count(text, frequent) for text in texts]
        return pa.record_batch(
            [batch.column("doc_id"), pa.array([len(text.encode()) for text in texts], pa.int64()),
             pa.array(tokens, pa.int64()), pa.array([n > limit for n in tokens], pa.bool_())],
            ["doc_id", "n_bytes", "n_tokens", "over_limit"])
    return map_batches(documents.select("doc_id", "text"), run,
                       "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
