"""Quality scores of whole texts from how well two dictionaries compress them.

One zstandard dictionary is built from good labelled texts and one from bad ones. A
text is compressed with each, in short pieces, so that the dictionary counts all
the way through and not only at the start. Two figures describe the text: how much
smaller the good dictionary makes it than the bad one, and the smaller of the two
sizes, both per byte of text. The first tells prose from junk, the second finds
texts that only repeat themselves. A logistic curve, fitted to labelled texts that
the dictionaries haven't seen, turns them into a score.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlens.llm.common import extended, map_batches
from airlens.session import stored

#: Bytes of text that are compressed together.
PIECE = 256
DICTIONARY_BYTES = 32 << 10
#: Pieces that a labelled text gives to a dictionary.
PIECES_PER_TEXT = 8


def build_dictionary(pieces: list[bytes]) -> bytes:
    """A dictionary of what the pieces share; few or odd pieces serve as they are."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces).as_bytes()
    except zstandard.ZstdError:  # too little to choose from
        return b"".join(pieces)[-DICTIONARY_BYTES:]


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(
        level=3, dict_data=zstandard.ZstdCompressionDict(dictionary), write_content_size=False,
        write_checksum=False, write_dict_id=False)


@dataclass
class Compressors:
    """The dictionaries of good and bad texts, and the curve from sizes to scores."""
    good: bytes
    bad: bytes
    centre: np.ndarray | None = None
    weights: np.ndarray | None = None

    def measure(self, texts: list[str]) -> np.ndarray:
        """(size difference, smaller size) of each whole text, per byte; 0 for empty texts."""
        good, bad = (_compressor(x).compress for x in (self.good, self.bad))
        figures = np.zeros((len(texts), 2))
        for row, text in enumerate(texts):
            data = text.encode()
            pieces = [data[i:i + PIECE] for i in range(0, len(data), PIECE)]
            sizes = [sum(map(len, map(compress, pieces))) for compress in (good, bad)]
            figures[row] = sizes[1] - sizes[0], min(sizes)
            figures[row] /= max(1, len(data))
        return figures

    def calibrate(self, figures: np.ndarray, good: np.ndarray) -> None:
        """Fit the curve to the figures of texts and whether each is good, by Newton steps."""
        self.centre = np.stack([figures.mean(axis=0), figures.std(axis=0) + 1e-6])
        inputs = self._inputs(figures)
        self.weights = np.zeros(inputs.shape[1])
        for _ in range(50):
            score = 1 / (1 + np.exp(-inputs @ self.weights))
            bend = (inputs.T * (score * (1 - score))) @ inputs + 0.01 * np.eye(len(self.weights))
            self.weights += np.linalg.solve(
                bend, inputs.T @ (good - score) - 0.01 * self.weights)

    def _inputs(self, figures: np.ndarray) -> np.ndarray:
        scaled = (figures - self.centre[0]) / self.centre[1]
        return np.column_stack([scaled, np.ones(len(figures))])

    def score(self, texts: list[str]) -> np.ndarray:
        """How likely each text is good, from 0 to 1."""
        return 1 / (1 + np.exp(-self._inputs(self.measure(texts)) @ self.weights))


def _pieces(texts: DataFrame) -> list[bytes]:
    """``PIECES_PER_TEXT`` pieces of each text, from places that its id decides."""
    room = F.greatest(F.length("text") - PIECE, F.lit(0)) + 1
    places = F.transform(F.sequence(F.lit(1), F.lit(PIECES_PER_TEXT)), lambda k: F.substr(
        "text", (F.pmod(F.xxhash64("doc_id", k), room) + 1).cast("int"), F.lit(PIECE)))
    rows = texts.where("text <> ''").select(F.explode(F.array_distinct(places)).alias("piece"))
    return sorted(row.piece.encode() for row in rows.collect())


def learn(documents: DataFrame, labels: DataFrame, per_class: int = 2_000) -> Compressors | None:
    """Build dictionaries and curve from up to ``per_class`` good and as many bad texts.

    ``labels`` holds ``doc_id`` and ``quality``, 1 or 0; all of them may be used. The
    texts are those whose ids hash lowest. Half of them make the dictionaries and
    half the curve. Only pieces of bounded size and figures reach the driver. None if
    either class lacks texts.
    """
    order = F.xxhash64("doc_id")
    chosen = [labels.where("doc_id IS NOT NULL").where(F.col("quality") == value)
              .select("doc_id", "quality").distinct().orderBy(order, "doc_id").limit(per_class)
              for value in (1, 0)]
    texts = stored(documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
                   .join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
                   .withColumn("curve", F.pmod(F.shiftright(order, 8), F.lit(2)) == 1), "labelled")
    good, bad = (_pieces(texts.where(~F.col("curve") & (F.col("quality") == value)))
                 for value in (1, 0))
    if not good or not bad:
        return None
    model = Compressors(build_dictionary(good), build_dictionary(bad))

    def measure(batch: pa.RecordBatch) -> pa.RecordBatch:
        figures = model.measure(batch.column("text").to_pylist())
        return pa.record_batch([batch.column("doc_id"), batch.column("quality"),
                                pa.array(figures[:, 0]), pa.array(figures[:, 1])],
                               ["doc_id", "quality", "difference", "size"])
    rows = map_batches(texts.where("curve").select("doc_id", "quality", "text"), measure,
                       "doc_id long, quality int, difference double, size double").collect()
    rows.sort()
    marks = np.array([row.quality for row in rows], float)
    if len(set(marks)) < 2:
        return None
    model.calibrate(np.array([[row.difference, row.size] for row in rows]), marks)
    return model


def score_documents(documents: DataFrame, model: Compressors | None,
                    threshold: float = 0.3) -> DataFrame:
    """(document, score, predicted): the whole input row, its score, and 1 from ``threshold`` on.

    A null text counts as empty; empty texts are scored like any other. Without a
    model every score is 0.5. Repeated rows are scored one by one.
    """
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [text or "" for text in batch.column("document").field("text").to_pylist()]
        scores = sent.value.score(texts) if sent.value else np.full(len(texts), 0.5)
        return pa.record_batch([batch.column("document"), pa.array(scores),
                                pa.array((scores >= threshold).astype(np.int32))],
                               ["document", "score", "predicted"])
    rows = documents.select(F.struct("*").alias("document"))
    return map_batches(rows, run, extended(rows, score="double", predicted="int"))
