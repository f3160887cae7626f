"""Helpers shared by the training-data operators."""

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def extended(frame: DataFrame, **columns: str) -> StructType:
    """The schema of ``frame`` with further columns, given by name and type."""
    return StructType([*frame.schema.fields, *StructType.fromDDL(
        ", ".join(f"{name} {kind}" for name, kind in columns.items())).fields])


def map_batches(frame: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch],
                schema: str | StructType) -> DataFrame:
    """Apply ``function`` to every Arrow batch of ``frame``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield function(batch)
    return frame.mapInArrow(run, schema)


#: Characters of one text that a sample for fitting holds at most.
SAMPLED_CHARACTERS = 50_000


def sampled_text() -> Column:
    """``text`` as the driver may collect it into a sample; scoring always reads whole texts."""
    return F.substring("text", 1, SAMPLED_CHARACTERS).alias("text")


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The texts of a batch; a null counts as the empty text."""
    return [text or "" for text in batch.column(column).to_pylist()]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Cache(dict):
    """A dict from texts to computed values that starts anew when it is full.

    Texts over ``longest`` characters are computed each time instead of kept. Both
    bounds keep a worker's memory fixed however many texts pass through.
    """

    def __init__(self, compute: Callable, limit: int, longest: int = 64):
        super().__init__()
        self.compute, self.limit, self.longest = compute, limit, longest

    def __missing__(self, key: str):
        value = self.compute(key)
        if len(key) <= self.longest:
            if len(self) >= self.limit:
                self.clear()
            self[key] = value
        return value
