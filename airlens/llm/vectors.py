"""Searching a set of query vectors against blocks of all vectors.

Every vector is sent to one block and stays in memory there while the queries for
that block stream past. A block passes on its few best rows for each query.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airlens.session import stored

#: Vectors in a block, roughly. One task holds one block.
BLOCK = 16_384


def usable_vectors(embeddings: DataFrame, allow_zero: bool = True) -> DataFrame:
    """(vec_id, vector as doubles) of the rows that can be compared, stored once.

    Left out are rows without an id and vectors that are null or empty, hold a null
    or non-finite component, are all zero unless allowed, or differ in length from
    most others. Of rows that share an id, the one with the largest vector counts.
    """
    vector = F.col("vector")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
            .where(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & finite))
    if not allow_zero:
        rows = rows.where(F.exists(vector, lambda x: x != 0))
    rows = stored(rows.groupBy("vec_id").agg(F.max("vector").alias("vector")), "vectors")
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (length.n if length else 0))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """The vectors of an Arrow column as the rows of a matrix."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = flat.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), len(values) // max(1, len(column)))


def best(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` largest scores; of equal ones the first places win."""
    if len(scores) <= k:
        return np.arange(len(scores))
    least = np.partition(scores, len(scores) - k)[len(scores) - k]
    above = np.flatnonzero(scores > least)
    return np.concatenate([above, np.flatnonzero(scores == least)[:k - len(above)]])


def search_blocks(rows: DataFrame, queries: DataFrame, blocks: int, k: int, score: str,
                  prepare: Callable[[pa.Table], Callable[[pa.RecordBatch], list]]) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` best rows, ties to the smaller id.

    ``rows`` name the ``block`` they belong to, from 0 to ``blocks`` - 1, and ``queries``
    the ``blocks`` they have to see. ``prepare`` gets the rows of a block by ascending id
    and returns a function that gives, for each query of a batch, the places of the rows
    it found and their scores. A query never finds itself.
    """
    kind = {"long": pa.int64(), "double": pa.float64()}[score]
    sides = rows.withColumn("asks", F.lit(False)).unionByName(
        queries.withColumn("block", F.explode("blocks")).drop("blocks").withColumn("asks", F.lit(True)),
        allowMissingColumns=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, search, ids = [], None, None
        for batch in batches:  # all rows of the block, then its queries
            asks = batch.column("asks")
            held.append(batch.filter(pc.invert(asks)))
            asked = batch.filter(asks)
            if not asked.num_rows:
                continue
            if search is None:
                block = pa.Table.from_batches(held).sort_by("vec_id")
                ids, search = block.column("vec_id").to_numpy(), prepare(block) if len(block) else None
                held = []
            if search is None:
                return
            found = []
            for name, (places, scores) in zip(asked.column("vec_id").to_pylist(), search(asked), strict=True):
                other = ids[places] != name
                places, scores = places[other], scores[other]
                top = best(scores, k)
                found.append((np.full(len(top), name), ids[places[top]], scores[top]))
            names, others, scores = (np.concatenate(column) for column in zip(*found, strict=True))
            yield pa.record_batch([pa.array(names, pa.int64()), pa.array(others, pa.int64()),
                                   pa.array(scores).cast(kind)], ["query_id", "vec_id", "score"])

    found = (sides.repartitionById(blocks, "block").sortWithinPartitions("asks")
             .mapInArrow(run, f"query_id long, vec_id long, score {score}"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
