"""Exact top-k search by inner product, dimension block by dimension block.

Vectors are laid out by dimension. For a query, the products of the first
dimensions are added up for all vectors of a block; what the remaining dimensions
can still add or take away is at most the product of the remaining lengths. A
vector that can't reach the k-th best even so is dropped, and the next dimensions
are read for the survivors alone.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlens.llm import vectors
from airlens.llm.vectors import matrix, usable_vectors

#: Dimensions that are added up between two rounds of pruning.
DIMENSIONS = 16


def remaining_lengths(columns: np.ndarray) -> np.ndarray:
    """The length of what is left of each vector from each block of dimensions on, and 0."""
    squares = np.add.reduceat(columns ** 2, np.arange(0, len(columns), DIMENSIONS), axis=0)
    lengths = np.sqrt(np.cumsum(squares[::-1], axis=0)[::-1])
    return np.concatenate([lengths, np.zeros((1, columns.shape[1]))])


def search_columns(columns: np.ndarray, left: np.ndarray, query: np.ndarray, k: int
                   ) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores that include the ``k`` largest, with all ties of the last.

    ``columns`` holds a dimension in each row and ``left`` its ``remaining_lengths``.
    Whole numbers give exact scores.
    """
    places, scores = np.arange(columns.shape[1]), np.zeros(columns.shape[1])
    own = remaining_lengths(query[:, None])[:, 0]
    for step, first in enumerate(range(0, len(columns), DIMENSIONS)):
        block = columns[first:first + DIMENSIONS]
        if len(places) < columns.shape[1]:
            block = block[:, places]
        scores = scores + query[first:first + DIMENSIONS] @ block
        if len(places) > k:
            slack = own[step + 1] * left[step + 1][places] * (1 + 1e-9)
            least = np.partition(scores - slack, len(places) - k)[len(places) - k]
            keep = scores + slack >= least
            places, scores = places[keep], scores[keep]
    return places, scores


def top_products(embeddings: DataFrame, every: int = 50, k: int = 5, scale: int = 256) -> DataFrame:
    """(query_id, rank, vec_id, score): the largest inner products of whole-number vectors.

    Each component x becomes floor(scale * x). Queries are the rows (vec_id,
    embedding) whose id ``every`` divides; all other rows are candidates. See
    ``usable_vectors`` for the rows that take no part; zero vectors do.
    """
    rows = usable_vectors(embeddings).withColumn(
        "vector", F.transform("vector", lambda x: F.floor(scale * x).cast("double")))

    blocks = -(-rows.count() // vectors.BLOCK) or 1
    queries = rows.where(F.col("vec_id") % every == 0).withColumn(
        "blocks", F.sequence(F.lit(0), F.lit(blocks - 1)))
    rows = rows.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))

    def prepare(block: pa.Table) -> Callable[[pa.RecordBatch], list]:
        columns = np.ascontiguousarray(matrix(block.column("vector")).T)
        left = remaining_lengths(columns)
        return lambda asked: [search_columns(columns, left, query, k + 1)  # the query finds itself too
                              for query in matrix(asked.column("vector"))]
    return vectors.search_blocks(rows, queries, blocks, k, "long", prepare)
