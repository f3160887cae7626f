"""Approximate nearest neighbours with an inverted multi-index.

Each half of a vector is quantised by its own codebook, and the pair of nearest
centroids is the vector's cell: two codebooks of 64 make 4,096 cells. A query
visits cells from the nearest pair on, which a heap yields in order without
sorting all pairs, until the cells hold a given share of all vectors. What the
visited cells hold is ranked by the exact inner product. Neighbouring cells lie in
one block of rows, and a query is sent only to blocks that hold a cell it visits.

The share sets the recall. Vectors with little structure, whose neighbours are
hardly nearer than the rest, need about half to find nine in ten neighbours.
"""

from collections.abc import Callable
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlens.llm import vectors
from airlens.llm.common import extended, map_batches
from airlens.llm.vectors import matrix, usable_vectors


def nearest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((centroids ** 2).sum(axis=1) - 2 * points @ centroids.T).argmin(axis=1)


def codebook(points: np.ndarray, size: int, rounds: int = 10, seed: int = 3) -> np.ndarray:
    """Centroids of ``points`` by k-means; at most as many as there are distinct points."""
    distinct = np.unique(points, axis=0)
    random = np.random.default_rng(seed)
    centroids = distinct[random.permutation(len(distinct))[:size]].copy()
    for _ in range(rounds):
        cell = nearest(points, centroids)
        counts = np.bincount(cell, minlength=len(centroids))
        sums = np.zeros_like(centroids)
        np.add.at(sums, cell, points)
        centroids[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centroids


def visited_cells(first: np.ndarray, second: np.ndarray, counts: np.ndarray, wanted: int) -> np.ndarray:
    """Which cells (first, second) a query visits, by ascending sum of its distances.

    ``first`` and ``second`` are its distances to the centroids of each half,
    ``counts`` the vectors of each cell. Stops once ``wanted`` vectors are covered.
    """
    rows, columns = np.argsort(first, kind="stable").tolist(), np.argsort(second, kind="stable").tolist()
    first, second, sizes = first.tolist(), second.tolist(), counts.tolist()
    seen = np.zeros(counts.shape, bool)
    waiting = [(first[rows[0]] + second[columns[0]], 0, 0)]
    while waiting and wanted > 0:
        _, i, j = heappop(waiting)
        row, column = rows[i], columns[j]
        seen[row, column] = True
        wanted -= sizes[row][column]
        if j + 1 < len(columns):
            heappush(waiting, (first[row] + second[columns[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(rows):  # each row of pairs enters once, with its nearest
            heappush(waiting, (first[rows[i + 1]] + second[column], i + 1, 0))
    return seen


def nearest_neighbours(embeddings: DataFrame, every: int = 20, k: int = 20, share: float = 0.5,
                       centroids: int = 64, sample: int = 20_000) -> DataFrame:
    """(query_id, rank, vec_id, score): the largest inner products found for each query.

    Queries are the rows (vec_id, embedding) whose id ``every`` divides; all other
    rows are candidates, fewer than ``k`` if there are no more. Every vector is
    indexed; only the codebooks are fitted on up to ``sample`` of them. See
    ``usable_vectors`` for the rows that take no part.
    """
    rows = usable_vectors(embeddings, allow_zero=False)
    fitted = matrix(rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample)
                    .select("vector").toArrow().column("vector"))
    half = fitted.shape[1] // 2 if fitted.size else 0
    books = [codebook(part, centroids) if fitted.size else np.zeros((1, 0))
             for part in (fitted[:, :half], fitted[:, half:])]
    width = len(books[1])

    def index(batch: pa.RecordBatch) -> pa.RecordBatch:
        points = matrix(batch.column("vector"))
        cells = nearest(points[:, :half], books[0]) * width + nearest(points[:, half:], books[1])
        return batch.append_column("cell", pa.array(cells.astype(np.int32)))
    entries = map_batches(rows, index, extended(rows, cell="int"))
    counts = np.zeros(len(books[0]) * width, np.int64)
    for row in entries.groupBy("cell").count().collect():  # at most centroids ** 2 rows
        counts[row["cell"]] = row["count"]
    wanted = max(k + 1, int(np.ceil(share * counts.sum())))

    blocks = -(-int(counts.sum()) // vectors.BLOCK) or 1
    ends = np.cumsum(counts)
    starts = ends - counts

    def place(batch: pa.RecordBatch) -> pa.RecordBatch:
        # Rows of a cell spread over the places from its start on, so a large one spans blocks.
        cells, spread = batch.column("cell").to_numpy(), batch.column("spread").to_numpy()
        block = (starts[cells] + spread % counts[cells]) // vectors.BLOCK
        return batch.append_column("block", pa.array(block.astype(np.int32)))
    spread = entries.withColumn("spread", F.pmod(F.xxhash64("vec_id"), F.lit(2 ** 62)))
    placed = map_batches(spread, place, extended(spread, block="int")).drop("spread")

    def visit(batch: pa.RecordBatch) -> pa.RecordBatch:
        points = matrix(batch.column("vector"))
        near = zip(-points[:, :half] @ books[0].T, -points[:, half:] @ books[1].T, strict=True)
        seen, reached = [], []
        for first, second in near:
            cells = visited_cells(first, second, counts.reshape(-1, width), wanted).ravel()
            seen.append(np.packbits(cells).tobytes())
            held = np.flatnonzero(cells & (counts > 0))
            steps = np.zeros(blocks + 1, int)  # +1 where a cell's blocks begin, -1 after they end
            np.add.at(steps, starts[held] // vectors.BLOCK, 1)
            np.add.at(steps, (ends[held] - 1) // vectors.BLOCK + 1, -1)
            reached.append(np.flatnonzero(np.cumsum(steps)).astype(np.int32))
        return (batch.append_column("visited", pa.array(seen, pa.binary()))
                .append_column("blocks", pa.array(reached, pa.list_(pa.int32()))))
    queries = rows.where(F.col("vec_id") % every == 0)
    queries = map_batches(queries, visit, extended(queries, visited="binary", blocks="array<int>"))

    def prepare(block: pa.Table) -> Callable[[pa.RecordBatch], list]:
        points, cells = matrix(block.column("vector")), block.column("cell").to_numpy()

        def rank(asked: pa.RecordBatch) -> list[tuple[np.ndarray, np.ndarray]]:
            found = []
            for vector, visited in zip(matrix(asked.column("vector")), asked.column("visited"), strict=True):
                places = np.flatnonzero(np.unpackbits(np.frombuffer(visited.as_py(), np.uint8))[cells])
                found.append((places, points[places] @ vector))
            return found
        return rank
    return vectors.search_blocks(placed, queries, blocks, k, "double", prepare)
