"""Exact top-k inner-product search with M-trees.

Vectors are spread over shards, and each shard is indexed by an M-tree: pages
of entries with a covering radius and the distance to their parent. A search
opens pages best first and stops when no page can hold a better vector; the
stored distances rule entries out by the triangle inequality before their own
distance is computed.

One more coordinate gives all vectors of a shard the same length. The nearest
vector then is the one with the largest inner product.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.storage import stored

PAGE, FANOUT = 64, 16


@dataclass
class Page:
    """Entries' centres, radii and distances to this page's own centre.

    ``children`` are pages; a leaf has none, and its entries are vectors.
    """

    centres: np.ndarray
    radii: np.ndarray
    from_parent: np.ndarray
    ids: np.ndarray | None = None
    children: list[Page] | None = None


def _distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, ((points - centre) ** 2).sum(axis=1)))


class MTree:
    """M-tree over integer vectors, loaded in bulk."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        points = vectors.astype(np.float64)
        lengths = (points**2).sum(axis=1)
        self.length = float(lengths.max())
        points = np.hstack([points, np.sqrt(self.length - lengths)[:, None]])
        order = np.argsort(ids, kind="stable")
        self._random = np.random.default_rng(0)
        self.root = self._load(ids[order], points[order], points[order[0]])

    def _load(self, ids: np.ndarray, points: np.ndarray, centre: np.ndarray) -> Page:
        away = _distances(points, centre)
        if len(ids) <= PAGE:
            return Page(points, np.zeros(len(ids)), away, ids=ids)
        seeds = points[self._random.choice(len(ids), FANOUT, replace=False)]
        nearest = ((seeds**2).sum(axis=1) - 2 * points @ seeds.T).argmin(axis=1)
        groups = [np.flatnonzero(nearest == k) for k in range(FANOUT)]
        if max(map(len, groups)) > 0.9 * len(ids):  # many equal vectors: split by id
            groups = np.array_split(np.arange(len(ids)), FANOUT)
        parts = [(g, points[g[len(g) // 2]] if nearest[g[0]] != nearest[g[-1]] else seeds[nearest[g[0]]]) for g in groups if len(g)]
        centres = np.array([c for _, c in parts])
        radii = np.array([_distances(points[g], c).max() for g, c in parts])
        return Page(centres, radii, _distances(centres, centre), children=[self._load(ids[g], points[g], c) for g, c in parts])

    def search(self, query: np.ndarray, own_id: int, k: int) -> list[tuple[int, int]]:
        """The k largest (inner product, vec_id), ties to smaller ids, without ``own_id``."""
        target = np.append(query.astype(np.float64), 0.0)
        scale = float(target @ target) + self.length
        slack = 1e-7 * max(1.0, np.sqrt(scale))  # rounding of distances never hides a vector
        best: list[tuple[int, int]] = []  # (score, -vec_id), a heap
        reach = np.inf  # distance of the k-th best
        pages = [(0.0, 0, self.root, None)]
        opened = 0
        while pages and pages[0][0] <= reach + slack:
            _, _, page, to_centre = heapq.heappop(pages)
            near = np.arange(len(page.centres))
            if to_centre is not None:
                near = np.flatnonzero(np.abs(to_centre - page.from_parent) - page.radii <= reach + slack)
            if page.children is None:
                products = np.rint(page.centres[near, :-1] @ target[:-1]).astype(np.int64)
                order = np.lexsort((page.ids[near], -products))
                for n in order.tolist():
                    if (vec_id := int(page.ids[near[n]])) == own_id:
                        continue
                    entry = (int(products[n]), -vec_id)
                    if len(best) < k:
                        heapq.heappush(best, entry)
                    elif entry > best[0]:
                        heapq.heapreplace(best, entry)
                    else:
                        break
                if len(best) == k:
                    reach = np.sqrt(max(0.0, scale - 2.0 * best[0][0]))
            else:
                away = _distances(page.centres[near], target)
                for n, distance in zip(near.tolist(), away.tolist()):
                    if (least := max(0.0, distance - page.radii[n])) <= reach + slack:
                        opened += 1
                        heapq.heappush(pages, (least, opened, page.children[n], distance))
        return [(score, -negative) for score, negative in sorted(best, reverse=True)]


def whole_steps(vector: Column, scale: int) -> Column:
    """floor(scale * x) of each component, or null if the vector or a component is null or not finite."""
    finite = F.forall(vector, lambda x: F.coalesce(x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("long")))


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 5, shard_rows: int = 8192, block_rows: int = 256) -> DataFrame:
    """Each query's k best vectors: query_id, rank, vec_id, score.

    Both inputs have vec_id and vector (array of long); a row where either is
    null takes no part, and other columns are ignored. The score is the exact
    inner product; ties go to the smaller vec_id. A query never finds rows of
    its own vec_id. Rows that repeat a vec_id are each found; a query given
    more than once counts once, with its smallest vector. Only vectors with
    as many components as the query are compared. Products must stay below
    2^53 to be exact.

    Queries meet the shards in blocks, and each shard returns at most k rows
    for a query.
    """

    def clean(df: DataFrame) -> DataFrame:
        return df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")).dropna().withColumn("size", F.size("vector"))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, size, ids, flat in zip(*(c.to_pylist() if c.type != pa.list_(pa.int64()) else c for c in batch.columns)):
                ids = ids.values.to_numpy()
                tree = MTree(ids, flat.values.to_numpy().reshape(len(ids), size))
                yield pa.RecordBatch.from_arrays([pa.array([shard], pa.int32()), pa.array([size], pa.int32()), pa.array([pickle.dumps(tree)], pa.binary())], names=["shard", "size", "tree"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, ids, flat, data in zip(*(batch.column(c) for c in ("size", "ids", "vectors", "tree"))):
                tree = pickle.loads(data.as_py())  # written by build() above
                asked = flat.values.to_numpy().reshape(-1, size.as_py())
                found = [(q, v, s) for q, x in zip(ids.as_py(), asked) for s, v in tree.search(x, q, k)]
                columns = list(zip(*found)) or [(), (), ()]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])

    def gathered(df: DataFrame, *keys: str) -> DataFrame:
        rows = df.groupBy(*keys).agg(F.collect_list(F.struct("vec_id", "vector")).alias("rows"))
        return rows.select(*keys, F.col("rows.vec_id").alias("ids"), F.flatten("rows.vector").alias("vectors"))

    rows = stored(clean(vectors).where("size > 0"), "vectors")
    shards = max(1, -(-rows.count() // shard_rows))
    dealt = rows.withColumn("shard", (F.monotonically_increasing_id() % shards).cast("int"))
    trees = stored(gathered(dealt, "shard", "size").mapInArrow(build, "shard int, size int, tree binary"), "trees")

    asked = stored(clean(queries).where("size > 0").groupBy("vec_id").agg(F.min(F.struct("vector", "size")).alias("q")).select("vec_id", "q.*"), "queries")
    blocks = max(1, -(-asked.count() // block_rows))
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block")
    sent = stored(gathered(asked.select("*", block), "block", "size"), "blocks")
    # Every block meets every shard: tasks read both from storage, and neither side is copied or broadcast.
    met = trees.join(sent.hint("shuffle_replicate_nl"), "size")
    found = met.mapInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", F.col("rank").cast("int"), "vec_id", "score")
