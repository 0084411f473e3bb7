"""Exact search for the highest inner products, in metric trees with best-first visits.

Vectors are whole numbers. One more component gives all of them the same length,
after which the highest inner product with a query is the smallest Euclidean distance, and the triangle
inequality holds. The vectors are dealt evenly into trees. A tree's pages hold neighbouring vectors:
each has a centre, a covering radius and its members' distances to the centre. Those stored distances bound
the distance of any query to a page or a member, so most are ruled out without computing theirs.

Queries are searched in blocks, each block in each tree, and the trees' best are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeforge.llm.work_tables import write_table

TREE_VECTORS = 16_384
BLOCK_QUERIES = 4_096
PAGE_VECTORS = 128
LOWEST, NO_ID = -(2**63 - 1), 2**63 - 1  # stand for "none yet"
SLACK = 1e-6  # relative rounding error allowed for in the bounds


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(-1, size) if isinstance(column, pa.ChunkedArray) else column.flatten().to_numpy().reshape(-1, size)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * (a @ b.T), 0))


def _lifted(vectors: np.ndarray, norm: float) -> np.ndarray:
    """The vectors with the component that gives all the squared length ``norm``."""
    vectors = vectors.astype(np.float64)
    return np.column_stack([vectors, np.sqrt(np.maximum(norm - (vectors * vectors).sum(1), 0))])


def pages(lifted: np.ndarray) -> list[np.ndarray]:
    """Positions of the vectors, in pages of near ones; the first of each page is its centre."""
    waiting, done = [np.arange(len(lifted))], []
    while waiting:
        at = waiting.pop()
        if len(at) <= PAGE_VECTORS:
            done.append(at)
            continue
        centres = at[np.linspace(0, len(at) - 1, min(32, 1 + len(at) // (PAGE_VECTORS // 2))).astype(np.int64)]
        nearest = np.argmin(_distances(lifted[at], lifted[centres]), axis=1)
        groups = [at[nearest == k] for k in range(len(centres))]
        groups = [g for g in groups if len(g)]
        # Equal vectors can't be told apart by distance; they are cut into pages as they come.
        waiting += np.array_split(at, 2) if len(groups) == 1 else groups
    return done


def _build(size: int):
    """A tree as rows: its pages, each with centre, radius and members in order of their distance to the centre."""

    def run(key, table):
        ids, vectors = table.column("vec_id").to_numpy(), _matrix(table.column("v"), size)
        norm = float(table.column("norm")[0].as_py())
        lifted = _lifted(vectors, norm)
        rows = []
        for at in pages(lifted):
            reach = _distances(lifted[at], lifted[at[:1]])[:, 0]
            order = np.argsort(reach, kind="stable")
            at, reach = at[order], reach[order]
            rows.append((key[0].as_py(), ids[at].tolist(), vectors[at].reshape(-1).tolist(), reach.tolist(), lifted[at[0]].tolist()))
        return pa.Table.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()),
                                                                               pa.list_(pa.float64()), pa.list_(pa.float64())])],
                                    ["tree", "ids", "members", "reach", "centre"])

    return run


class Best:
    """The ``k`` best (score, id) of each query so far."""

    def __init__(self, queries: int, k: int):
        self.scores, self.ids = np.full((queries, k), LOWEST), np.full((queries, k), NO_ID)

    def add(self, at: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        k = self.scores.shape[1]
        scores = np.concatenate([self.scores[at], scores], axis=1)
        ids = np.concatenate([self.ids[at], ids], axis=1)
        order = np.lexsort((ids, -scores), axis=1)[:, :k]
        self.scores[at], self.ids[at] = np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def search(tree: list[dict], queries: np.ndarray, query_ids: np.ndarray, norm: float, k: int) -> Best:
    """Visit each query's pages from the nearest on, until no page can hold a better vector."""
    best = Best(len(queries), k)
    exact = queries.astype(np.float64)
    point = np.column_stack([exact, np.zeros(len(exact))])
    squares = (exact * exact).sum(1)
    to_centre = _distances(point, np.array([p["centre"] for p in tree]))
    bound = to_centre - np.array([p["reach"][-1] for p in tree])
    turns = np.argsort(bound, axis=1, kind="stable")

    def limit(at):
        """Largest distance that still matters: that of the k-th best, with some slack."""
        lowest = best.scores[at, -1]
        far = np.sqrt(np.maximum(squares[at] + norm - 2.0 * np.where(lowest == LOWEST, 0, lowest), 0)) * (1 + SLACK) + SLACK
        return np.where(lowest == LOWEST, np.inf, far)

    active = np.arange(len(queries))
    for turn in range(len(tree)):
        page_of = turns[active, turn]
        open_still = bound[active, page_of] <= limit(active)
        active, page_of = active[open_still], page_of[open_still]
        for number in np.unique(page_of).tolist():
            at, page = active[page_of == number], tree[number]
            # A member's distance is at least the difference of the two distances to the centre.
            low, high = to_centre[at, number] - limit(at), to_centre[at, number] + limit(at)
            a, b = np.searchsorted(page["reach"], low.min()), np.searchsorted(page["reach"], high.max(), "right")
            if a == b:
                continue
            ids, members = page["ids"][a:b], page["members"][a:b]
            scores = np.rint(exact[at] @ members.T).astype(np.int64)
            own = ids == query_ids[at][:, None]
            best.add(at, np.where(own, LOWEST, scores), np.where(own, NO_ID, ids))
    return best


def _search(size: int, k: int):
    def run(key, pages_table, queries_table):
        out = [[], [], []]
        if pages_table.num_rows and queries_table.num_rows:
            norm = float(queries_table.column("norm")[0].as_py())
            tree = [{"ids": np.array(r["ids"]), "members": np.array(r["members"], np.float64).reshape(-1, size),
                     "reach": np.array(r["reach"]), "centre": r["centre"]} for r in pages_table.to_pylist()]
            ids = queries_table.column("vec_id").to_numpy()
            best = search(tree, _matrix(queries_table.column("v"), size), ids, norm, k)
            held = best.ids != NO_ID
            out = [np.repeat(ids, held.sum(1)), best.ids[held], best.scores[held]]
        return pa.Table.from_arrays([pa.array(x, pa.int64()) for x in out], ["query_id", "vec_id", "score"])

    return run


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` highest inner products among ``vectors``.

    Both take (vec_id, v array<long>). Ties go to the smaller id. A vector with
    the query's own id is no candidate. Vectors with a null id or component, or null themselves, take no part;
    shorter vectors count as filled up with zeros. Repeated rows of ``vectors`` are separate
    candidates; repeated queries are answered once. No vectors or no queries give no rows.
    """
    whole = "vec_id is not null and v is not null and not exists(v, x -> x is null)"
    vectors, queries = vectors.where(whole).select("vec_id", "v"), queries.where(whole).select("vec_id", "v").dropDuplicates(["vec_id"])
    square = F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    n, size, norm = vectors.agg(F.count("*"), F.max(F.size("v")), F.max(square)).first()
    asked, longest = queries.agg(F.count("*"), F.max(F.size("v"))).first()
    size = max(size or 0, longest or 0, 1)
    trees, blocks = -(-n // TREE_VECTORS) or 1, -(-asked // BLOCK_QUERIES) or 1

    def even(df: DataFrame) -> DataFrame:
        filled = F.concat("v", F.array_repeat(F.lit(0).cast("long"), F.lit(size) - F.size("v")))
        return df.select("vec_id", filled.alias("v"), F.lit(norm or 0.0).alias("norm"))

    number = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("long")
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))
    index = write_table(even(vectors).withColumn("tree", number(trees)).groupBy("tree").applyInArrow(
        _build(size), "tree long, ids array<long>, members array<long>, reach array<double>, centre array<double>"), "metric-trees")
    found = (index.withColumn("block", every(blocks)).groupBy("tree", "block")
             .cogroup(even(queries).withColumn("block", number(blocks)).withColumn("tree", every(trees)).groupBy("tree", "block"))
             .applyInArrow(_search(size, k), "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def whole_numbers(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """(vec_id, v) with each component x as floor(scale * x); vectors with a null or non-finite component go."""
    finite = "embedding is not null and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))"
    return embeddings.where(finite).select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("v"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 closest vectors of every twentieth embedding."""
    vectors = whole_numbers(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    return top_inner_products(vectors, vectors.where("vec_id % 20 = 0"))
