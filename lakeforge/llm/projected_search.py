"""Approximate search for the highest inner products, over a few random projections of the vectors.

One more component gives all vectors the same length, after which the highest inner product with a query is the
smallest Euclidean distance. Each vector is then projected on ``DIMENSIONS`` normally distributed directions. The
squared distance of two projections, divided by the squared distance of the vectors, follows a chi-square distribution.

The projections lie in a kd-tree: its upper levels, fitted to a bounded sample, deal all vectors into cells, and each cell
is cut into pages. A query reads pages from the nearest projection on and computes the true inner products of
their vectors. It stops once a vector as near as the worst one it holds would, with probability
``CONFIDENCE``, have had a projection nearer than the next page.

Equal vectors are searched as one. A query starts with its own cell; what it finds there settles which other cells it visits.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeforge.llm.work_tables import write_table

DIMENSIONS = 8  # even, so that the chi-square distribution has a finite sum
CONFIDENCE = 0.95
CELL_VECTORS = 16_384
PAGE_VECTORS = 128
SAMPLE = 65_536  # projections that the upper levels of the tree are fitted to
MOST_LEVELS = 12


def chi_square(x: float, dimensions: int = DIMENSIONS) -> float:
    """Probability that a sum of so many squared normal numbers is below ``x``."""
    return 1 - math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(dimensions // 2))


def chi_square_limit(confidence: float, dimensions: int = DIMENSIONS) -> float:
    """The value that such a sum stays below with probability ``confidence``."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square(middle, dimensions) < confidence else (low, middle)
    return high


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1)


class Planes:
    """The upper levels of the kd-tree: at each node, the component to compare and the value that parts its points."""

    def __init__(self, sample: np.ndarray, levels: int):
        self.levels = levels
        self.axis, self.value = np.zeros((1 << levels) - 1, np.int64), np.zeros((1 << levels) - 1)
        held = {0: sample}
        for node in range(len(self.axis)):
            points = held.pop(node)
            if len(points):
                self.axis[node] = np.argmax(np.ptp(points, axis=0))
                self.value[node] = np.median(points[:, self.axis[node]])
            right = points[:, self.axis[node]] > self.value[node]
            held[2 * node + 1], held[2 * node + 2] = points[~right], points[right]

    def cells(self, points: np.ndarray) -> np.ndarray:
        node = np.zeros(len(points), np.int64)
        for _ in range(self.levels):
            node = 2 * node + 1 + (points[np.arange(len(points)), self.axis[node]] > self.value[node])
        return node - len(self.axis)


def _project(directions: np.ndarray, square: float, is_query: bool):
    """Projections of the vectors, after the component that gives all of them the squared length ``square``."""

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                v = _matrix(batch.column("v"))
                extra = np.zeros(len(v)) if is_query else np.sqrt(np.maximum(square - (v * v).sum(1), 0))
                points = np.column_stack([v, extra]) @ directions
                lists = pa.FixedSizeListArray.from_arrays(pa.array(points.reshape(-1)), points.shape[1]).cast(pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([batch.column("ids"), batch.column("v"), lists], ["ids", "v", "point"])

    return run


def _place(planes: Planes):
    def run(batches):
        for batch in batches:
            if batch.num_rows:
                yield batch.append_column("cell", pa.array(planes.cells(_matrix(batch.column("point"))), pa.int64()))

    return run


def pages(points: np.ndarray) -> list[np.ndarray]:
    """Positions of the points in the pages of a kd-tree: halved along the widest component until they fit."""
    waiting, done = [np.arange(len(points))], []
    while waiting:
        at = waiting.pop()
        if len(at) <= PAGE_VECTORS:
            done.append(at)
            continue
        axis = np.argmax(np.ptp(points[at], axis=0))
        waiting += np.array_split(at[np.argsort(points[at, axis], kind="stable")], 2)
    return done


def box_distances(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance of each point to each box."""
    out = np.zeros((len(points), len(low)))
    for k in range(points.shape[1]):
        p = points[:, k, None]
        out += np.maximum(np.maximum(low[:, k] - p, p - high[:, k]), 0) ** 2
    return out


def search(vectors: np.ndarray, points: np.ndarray, queries: np.ndarray, query_points: np.ndarray, worst: np.ndarray,
           square: float, k: int, limit: float) -> tuple[np.ndarray, np.ndarray]:
    """(positions, scores) of up to ``k`` vectors for each query, whose scores so far end with ``worst``; position -1 where none."""
    cut = pages(points)
    apart = box_distances(query_points, np.array([points[at].min(0) for at in cut]), np.array([points[at].max(0) for at in cut]))
    turns = np.argsort(apart, axis=1, kind="stable")
    squares = (queries * queries).sum(1) + square
    held, scores = np.full((len(queries), k), -1), np.full((len(queries), k), -np.inf)
    active = np.arange(len(queries))
    for turn in range(len(cut)):
        page_of = turns[active, turn]
        needed = np.maximum(worst[active], scores[active, -1])
        # The stopping test. An infinitely low score keeps the search going.
        near = apart[active, page_of] <= limit * np.maximum(squares[active] - 2 * needed, 0) * (1 + 1e-9) + 1e-9
        active, page_of = active[near], page_of[near]
        for number in np.unique(page_of).tolist():
            at, members = active[page_of == number], cut[number]
            found = np.concatenate([scores[at], queries[at] @ vectors[members].T], axis=1)
            places = np.concatenate([held[at], np.broadcast_to(members, (len(at), len(members)))], axis=1)
            best = np.argsort(-found, axis=1, kind="stable")[:, :k]
            scores[at], held[at] = np.take_along_axis(found, best, 1), np.take_along_axis(places, best, 1)
    return held, scores


def _visit(square: float, k: int, limit: float):
    def run(key, index, asked):
        out = [pa.array([], pa.int64()), pa.array([], pa.list_(pa.int64())), pa.array([], pa.float64())]
        if index.num_rows and asked.num_rows:
            vectors, queries = _matrix(index.column("v")), _matrix(asked.column("v"))
            held, _ = search(vectors, _matrix(index.column("point")), queries, _matrix(asked.column("point")),
                             asked.column("worst").to_numpy(), square, k, limit)
            query, place = np.nonzero(held >= 0)
            found = held[query, place]
            # Added up one component after the other, so that a pair has the same score wherever it is computed.
            scores = np.zeros(len(query))
            for part in range(vectors.shape[1]):
                scores += queries[query, part] * vectors[found, part]
            out = [asked.column("query").take(pa.array(query)).combine_chunks(), index.column("ids").take(pa.array(found)).combine_chunks(), pa.array(scores)]
        return pa.Table.from_arrays(out, ["query", "ids", "score"])

    return run


FOUND = "query long, ids array<long>, score double"


def near_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 20, *, confidence: float = CONFIDENCE, seed: int = 0) -> DataFrame:
    """(query_id, rank, vec_id, score): about the ``k`` highest inner products of each query among ``vectors``.

    Both take (vec_id, v array<double>). Scores are exact; each of the true ``k`` best is missed with a probability of at most
    1 - ``confidence``. Ties go to the smaller id, and a vector with the query's own id is no candidate. Vectors that are null,
    all zero, or hold a null or non-finite component take no part, nor do those without an id. Shorter vectors count as filled up with zeros.
    Repeated rows of ``vectors`` count once, as do repeated queries. No vectors or no queries give no rows.
    """
    whole = "vec_id is not null and v is not null and exists(v, x -> x != 0) and not exists(v, x -> x is null or isnan(x) or abs(x) = double('infinity'))"
    vectors, queries = (df.where(whole).select("vec_id", "v").dropDuplicates() for df in (vectors, queries))
    square_of = F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x)
    n, size, square = vectors.agg(F.count("*"), F.max(F.size("v")), F.max(square_of)).first()
    size = max(size or 0, queries.agg(F.max(F.size("v"))).first()[0] or 0, 1)
    # A zero of either sign is the same component.
    filled = F.transform(F.concat("v", F.array_repeat(F.lit(0.0), F.lit(size) - F.size("v"))), lambda x: x + F.lit(0.0))
    vectors, queries = (df.select("vec_id", filled.alias("v")) for df in (vectors, queries))

    # Of equal vectors, only the k + 1 smallest ids can be among a query's best: k, and its own.
    by_vector = Window.partitionBy("v").orderBy("vec_id")
    classes = (vectors.withColumn("copy", F.row_number().over(by_vector)).where(F.col("copy") <= k + 1)
               .groupBy("v").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")).select("ids", "v"))
    directions = np.random.default_rng(seed).standard_normal((size + 1, DIMENSIONS))
    schema = "ids array<long>, v array<double>, point array<double>"
    projected = write_table(classes.mapInArrow(_project(directions, square or 0.0, False), schema), "projections")
    asked_by = queries.withColumn("query", F.min("vec_id").over(Window.partitionBy("v")))
    same = write_table(asked_by.select("vec_id", "query", F.when(F.col("vec_id") == F.col("query"), F.col("v")).alias("v")), "projected-queries")
    asked = same.where("v is not null").select(F.array("query").alias("ids"), "v").mapInArrow(_project(directions, square or 0.0, True), schema)

    sample = projected.select("point").sample(min(1.0, SAMPLE / max(1, n)), seed).limit(2 * SAMPLE).toPandas()["point"]
    levels = min(MOST_LEVELS, max(0, math.ceil(math.log2(max(1, n / CELL_VECTORS)))))
    planes = Planes(np.array(sample.tolist()).reshape(-1, DIMENSIONS), levels)
    placed = projected.mapInArrow(_place(planes), schema + ", cell long")
    ends = [f(F.col("point")[k]).alias(f"{name}{k}") for name, f in (("low", F.min), ("high", F.max)) for k in range(DIMENSIONS)]
    boxes = placed.groupBy("cell").agg(F.count("*").alias("n"), *ends).orderBy("cell").toPandas()  # at most 2**MOST_LEVELS rows
    low, high = (boxes[[f"{name}{k}" for k in range(DIMENSIONS)]].to_numpy(float) for name in ("low", "high"))
    # A cell that is too full for one task is dealt out evenly.
    parts = {int(cell): -(-int(count) // (2 * CELL_VECTORS)) for cell, count in zip(boxes["cell"], boxes["n"])}
    limit = chi_square_limit(confidence)

    def route(first_visit: bool):
        """The cells that a query visits: its nearest one at first, then all others that pass the test."""
        def run(batches):
            for batch in batches:
                if not batch.num_rows or not len(low):
                    continue
                v, points, worst = _matrix(batch.column("v")), _matrix(batch.column("point")), batch.column("worst").to_numpy()
                apart = box_distances(points, low, high)
                home = np.arange(len(low)) == np.argmin(apart, axis=1)[:, None]
                reach = limit * np.maximum((v * v).sum(1) + square - 2 * worst, 0) * (1 + 1e-9) + 1e-9
                row, cell = np.nonzero(home if first_visit else ~home & (apart <= reach[:, None]))
                cells = boxes["cell"].to_numpy()
                pieces = np.array([parts[c] for c in cells.tolist()])[cell]
                row, cell = np.repeat(row, pieces), np.repeat(cell, pieces)
                part = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                block = cells[np.argmin(apart, axis=1)][row]
                yield pa.RecordBatch.from_arrays([*(batch.column(c).take(pa.array(row)) for c in ("query", "v", "point", "worst")),
                                                  pa.array(cells[cell]), pa.array(part), pa.array(block)],
                                                 ["query", "v", "point", "worst", "cell", "part", "block"])
        return run

    count = F.element_at(F.create_map(*[F.lit(x) for c, m in parts.items() for x in (c, m)]), F.col("cell")) if parts else F.lit(1)
    placed = placed.withColumn("part", F.pmod(F.xxhash64("v"), count).cast("long"))

    def visit(asked: DataFrame, first_visit: bool) -> DataFrame:
        """Search each query in its cells; queries of one home cell form a block, which visits a cell together."""
        routed = asked.mapInArrow(route(first_visit), "query long, v array<double>, point array<double>, worst double, cell long, part long, block long")
        pairs = routed.select("cell", "part", F.col("block").alias("visitors")).distinct()
        return (placed.join(pairs, ["cell", "part"]).groupBy("cell", "part", "visitors").cogroup(routed.groupBy("cell", "part", "block"))
                .applyInArrow(_visit(square or 0.0, k + 1, limit), FOUND))

    asked = asked.select(F.col("ids")[0].alias("query"), "v", "point")
    at_home = write_table(visit(asked.withColumn("worst", F.lit(float("-inf"))), True), "near-at-home")
    by_score = Window.partitionBy("query").orderBy(F.desc("score"))
    worst = (at_home.withColumn("place", F.row_number().over(by_score)).where(F.col("place") == k + 1)
             .select("query", F.col("score").alias("worst")))
    elsewhere = visit(asked.join(worst, "query", "left").fillna({"worst": float("-inf")}), False)

    # Each distinct query keeps k + 1 rows, one of which may be its own.
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    found = (at_home.unionByName(elsewhere).select("query", "score", F.explode("ids").alias("vec_id"))
             .withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1))
    answers = (same.select(F.col("vec_id").alias("query_id"), "query").join(found, "query").where("vec_id != query_id")
               .withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy("place"))))
    return answers.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def similar_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """About the 20 nearest vectors of every twentieth embedding."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", F.col("embedding").cast("array<double>").alias("v"))
    return near_inner_products(vectors, vectors.where("vec_id % 20 = 0"))
