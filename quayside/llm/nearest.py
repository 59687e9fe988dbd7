"""Approximate nearest neighbours from a forest of random-projection trees.

The trees are fitted on a bounded sample and split it at the median of random projections. Every
vector is then sent down every tree to its leaf. A query searches all trees through one priority
queue that always opens the branch whose boundary lies nearest, until near vectors are unlikely behind
the next one or the opened leaves hold enough vectors. All vectors of these leaves are ranked by their
exact distance.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.session import materialize

SAMPLE_ROWS = 40_000
"""Most vectors, about, that the trees are fitted on. Raise it with the table to keep leaves small."""
TREES = 12
LEAF_ROWS = 64
"""Sampled vectors per leaf, at most."""
SEARCH_ROWS = 30_000
"""Sampled vectors that the leaves opened for a query hold together, over all trees.

Vectors without any clusters are the hardest to find. In 64 dimensions this finds about 96% of their ten
nearest with a full sample, and more on smaller tables and on tables larger than the sample.
"""
SPREADS = 1.0
"""How far behind a boundary neighbours are looked for.

Along a random direction, a neighbour at distance r in d dimensions lies about r / sqrt(d) away from the
query. Branches beyond so many times that distance are left closed. A neighbour missed in one tree by this
is mostly found in another.
"""
QUERIES_PER_TASK = 100
_CELLS = 1 << 22
"""Most numbers in the array of differences that a leaf's distances are computed from, if one query allows."""


@dataclass
class Tree:
    """Inner node i splits at ``cuts[i]`` along ``normals[i]``; negative children are leaves -1, -2, ..."""

    normals: np.ndarray
    cuts: np.ndarray
    children: np.ndarray
    members: list[np.ndarray]
    """Sampled vectors of each leaf, by their rows in the sample."""

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf number of each vector."""
        found = np.zeros(len(vectors), np.int32)
        waiting = [(0 if len(self.cuts) else -1, np.arange(len(vectors)))]
        while waiting:
            node, rows = waiting.pop()
            if node < 0:
                found[rows] = -node - 1
            elif len(rows):
                right = vectors[rows] @ self.normals[node] >= self.cuts[node]
                waiting += [(self.children[node, 0], rows[~right]), (self.children[node, 1], rows[right])]
        return found


@dataclass
class Forest:
    sample: np.ndarray
    trees: list[Tree]


def grow_tree(sample: np.ndarray, leaf_rows: int, seed: int) -> Tree:
    """Split ``sample`` at medians of random projections until leaves hold at most ``leaf_rows``."""
    draw = np.random.default_rng(seed)
    normals, cuts, children, members = [], [], [], []
    waiting = [(np.arange(len(sample)), -1, 0)]
    while waiting:
        rows, parent, side = waiting.pop()
        node = None
        if len(rows) > leaf_rows:
            normal = draw.standard_normal(sample.shape[1])
            normal /= np.linalg.norm(normal)
            along = sample[rows] @ normal
            cut = np.median(along)
            right = along >= cut
            if 0 < right.sum() < len(rows):
                node = len(cuts)
                normals.append(normal)
                cuts.append(cut)
                children.append([0, 0])
                waiting += [(rows[~right], node, 0), (rows[right], node, 1)]
        if node is None:
            members.append(rows.astype(np.int32))
            node = -len(members)
        if parent >= 0:
            children[parent][side] = node
    width = sample.shape[1]
    return Tree(np.array(normals).reshape(-1, width), np.array(cuts), np.array(children, np.int32).reshape(-1, 2), members)


def search_forest(forest: Forest, query: np.ndarray, k: int, enough: int = SEARCH_ROWS) -> list[tuple[int, int]]:
    """(tree, leaf) pairs to look at for the ``k`` nearest, nearest boundary first.

    Ends when they hold ``enough`` sampled rows or the next boundary is too far away. How far is too far
    follows from the ``k`` nearest sampled vectors seen so far; in the whole table they can only be nearer.
    """
    trees, sample = forest.trees, forest.sample
    reach = min(1.0, SPREADS / np.sqrt(max(1, len(query))))
    margins = [tree.normals @ query - tree.cuts for tree in trees]
    queue = [(0.0, number, 0 if len(tree.cuts) else -1) for number, tree in enumerate(trees)]
    heapq.heapify(queue)
    seen, best = np.zeros(len(sample), bool), np.full(k, np.inf)
    opened, rows = [], 0
    while queue and rows < enough:
        crossed, number, node = heapq.heappop(queue)
        if crossed > reach * best[-1]:
            break
        while node >= 0:
            margin = margins[number][node]
            near = int(margin >= 0)
            children = trees[number].children[node]
            heapq.heappush(queue, (max(crossed, abs(margin)), number, int(children[1 - near])))
            node = int(children[near])
        opened.append((number, -node - 1))
        members = trees[number].members[-node - 1]
        rows += len(members)
        new = members[~seen[members]]
        seen[new] = True
        distance = np.sqrt(((sample[new] - query) ** 2).sum(axis=1))
        if len(distance) and distance.min() < best[-1]:
            best = np.sort(np.concatenate([best, distance]))[:k]
    return opened


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` (array of double) of the rows that can take part.

    Left out are null ids, null, empty and zero vectors, vectors with null or non-finite components, and
    vectors whose length is not the table's most frequent one.
    """
    rows = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    width = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    return rows.where(F.size("vector") == (width["width"] if width else 0))


def fit_forest(vectors: DataFrame, trees: int = TREES, sample_rows: int = SAMPLE_ROWS) -> Forest:
    """Grow the trees on about ``sample_rows`` of the distinct ``vectors``, chosen by a hash."""
    share = min(1.0, sample_rows / max(1, vectors.count()))
    chosen = vectors.where(F.pmod(F.xxhash64("first_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    rows = chosen.select("first_id", "vector").toPandas().sort_values("first_id")["vector"]
    if rows.empty:
        return Forest(np.empty((0, 1)), [])
    sample = np.stack(rows.to_list())
    return Forest(sample, [grow_tree(sample, LEAF_ROWS, seed) for seed in range(trees)])


def nearest_neighbours(embeddings: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest rows of ``embeddings`` found for each id in ``queries``, itself left out.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the Euclidean distance. Ties go to the
    smaller id. Equal vectors are searched and compared once: of their ids only the smallest k + 1
    can be among the results, so a vector that many rows share stays small.
    """
    rows = materialize(usable_vectors(embeddings), "vectors")
    by_vector = Window.partitionBy("vector").orderBy("vec_id")
    smallest = rows.distinct().withColumn("place", F.row_number().over(by_vector)).where(F.col("place") <= k + 1)
    groups = smallest.groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    groups = materialize(groups.withColumn("first_id", F.col("ids")[0]), "distinct-vectors")
    asked = rows.join(queries.select("vec_id").distinct(), "vec_id", "left_semi").distinct()
    asked = materialize(
        asked.join(groups, "vector").select(F.col("vec_id").alias("query_id"), "first_id", "vector"), "query-vectors"
    )
    forest = rows.sparkSession.sparkContext.broadcast(fit_forest(groups))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            vectors = np.stack(batch["vector"].to_list()) if len(batch) else np.empty((0, 1))
            for number, tree in enumerate(forest.value.trees):
                yield batch.assign(tree=number, leaf=tree.leaves(vectors))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            opened = [search_forest(forest.value, vector, k + 1) for vector in batch["vector"]]
            found = batch.assign(opened=opened).explode("opened")
            pairs = np.array(found.pop("opened").to_list(), np.int32).reshape(-1, 2)
            yield found.assign(tree=pairs[:, 0], leaf=pairs[:, 1])

    def rank(wanted: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(wanted) and len(stored):
            stored = stored.sort_values("first_id")
            matrix, ids = np.stack(stored["vector"].to_list()), stored["first_id"].to_numpy()
            vectors, queries = np.stack(wanted["vector"].to_list()), wanted["query"].to_numpy()
            step = max(1, _CELLS // matrix.size)
            for start in range(0, len(queries), step):
                distance = np.sqrt(((matrix - vectors[start : start + step, None]) ** 2).sum(axis=2))
                best = np.argsort(distance, axis=1, kind="stable")[:, : k + 1]
                columns = {
                    "query": np.repeat(queries[start : start + step], best.shape[1]),
                    "first_id": ids[best].ravel(),
                    "score": np.take_along_axis(distance, best, axis=1).ravel(),
                }
                found.append(pd.DataFrame(columns))
        return pd.concat(found) if found else pd.DataFrame({"query": [], "first_id": [], "score": []})

    placed = groups.select("first_id", "vector").mapInPandas(place, "first_id long, vector array<double>, tree int, leaf int")
    # Queries are few and small, but each takes a search: without a fixed number, one task would get them all.
    tasks = 1 + asked.count() // QUERIES_PER_TASK
    distinct = asked.select(F.col("first_id").alias("query"), "vector").dropDuplicates(["query"]).repartition(tasks)
    probes = distinct.mapInPandas(search, "query long, vector array<double>, tree int, leaf int")
    near = (
        probes.groupBy("tree", "leaf")
        .cogroup(placed.groupBy("tree", "leaf"))
        .applyInPandas(rank, "query long, first_id long, score double")
        .distinct()
    )
    by_query = Window.partitionBy("query").orderBy("score", "first_id")
    near = near.withColumn("place", F.row_number().over(by_query)).where(F.col("place") <= k + 1)
    found = (
        asked.select("query_id", F.col("first_id").alias("query"))
        .join(near.join(groups.select("first_id", "ids"), "first_id"), "query")
        .select("query_id", F.explode("ids").alias("vec_id"), "score")
        .where(F.col("vec_id") != F.col("query_id"))
    )
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(nearest))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
