"""Nearest neighbours by cosine, from one navigable small-world graph per shard."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.llm.work import saved

SHARD_ROWS = 5_000
QUERY_BLOCK = 1_000
LINKS = 16
BUILD_WIDTH = 80
SEARCH_WIDTH = 120
# Similarities that agree to so many decimals are equal but for rounding.
SAME = 13


class SmallWorldGraph:
    """Hierarchical navigable small-world graph over unit vectors.

    ``links[level]`` holds the neighbours of every node in one flat array, -1
    where a node has fewer.  A node's top level is drawn from its number, so
    the graph is the same on each run.
    """

    def __init__(self, vectors: np.ndarray, links: list[np.ndarray] | None = None, top: np.ndarray | None = None):
        self.vectors = vectors
        if links is not None:
            self.links, self.entry = links, int(np.argmax(top))
            return
        draws = np.random.default_rng(7).random(len(vectors))
        self.top = np.minimum((-np.log(1 - draws) / np.log(LINKS)).astype(np.int64), 8)
        # Room for half as many again, so that full lists are cut only now and then.
        self.links = [np.full((len(vectors), LINKS * (1 if level else 2) * 3 // 2), -1, dtype=np.int32)
                      for level in range(int(self.top.max(initial=0)) + 1)]
        self.entry = 0
        for node in range(1, len(vectors)):
            self._insert(node)
        self.entry = int(np.argmax(self.top)) if len(vectors) else 0

    def _search(self, query: np.ndarray, start: list[int], level: int, width: int) -> list[tuple[float, int]]:
        """(similarity, node) of the best found on a level, best first."""
        links, vectors = self.links[level], self.vectors
        seen = np.zeros(len(vectors), dtype=bool)
        seen[start] = True
        best = [(float(vectors[n] @ query), n) for n in start]
        ahead = [(-s, n) for s, n in best]
        heapq.heapify(best)
        heapq.heapify(ahead)
        while ahead:
            s, node = heapq.heappop(ahead)
            if len(best) >= width and -s < best[0][0]:
                break
            near = links[node]
            near = near[near >= 0]
            near = near[~seen[near]]
            if not len(near):
                continue
            seen[near] = True
            for s, n in zip((vectors[near] @ query).tolist(), near.tolist()):
                if len(best) < width:
                    heapq.heappush(best, (s, n))
                elif s > best[0][0]:
                    heapq.heapreplace(best, (s, n))
                else:
                    continue
                heapq.heappush(ahead, (-s, n))
        return sorted(best, reverse=True)

    def _spread(self, nodes: np.ndarray, closeness: np.ndarray, limit: int) -> np.ndarray:
        """Up to ``limit`` nodes, best first, each closer to the new node than
        to those chosen before; then the best of the rest."""
        order = np.argsort(-closeness, kind="stable")
        nodes, closeness = nodes[order], closeness[order]
        if len(nodes) <= limit:
            return nodes
        among = self.vectors[nodes] @ self.vectors[nodes].T
        nearest = np.full(len(nodes), -np.inf, dtype=np.float32)
        chosen, rest = [], []
        for i in range(len(nodes)):
            if nearest[i] < closeness[i]:
                chosen.append(i)
                if len(chosen) == limit:
                    break
                nearest = np.maximum(nearest, among[i])
            else:
                rest.append(i)
        return nodes[(chosen + rest)[:limit]]

    def _insert(self, node: int) -> None:
        query, start = self.vectors[node], [self.entry]
        for level in range(int(self.top[self.entry]), -1, -1):
            if level > self.top[node]:
                start = [self._search(query, start, level, 1)[0][1]]
                continue
            found = self._search(query, start, level, BUILD_WIDTH)
            start = [n for _, n in found]
            links = self.links[level]
            near = self._spread(np.array(start), np.array([s for s, _ in found], dtype=np.float32), LINKS)
            links[node, :len(near)] = near
            for other in near.tolist():
                own = links[other]
                free = np.flatnonzero(own < 0)
                if len(free):
                    own[free[0]] = node
                else:
                    nodes = np.append(own, node)
                    kept = self._spread(nodes, self.vectors[nodes] @ self.vectors[other], len(own) * 2 // 3)
                    own[:len(kept)], own[len(kept):] = kept, -1
        if self.top[node] > self.top[self.entry]:
            self.entry = node

    def nearest(self, query: np.ndarray, width: int) -> list[int]:
        start = [self.entry]
        for level in range(len(self.links) - 1, 0, -1):
            start = [self._search(query, start, level, 1)[0][1]]
        return [n for _, n in self._search(query, start, 0, width)]


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def _build(shard: pd.DataFrame) -> pd.DataFrame:
    """One row per shard: a vector for each direction, the ids and the graph."""
    shard = shard.sort_values("id", kind="stable")
    vectors = np.stack(shard["vector"].to_numpy()).astype(np.float64)
    # Multiples of a vector are equally near, so they are one node too.
    _, first, node = np.unique(np.round(_unit(vectors), 12), axis=0, return_index=True, return_inverse=True)
    distinct = vectors[first]
    shuffled = np.random.default_rng(11).permutation(len(distinct))
    distinct, node = distinct[shuffled], np.argsort(shuffled)[node.ravel()]
    order = np.argsort(node, kind="stable")
    graph = SmallWorldGraph(_unit(distinct).astype(np.float32))
    return pd.DataFrame({
        "dims": [shard["dims"].iloc[0]], "shard": [shard["shard"].iloc[0]], "vectors": [distinct.tobytes()],
        "ids": [shard["id"].to_numpy()[order].astype(np.int64).tobytes()],
        "counts": [np.bincount(node, minlength=len(distinct)).astype(np.int64).tobytes()],
        "top": [graph.top.tobytes()], "links": [[x.tobytes() for x in graph.links]]})


def _search(k: int, width: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                vectors = np.frombuffer(row.vectors).reshape(-1, row.dims)
                ids, counts, top = (np.frombuffer(x, dtype=np.int64) for x in (row.ids, row.counts, row.top))
                ends = np.append(0, np.cumsum(counts))
                unit = _unit(vectors)
                graph = SmallWorldGraph(unit.astype(np.float32), [
                    np.frombuffer(x, dtype=np.int32).reshape(len(vectors), -1) for x in row.links], top)
                out = []
                for query_id, query in zip(row.query_ids, row.queries):
                    query = _unit(np.asarray(query, dtype=np.float64)[None])[0]
                    nodes = np.array(graph.nearest(query.astype(np.float32), width))
                    # Of a node's vectors the smallest ids come first; one may be the query's own.
                    found = [(-round(float(s), SAME), int(i), float(s)) for n, s in zip(nodes, unit[nodes] @ query)
                             for i in ids[ends[n]:min(ends[n + 1], ends[n] + k + 1)] if i != query_id]
                    out += [(query_id, i, s) for _, i, s in heapq.nsmallest(k, found)]
                yield pd.DataFrame(out, columns=["query_id", "vec_id", "score"]).astype(
                    {"query_id": "int64", "vec_id": "int64", "score": "float64"})
    return run


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id",
                       vector_col: str = "embedding", width: int = SEARCH_WIDTH) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` for every row of ``queries``.

    Every vector is indexed: rows are hashed into shards of about SHARD_ROWS,
    each with a graph of its own, and every block of queries is searched in
    every shard.  Vectors of a shard with the same direction are one node.  Similarities are
    worked out again in double precision before the shards' results are merged.

    Returns (query_id, rank, vec_id, score), ties going to the smaller id; a
    query's own id is left out.  Rows without an id, and vectors that are null,
    empty or zero or hold a null or a non-finite value, take no part; vectors
    of different lengths are never compared.
    """
    def usable(df: DataFrame) -> DataFrame:
        x = F.col("vector")
        return (df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
                .where(F.col("id").isNotNull() & F.exists(x, lambda v: v != 0)
                       & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))))
                .withColumn("dims", F.size("vector")))

    rows = usable(vectors)
    shards = max(1, round(rows.count() / SHARD_ROWS))
    built = saved(rows.withColumn("shard", F.pmod(F.xxhash64("id", F.lit(3)), F.lit(shards)))
                  .groupBy("dims", "shard").applyInPandas(
                      _build, "dims int, shard long, vectors binary, ids binary, counts binary, top binary, "
                              "links array<binary>"), "vector-graphs")
    asked = usable(queries)
    blocks = max(1, round(asked.count() / QUERY_BLOCK))
    asked = (asked.withColumn("block", F.pmod(F.xxhash64("id", F.lit(5)), F.lit(blocks))).groupBy("dims", "block")
             .agg(F.collect_list(F.struct("id", "vector")).alias("q"))
             .select("dims", F.col("q.id").alias("query_ids"), F.col("q.vector").alias("queries"),
                     F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard")))
    # Every query block is there once per shard, which size estimates don't see:
    # merged, neither side is ever gathered on the driver to be broadcast.
    found = asked.join(built.hint("merge"), ["dims", "shard"]).mapInPandas(_search(k, width), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc(F.round("score", SAME)), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
