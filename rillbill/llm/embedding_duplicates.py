"""Groups of near-duplicate embeddings, found through navigable small-world graphs.

Vectors are dealt into shards, each with a graph of its own, and every vector searches every shard. Searches that have
links to find are audited against all vectors of the shard, and the beam widens until they miss next to nothing. Links are verified
in double precision. A task sends on a spanning forest of the links it finds, not the links themselves, so large
groups stay cheap.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillbill.llm.hnsw import TOGETHER, Graph
from rillbill.llm.storage import stored
from rillbill.llm.vectors import for_each_block, matrix, usable_vectors
from rillbill.operators.graph import component_labels

#: A shard has about so many vectors, and there are at least LEAST_SHARDS shards, so that their graphs are built side by side.
SHARD_ROWS = 50_000
LEAST_SHARDS = 8
#: Vectors that a task searches a shard for.
BLOCK_ROWS = 25_000
FIRST_BEAM = 16
AUDITS = 256
#: Share of an audited query's links that a beam must find on average.
AUDITED = 0.99
#: Stands for a null among numbers of vectors and links.
NOTHING = np.iinfo(np.int64).min
#: Cosines in single precision are off by less than this.
ROUNDING = 1e-5


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True, initial=1e-300)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def _unite(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Labels after the sets of each pair of members have become one."""
    roots = np.arange(len(labels))
    left, right = labels[left], labels[right]
    while True:
        lower = np.minimum(roots[left], roots[right])
        before = roots.copy()
        np.minimum.at(roots, left, lower)
        np.minimum.at(roots, right, lower)
        np.minimum.at(roots, before[left], lower)
        np.minimum.at(roots, before[right], lower)
        roots = roots[roots]
        if (roots == before).all():
            return roots[labels]


def _others(query: np.ndarray, node: np.ndarray, queries: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs without those of a vector with itself."""
    other = queries[query] != nodes[node]
    return query[other], node[other]


class _Links:
    """Verified links between the vectors of a block and those of a shard."""

    def __init__(self, points: np.ndarray, asked: np.ndarray, graph: Graph, threshold: float):
        self.points, self.asked, self.graph, self.threshold = points, asked, graph, threshold
        self.rough, self.rough_asked = points.astype(np.float32), asked.astype(np.float32)

    def _verified(self, queries: np.ndarray, nodes: np.ndarray, cosines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The pairs whose cosine in double precision reaches the threshold."""
        sure = cosines >= self.threshold + ROUNDING
        close = np.flatnonzero(~sure & (cosines >= self.threshold - ROUNDING))
        sure[close] = (self.asked[queries[close]] * self.points[nodes[close]]).sum(axis=1) >= self.threshold
        return queries[sure], nodes[sure]

    def exact(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All links of some queries, by comparing them with the whole shard."""
        cosines = self.rough_asked[queries] @ self.rough.T
        row, node = np.nonzero(cosines >= self.threshold - ROUNDING)
        return self._verified(queries[row], node, cosines[row, node])

    def searched(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The links of some queries that a search with this beam finds, and which queries have a beam full of links.

        A full beam may hide more links, so none are returned for those queries.
        """
        nodes, cosines = self.graph.search(self.rough_asked[queries], beam)
        full = cosines[:, -1] >= self.threshold - ROUNDING
        row, column = np.nonzero((cosines >= self.threshold - ROUNDING) & ~full[:, None])
        return *self._verified(queries[row], nodes[row, column], cosines[row, column]), full

    def _audits(self) -> _Links:
        """Queries to audit: AUDITS of the block's, and one made for each of AUDITS nodes, which it just links with.

        Links may be rare between a block and a shard. The made queries have one each, and it is of the kind that is
        hardest to find: they lean from their node towards a vector of the block as far as the threshold allows.
        """
        asked, nodes = (rows[np.unique(np.linspace(0, len(rows) - 1, AUDITS).astype(int))] for rows in (self.asked, self.points))
        aside = np.resize(asked[::-1], nodes.shape)
        aside = aside - (aside * nodes).sum(axis=1, keepdims=True) * nodes
        aside /= np.maximum(np.sqrt((aside * aside).sum(axis=1, keepdims=True)), 1e-9)
        cosine = min(self.threshold + ROUNDING, 1.0)
        made = _unit(cosine * nodes + math.sqrt(1 - cosine * cosine) * aside)
        return _Links(self.points, np.concatenate([asked, made]), self.graph, self.threshold)

    def audited_beam(self) -> int:
        """The first beam, doubling from FIRST_BEAM, that finds enough of the links of an audited query on average.

        Queries without links tell nothing, nor do those with a full beam, which are answered by comparing all.
        """
        audits, beam = self._audits(), FIRST_BEAM
        every = np.arange(len(audits.asked))
        links = np.bincount(audits.exact(every)[0], minlength=len(every))
        while beam < len(self.points):
            query, _, full = audits.searched(every, beam)
            telling = (links > 0) & ~full
            shares = np.bincount(query, minlength=len(every))[telling] / links[telling]
            if not len(shares) or shares.mean() >= AUDITED:
                break
            beam *= 2
        return beam


def near_duplicate_vectors(vectors: DataFrame, threshold: float) -> DataFrame:
    """Group vectors that are linked, directly or through others, by a cosine of at least `threshold`.

    `vectors` has `vec_id` and `embedding`. Returns for every input row `vec_id`, `n_links` (other rows linked
    directly), `component_id` (smallest `vec_id` reachable by links, its own included) and `kept`, true where
    the two are equal. Vectors that can't be compared (see `usable_vectors`) link with nothing. Equal vectors are
    searched once. Other columns are ignored.
    """
    usable = stored(usable_vectors(vectors), "vectors")
    distinct = stored(usable.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")),
                      "distinct-vectors")
    n_shards = max(LEAST_SHARDS, math.ceil(distinct.count() / SHARD_ROWS))

    def shard_of(column: str) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(n_shards)).cast("int")

    def build(shard: pa.Table) -> pa.Table:
        links = Graph(_unit(matrix(shard))).links()
        return shard.append_column("place", pa.array(range(len(shard)), pa.int32())).append_column(
            "links", pa.array(links, pa.binary()))

    def search(shard: pa.Table, asked: pa.Table) -> pa.Table:
        """Three kinds of rows: links (`vec_id`, `other`), numbers of links (`vec_id`, `links`) and groups (`vec_id`, `root`)."""
        columns = {name: [np.empty(0, np.int64)] for name in ("vec_id", "other", "links", "root")}

        def add(**given: np.ndarray) -> None:
            for name, each in columns.items():
                each.append(given.get(name, np.full(len(given["vec_id"]), NOTHING)))

        if len(shard) and len(asked):
            shard = shard.sort_by("place")
            nodes, queries = shard["vec_id"].to_numpy(), asked["vec_id"].to_numpy()
            node_copies, query_copies = shard["copies"].to_numpy(), asked["copies"].to_numpy()
            points = _unit(matrix(shard))
            links = _Links(points, _unit(matrix(asked)), Graph.restored(points, shard["links"].to_pylist()), threshold)
            beam = links.audited_beam()
            ids = np.concatenate([queries, nodes])
            labels = np.arange(len(ids))
            for first in range(0, len(queries), TOGETHER):
                some = np.arange(first, min(first + TOGETHER, len(queries)))
                query, node, full = links.searched(some, beam)
                query, node = _others(query, node, queries, nodes)
                labels = _unite(labels, query, len(queries) + node)
                add(vec_id=queries[query], other=nodes[node], links=node_copies[node])
                add(vec_id=nodes[node], other=queries[query], links=query_copies[query])
                query, node = _others(*links.exact(some[full]), queries, nodes)
                labels = _unite(labels, query, len(queries) + node)
                counts = np.zeros(len(queries), np.int64)
                np.add.at(counts, query, node_copies[node])
                add(vec_id=queries[some[full]], links=counts[some[full]])
            grouped = ids[labels] != ids
            add(vec_id=ids[grouped], root=ids[labels][grouped])
        joined = {name: np.concatenate(each) for name, each in columns.items()}
        table = pa.table({name: pa.array(each, mask=each == NOTHING) for name, each in joined.items()})
        return table.append_column("shard", pa.array([shard["shard"][0].as_py() if len(shard) else None] * len(table), pa.int32()))

    shards = distinct.withColumn("shard", shard_of("vec_id"))
    graphs = stored(shards.groupBy("shard").applyInArrow(
        build, "embedding array<double>, vec_id long, copies long, shard int, place int, links binary"), "graphs")
    found = stored(for_each_block(graphs, distinct, n_shards, BLOCK_ROWS, search,
                                  "vec_id long, other long, links long, root long, shard int"), "links")
    labels = component_labels(found.where("root is not null").select(F.col("vec_id").alias("src"), F.col("root").alias("dst")))
    # A link counts for both vectors whichever of them found it, and only once. Where a vector has been compared with a whole
    # shard, its number of links there is known already.
    pairs = found.where("other is not null").dropDuplicates(["vec_id", "other"]).select("vec_id", shard_of("other").alias("shard"), "links")
    whole = found.where("other is null and root is null").select("vec_id", "shard", F.col("links").alias("counted"))
    links = (pairs.withColumn("counted", F.lit(None).cast("long")).unionByName(whole.withColumn("links", F.lit(None).cast("long")))
             .groupBy("vec_id", "shard").agg(F.coalesce(F.max("counted"), F.sum("links")).alias("links"))
             .groupBy("vec_id").agg(F.sum("links").alias("links")))
    groups = (distinct.join(links, "vec_id", "left").join(labels.withColumnRenamed("node", "vec_id"), "vec_id", "left")
              .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "vec_id").alias("component_id")))
    grouped = usable.join(groups, "embedding").select("vec_id", "n_links", "component_id").dropDuplicates(["vec_id"])
    component = F.coalesce("component_id", "vec_id")
    return vectors.select("vec_id").join(grouped, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"))
