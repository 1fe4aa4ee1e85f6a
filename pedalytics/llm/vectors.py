"""Linking near-duplicate embeddings by an exact range join in metric space.

On unit vectors a least cosine is a largest distance. Pivots taken from the data partition the
vectors into cells by the nearest pivot. By the triangle inequality, two vectors in different cells
can only be within that distance if each lies near enough to the boundary between the cells, so
vectors there are copied to the other cell, and no other comparison is needed. Cells of more than
``BLOCK`` vectors are cut into blocks that get copies of each other's vectors.

Every pair is compared in one block only, since copies go to blocks with lower numbers. A task
holds one block and streams the copies past it. It gives out numbers of links and a spanning set of
links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalytics.llm.groups import smallest_reachable, unite
from pedalytics.session import shared_dir

BLOCK = 2048
MAX_PIVOTS = 256


def unit_vectors(values: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1 in double precision."""
    rows = values.astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # else squares of very large or small numbers are lost
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _cells(pivots: dict[int, np.ndarray], reach: float):
    """Function from vectors to the cells they belong to, the own one first, then those to be copied to."""
    first = dict(zip(pivots, np.cumsum([0, *map(len, pivots.values())]).tolist()))

    @F.pandas_udf("array<int>")
    def cells(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for series in batches:
            found = []
            for vector in series:
                p = pivots[len(vector)]
                squares = 2 - 2 * (p @ unit_vectors(np.asarray(vector)[None])[0])
                own = int(squares.argmin())
                between = np.maximum(np.linalg.norm(p - p[own], axis=1), 1e-12)
                near = np.flatnonzero((squares - squares[own]) / (2 * between) <= reach)
                found.append([first[len(vector)] + own, *(first[len(vector)] + near[near != own]).tolist()])
            yield pd.Series(found, dtype=object)

    return cells


def _compare(least_cosine: float):
    """Function over rows in order of block, members before copies: per vector its links here and one vector linked with it."""
    def result(ids: np.ndarray, links: np.ndarray, to: np.ndarray) -> pa.RecordBatch:
        some = links > 0
        return pa.record_batch([pa.array(ids[some]), pa.array(links[some]), pa.array(to[some])], names=["id", "links", "to"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, parts, members = None, [], None
        for start, batch in ((i, b) for b in batches for i in range(0, b.num_rows, BLOCK)):
            batch = batch.slice(start, BLOCK)
            blocks, copies = np.asarray(batch["block"]), np.asarray(batch["copy"].cast(pa.int8()))
            cuts = np.flatnonzero((np.diff(blocks) != 0) | (np.diff(copies) != 0)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(blocks)]):
                rows = (np.asarray(batch["id"])[a:b], np.asarray(batch["weight"])[a:b], unit_vectors(_matrix(batch["vector"].slice(a, b - a))))
                if blocks[a] != block:
                    if parts or members:
                        yield result(*(members or _Members(parts, least_cosine)).done())
                    block, parts, members = blocks[a], [], None
                if not copies[a]:
                    parts.append(rows)
                elif parts or members:
                    members = members or _Members(parts, least_cosine)
                    yield result(*members.meet(*rows))
        if parts or members:
            yield result(*(members or _Members(parts, least_cosine)).done())

    return compare


def _sums(places: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    return np.bincount(places, values, size).astype(np.int64)


class _Members:
    """The vectors of one block, with their links so far and the groups these form."""

    def __init__(self, parts: list[tuple], least_cosine: float):
        self.ids, self.weights, self.vectors = (np.concatenate([p[i] for p in parts]) for i in range(3))
        self.least, self.roots = least_cosine, np.arange(len(self.ids))
        near = self.vectors @ self.vectors.T >= least_cosine
        np.fill_diagonal(near, False)
        row, member = np.nonzero(near)
        self.links = _sums(row, self.weights[member], len(self.ids))
        unite(self.roots, row, member)

    def meet(self, ids: np.ndarray, weights: np.ndarray, vectors: np.ndarray) -> tuple:
        """Count links with vectors of other blocks, and return those vectors' own."""
        near = vectors @ self.vectors.T >= self.least
        row, member = np.nonzero(near)
        self.links += _sums(member, weights[row], len(self.ids))
        same = row[1:] == row[:-1]
        unite(self.roots, member[1:][same], member[:-1][same])
        return ids, _sums(row, self.weights[member], len(ids)), self.ids[near.argmax(axis=1)]

    def done(self) -> tuple:
        return self.ids, self.links, self.ids[self.roots]


def near_vectors(rows: DataFrame, least_cosine: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Links between vectors of cosine ``least_cosine`` or more: id, n_links, component_id and kept.

    n_links counts the other vectors linked directly, component_id is the smallest id reachable
    over links, and kept marks the vectors that are their component's smallest. Vectors that are
    null, empty or zero or that hold null or non-finite numbers link with nothing, and so do rows
    without id and vectors of different lengths. One row per row of the table; rows that repeat an id
    and a vector count as links of each other. Other columns are ignored.
    """
    spark = rows.sparkSession
    shared_dir(spark)
    vector = F.col(vector_col).cast("array<double>")
    usable = (F.col(id_col).isNotNull() & F.exists(vector, lambda x: x != 0)
              & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    table = rows.select(F.col(id_col).alias("id"), F.when(usable, F.col(vector_col)).alias("vector"))
    known = (table.where("vector is not null").groupBy("vector")
             .agg(F.min("id").cast("long").alias("first_id"), F.count(F.lit(1)).alias("weight")).checkpoint(eager=True))

    sizes = {r[0]: r[1] for r in known.groupBy(F.size("vector")).count().collect()}
    pivots = {}
    for size, count in sorted(sizes.items()):
        some = min(MAX_PIVOTS, -(-count // BLOCK))
        taken = known.where(F.size("vector") == size).orderBy(F.xxhash64("first_id"), "first_id").limit(some)
        pivots[size] = unit_vectors(np.array([r[0] for r in taken.select("vector").collect()]))
    reach = float(np.sqrt(max(0.0, 2 - 2 * least_cosine))) + 1e-9
    placed = known.withColumn("cells", _cells(pivots, reach)("vector")).checkpoint(eager=True)
    blocks = _blocks(placed)

    own = F.get("cells", F.lit(0))
    cell_blocks = F.get(blocks, own)
    block = cell_blocks["first"] + F.pmod(F.xxhash64("first_id"), cell_blocks["n"]).cast("int")
    others = F.flatten(F.transform("cells", lambda c: F.sequence(F.get(blocks, c)["first"], F.get(blocks, c)["first"] + F.get(blocks, c)["n"] - 1)))
    dealt = (placed.withColumn("own", block).withColumn("block", F.explode(F.concat(F.array("own"), F.filter(others, lambda b: b < F.col("own")))))
             .select("block", (F.col("block") != F.col("own")).alias("copy"), F.col("first_id").alias("id"), "weight", "vector")
             .repartition("block").sortWithinPartitions("block", "copy"))
    found = dealt.mapInArrow(_compare(least_cosine), "id long, links long, to long").checkpoint(eager=True)

    groups = smallest_reachable(found.select(F.col("id").alias("u"), F.col("to").alias("v")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    named = (known.join(links, F.col("first_id") == F.col("id"), "left").drop("id")
             .join(groups, F.col("first_id") == F.col("node"), "left")
             .select(F.col("vector").alias("_vector"), (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("links"),
                     F.coalesce("component", "first_id").alias("component")))
    return (table.join(named, F.col("vector") == F.col("_vector"), "left")
            .select(F.col("id").alias(id_col), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "id").cast("long").alias("component_id"))
            .withColumn("kept", F.col(id_col) == F.col("component_id")))


def _blocks(placed: DataFrame):
    """Array over all cells of their first block's number and their number of blocks."""
    counts = {r[0]: r[1] for r in placed.groupBy(F.get("cells", F.lit(0))).count().collect()}
    pairs, first = [], 0
    for cell in range(max(counts, default=-1) + 1):
        n = max(1, -(-counts.get(cell, 0) // BLOCK))
        pairs.append(F.struct(F.lit(first).alias("first"), F.lit(n).alias("n")))
        first += n
    return F.array(*pairs) if pairs else F.array(F.struct(F.lit(0).alias("first"), F.lit(1).alias("n")))
