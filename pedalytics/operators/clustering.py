"""Distance joins and density clustering (DBSCAN) of projected accident points.

Spark has no spatial index, and a bare distance predicate plans as a nested loop. The range query
is therefore an equi-join on grid cells of side ``eps``: one side is copied to its 3x3 cell
neighbourhood and the exact distance filters the candidates.

Accidents often share exact coordinates at busy junctions. Identical coordinates are collapsed into
one weighted *location* before pairing, so a junction with k accidents adds one location, not k^2
candidate pairs. All accidents at one location share their neighbourhood, hence their role and
cluster, which makes the collapse exact.

Clusters are the connected components of core-core neighbour edges, found with the alternating
large-star / small-star rounds of Kiveris et al. (SoCC 2014). Each round is checkpointed to the
shared folder, so the lineage stays short and a lost executor only recomputes one round.

Every function takes ``keys``: extra columns under which independent clusterings run side by side
(target groups, parameter settings), so several clusterings share one plan and one set of rounds.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalytics.operators.accidents import METRES_PER_DEGREE, mean_latitude, with_coordinates
from pedalytics.operators.joining import shuffled
from pedalytics.operators.numbering import row_number_within
from pedalytics.session import shared_dir


def projected_points(accidents: DataFrame, keys: Sequence[str] = (), lat0: float | None = None) -> DataFrame:
    """Accidents with both coordinates in metres around the mean latitude of each key's points.

    Without keys the mean is one value read back as a literal; with keys it is one aggregate row
    per key, joined back on the keys. A fixed ``lat0`` skips them.
    """
    k = list(keys)
    pts = with_coordinates(accidents).select(*k, "accident_id", "lat", "lon")
    if not k:
        ref = pts.withColumn("lat0", F.lit(mean_latitude(pts) if lat0 is None else float(lat0)).cast("double"))
    elif lat0 is not None:
        ref = pts.withColumn("lat0", F.lit(float(lat0)))
    else:
        ref = pts.join(pts.groupBy(*k).agg(F.avg("lat").alias("lat0")), k)
    x = F.col("lon") * F.cos(F.col("lat0") * F.lit(math.pi) / F.lit(180.0)) * F.lit(METRES_PER_DEGREE)
    return ref.select(*k, "accident_id", "lat", "lon", x.alias("x"), (F.col("lat") * F.lit(METRES_PER_DEGREE)).alias("y"))


def locations(points: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Distinct stored coordinates per key: loc (smallest accident_id there), weight, x, y."""
    return points.groupBy(*keys, "lat", "lon").agg(
        F.min("accident_id").alias("loc"), F.count(F.lit(1)).alias("weight"),
        F.first("x").alias("x"), F.first("y").alias("y"))


def location_pairs(locs: DataFrame, eps_m: float, keys: Sequence[str] = ()) -> DataFrame:
    """Ordered pairs of locations within ``eps_m`` metres (inclusive), self-pairs included.

    Returns keys, a, b, dist_m and b's weight.
    """
    eps = F.lit(float(eps_m))
    cells = locs.withColumns({"cx": F.floor(F.col("x") / eps), "cy": F.floor(F.col("y") / eps)})
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx in (-1, 0, 1) for dy in (-1, 0, 1)])
    left = cells.select(*keys, F.col("loc").alias("a"), F.col("x").alias("ax"), F.col("y").alias("ay"), "cx", "cy")
    right = (cells.select(*keys, F.col("loc").alias("b"), F.col("x").alias("bx"), F.col("y").alias("by"),
                          F.col("weight").alias("wb"), "cx", "cy", F.explode(offsets).alias("o"))
             .select(*keys, "b", "bx", "by", "wb", (F.col("cx") + F.col("o.dx")).alias("cx"),
                     (F.col("cy") + F.col("o.dy")).alias("cy")))
    j = shuffled(left).join(right, [*keys, "cx", "cy"])
    dist = F.sqrt(F.pow(F.col("ax") - F.col("bx"), 2) + F.pow(F.col("ay") - F.col("by"), 2))
    return j.select(*keys, "a", "b", dist.alias("dist_m"), "wb").where(F.col("dist_m") <= eps)


# From this many edges on, the star rounds shuffle both sides of their joins.
MANY_EDGES = 100_000


def connected_components(nodes: DataFrame, edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``nodes`` holds keys and ``node``; ``edges`` holds keys, ``u`` and ``v``. The rounds alternate
    large-star and small-star until the edge set stops changing; then every component is a star
    around its smallest node.
    """
    spark = nodes.sparkSession
    shared_dir(spark)
    k = list(keys)
    # edges point from the larger node to the smaller one throughout
    e = (edges.where(F.col("u") != F.col("v"))
         .select(*k, F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
         .checkpoint(eager=True))
    # rounds never add edges, so their number now bounds every table joined below
    sided = shuffled if e.count() > MANY_EDGES else lambda df: df
    while True:
        # large star: every node links its larger neighbours to its smallest neighbour (or itself)
        sym = e.unionByName(e.select(*k, F.col("v").alias("u"), F.col("u").alias("v")))
        m = sym.groupBy(*k, "u").agg(F.min("v").alias("m")).withColumn("m", F.least("m", "u"))
        large = (sided(sym).join(m, [*k, "u"]).where(F.col("v") > F.col("u"))
                 .select(*k, F.col("v").alias("u"), F.col("m").alias("v")))
        # small star: every node links itself and its smaller neighbours to the smallest of them
        o = large.select(*k, F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where(F.col("u") != F.col("v"))
        m2 = o.groupBy(*k, "u").agg(F.min("v").alias("m"))
        small = (sided(o).join(m2, [*k, "u"]).select(*k, F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(m2.select(*k, "u", F.col("m").alias("v"))))
        e = (small.where(F.col("u") != F.col("v"))
             .select(*k, F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
             .checkpoint(eager=True))
        if _is_star_forest(sided(e), k):
            break
    parent = e.groupBy(*k, "u").agg(F.min("v").alias("p"))
    return (sided(nodes).select(*k, "node").join(parent.withColumnRenamed("u", "node"), [*k, "node"], "left")
            .select(*k, "node", F.coalesce("p", "node").alias("component")))


def _is_star_forest(edges: DataFrame, keys: list[str]) -> bool:
    """Whether the edges (u, v), v < u, form stars: every u has one v, and no v has a v of its own.

    That is the fixed point of the star rounds, so it serves as the convergence test. Both
    conditions are checked in one job that stops at the first counterexample.
    """
    parents = edges.select(*keys, F.col("u").alias("v")).distinct()
    chained = edges.join(parents, [*keys, "v"], "left_semi").select(*keys, "u")
    forked = edges.groupBy(*keys, "u").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select(*keys, "u")
    return chained.unionByName(forked).limit(1).count() == 0


def _number_per_key(labels: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Numbers the distinct component labels 1.. per key in ascending label order."""
    distinct = labels.select(*keys, "component").distinct()
    numbered = row_number_within(distinct, list(keys), [F.col("component").asc()], "cluster")
    return numbered.withColumn("cluster", F.col("cluster").cast("int"))


def cluster_locations(locs: DataFrame, pairs: DataFrame, min_pts: Column, keys: Sequence[str] = ()) -> DataFrame:
    """DBSCAN roles and clusters per location.

    A location is core when the weights of its neighbours (itself included) reach ``min_pts``.
    Core locations that are neighbours share a cluster, transitively. A non-core location with a
    core neighbour is a border location and takes the lowest cluster among its core neighbours.
    Clusters are numbered 1.. per key in order of their smallest core accident_id; noise is 0.
    Returns keys, loc, is_core, cluster.
    """
    k = list(keys)
    deg = pairs.groupBy(*k, "a").agg(F.sum("wb").alias("degree"))
    roles = (locs.select(*k, "loc").join(deg.withColumnRenamed("a", "loc"), [*k, "loc"], "left")
             .withColumn("is_core", F.coalesce(F.col("degree") >= min_pts, F.lit(False)))
             .select(*k, "loc", "is_core")
             .checkpoint(eager=True))
    core = roles.where("is_core").select(*k, F.col("loc").alias("node"))
    core_a = core.withColumnRenamed("node", "a")
    core_b = core.withColumnRenamed("node", "b")
    core_edges = (pairs.where(F.col("a") < F.col("b"))
                  .join(core_a, [*k, "a"], "left_semi").join(core_b, [*k, "b"], "left_semi")
                  .select(*k, F.col("a").alias("u"), F.col("b").alias("v")))
    comp = connected_components(core, core_edges, k)
    numbers = _number_per_key(comp, k)
    core_clusters = comp.join(numbers, [*k, "component"]).select(*k, F.col("node").alias("loc"), "cluster")
    border = (pairs.join(roles.where(~F.col("is_core")).select(*k, F.col("loc").alias("a")), [*k, "a"], "left_semi")
              .join(core_clusters.withColumnRenamed("loc", "b"), [*k, "b"])
              .groupBy(*k, "a").agg(F.min("cluster").alias("border_cluster")))
    return (roles.join(core_clusters, [*k, "loc"], "left")
            .join(border.withColumnRenamed("a", "loc"), [*k, "loc"], "left")
            .select(*k, "loc", "is_core",
                    F.coalesce("cluster", "border_cluster", F.lit(0)).cast("int").alias("cluster")))


SQRT2 = math.sqrt(2.0)
# Boxes are divided into this many parts per side at most this often; below that, parts are nanometres.
PARTS, FINEST = 4, 14
# Points of open boxes are compared once they make up no more pairs than this many per point.
PAIRS_PER_POINT = 1


def _later_cells(reach: int) -> Column:
    """Offsets to the cells around that come later in (x, y) order, so that two cells meet once."""
    return F.explode(F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
                               for dx in range(reach + 1) for dy in range(-reach, reach + 1) if (dx, dy) > (0, 0)]))


def _gap(far: bool) -> Column:
    """Largest (or smallest) possible distance between points in the bounding boxes of two groups."""
    def along(c: str) -> Column:
        one, other = F.col(f"a.{c}1") - F.col(f"b.{c}0"), F.col(f"b.{c}1") - F.col(f"a.{c}0")
        return F.greatest(one, other) if far else F.greatest(F.lit(0.0), -one, -other)
    return F.sqrt(F.pow(along("x"), 2) + F.pow(along("y"), 2))


def _dense_cell_links(cells: DataFrame, keys: list[str]) -> DataFrame:
    """Edges (u, v) between neighbouring dense cells that hold two points within eps.

    Every point of a dense cell is core, so two dense cells belong to one cluster as soon as any
    pair of their points is within eps. The bounding boxes of their points often decide that: boxes
    that lie within eps as a whole link the cells, and boxes further apart than eps rule a link out.
    Only cells still undecided are divided into parts, and parts into smaller ones. The boxes shrink
    to their points, so however many points lie about eps apart, few pairs of boxes stay open at any
    level. Once the open boxes hold few pairs of points in relation to all points, those are compared.
    """
    k = keys
    dense = cells.where("dense").select(*k, "cell_node", "gx", "gy", "x", "y", "_eps", "_side")

    def boxes(level: int) -> DataFrame:
        """The occupied parts of every dense cell: place (px, py), bounding box and number of points."""
        side = F.col("_side") / float(PARTS ** level)
        return (dense.groupBy(*k, F.col("cell_node").alias("node"), "gx", "gy", "_eps", F.floor(F.col("x") / side).alias("px"), F.floor(F.col("y") / side).alias("py"))
                .agg(F.min("x").alias("x0"), F.max("x").alias("x1"), F.min("y").alias("y0"), F.max("y").alias("y1"), F.count(F.lit(1)).alias("n")))

    box = F.struct("node", "px", "py", "x0", "x1", "y0", "y1", "n")
    whole = boxes(0)
    around = (whole.select(*k, "_eps", box.alias("a"), "gx", "gy", _later_cells(2).alias("o"))
              .select(*k, "_eps", "a", (F.col("gx") + F.col("o.dx")).alias("gx"), (F.col("gy") + F.col("o.dy")).alias("gy")))
    pairs = shuffled(around).join(whole.select(*k, box.alias("b"), "gx", "gy"), [*k, "gx", "gy"])
    links = None
    for level in range(FINEST):
        judged = (pairs.where(_gap(far=False) <= F.col("_eps"))
                  .select(*k, "_eps", F.col("a.node").alias("u"), F.col("b.node").alias("v"), "a", "b", (_gap(far=True) <= F.col("_eps")).alias("sure"))
                  .checkpoint(eager=True))
        sure = judged.where("sure").select(*k, "u", "v").distinct()
        links = sure if links is None else links.unionByName(sure)
        unsure = shuffled(judged.where("not sure")).join(sure, [*k, "u", "v"], "left_anti")
        left = unsure.agg(F.sum(F.col("a.n") * F.col("b.n"))).first()[0]
        if not left:
            return links
        if left <= PAIRS_PER_POINT * dense.count():
            break
        parts = boxes(level + 1).select(*k, box.alias("part"), F.col("node").alias("u"), *[F.shiftright(c, 2).alias(c) for c in ("px", "py")])
        inside = lambda side, node: parts.select(*k, F.col("part").alias(f"{side}_part"), F.col("u").alias(node), F.col("px").alias(f"{side}x"), F.col("py").alias(f"{side}y"))
        pairs = (_placed(unsure, k).join(inside("a", "u"), [*k, "u", "ax", "ay"]).join(shuffled(inside("b", "v")), [*k, "v", "bx", "by"])
                 .select(*k, "_eps", F.col("a_part").alias("a"), F.col("b_part").alias("b")))
    side = F.col("_side") / float(PARTS ** level)
    points = lambda end, node: dense.select(*k, F.col("cell_node").alias(node), F.floor(F.col("x") / side).alias(f"{end}x"), F.floor(F.col("y") / side).alias(f"{end}y"),
                                            F.struct("x", "y").alias(f"{end}_at"))
    distance = F.sqrt(F.pow(F.col("a_at.x") - F.col("b_at.x"), 2) + F.pow(F.col("a_at.y") - F.col("b_at.y"), 2))
    close = (_placed(unsure, k).join(points("a", "u"), [*k, "u", "ax", "ay"]).join(shuffled(points("b", "v")), [*k, "v", "bx", "by"])
             .where(distance <= F.col("_eps")).select(*k, "u", "v").distinct())
    return links.unionByName(close)


def _placed(pairs: DataFrame, keys: list[str]) -> DataFrame:
    """Open pairs of boxes, named by their cells and their places."""
    return shuffled(pairs.select(*keys, "_eps", "u", "v", *[F.col(f"{end}.p{c}").alias(f"{end}{c}") for end in "ab" for c in "xy"]))


def grid_dbscan(locs: DataFrame, eps: Column, min_pts: Column, keys: Sequence[str] = ()) -> DataFrame:
    """DBSCAN roles and clusters of weighted locations (keys, loc, weight, x, y).

    ``eps`` and ``min_pts`` are columns, so each key may carry its own setting. Locations go to
    grid cells of side eps / sqrt(2), in which any two points lie within eps:

    * a cell whose weight reaches ``min_pts`` is dense: all its locations are core and connected,
      and no pair inside it is ever formed;
    * locations of sparse cells (fewer than ``min_pts`` locations each) are paired with every
      location around, which bounds those pairs by ``min_pts`` per cell around a location; they
      meet in squares two eps wide, of which the surroundings of a location touch four; these
      pairs give degrees, links between cells and border assignments;
    * links between two dense cells are decided on the bounding boxes of their points, divided
      where these cannot decide (:func:`_dense_cell_links`).

    The cells holding core locations are then the nodes of the connected components; a node is
    named by the smallest core location in it, so components end up labelled by their smallest
    core accident_id. Clusters are numbered 1.. per key in that order; border locations take the
    lowest cluster among their core neighbours; noise is 0. Returns keys, loc, is_core, cluster.
    """
    k = list(keys)
    base = locs.select(*k, "loc", "weight", "x", "y", eps.cast("double").alias("_eps"), min_pts.alias("_mp"))
    base = base.withColumn("_side", F.col("_eps") / F.lit(SQRT2)).withColumns(
        {"gx": F.floor(F.col("x") / F.col("_side")), "gy": F.floor(F.col("y") / F.col("_side"))})
    cw = base.groupBy(*k, "gx", "gy").agg(F.sum("weight").alias("cell_weight"), F.min("loc").alias("cell_node"))
    cells = (shuffled(base).join(cw, [*k, "gx", "gy"])
             .withColumn("dense", F.col("cell_weight") >= F.col("_mp"))
             .checkpoint(eager=True))
    # a little wider than needed, so that rounding never parts two locations eps apart
    reach, square = F.col("_eps") * 1.01, F.col("_eps") * 2.02
    touched = lambda c: F.explode(F.sequence(F.floor((F.col(c) - reach) / square), F.floor((F.col(c) + reach) / square)))
    left = (cells.where(~F.col("dense")).select("*", touched("x").alias("sx")).select("*", touched("y").alias("sy"))
            .select(*k, F.col("loc").alias("a"), F.col("x").alias("ax"), F.col("y").alias("ay"), "_eps", "sx", "sy"))
    right = cells.select(*k, F.col("loc").alias("b"), F.col("x").alias("bx"), F.col("y").alias("by"), F.col("weight").alias("wb"),
                         F.floor(F.col("x") / square).alias("sx"), F.floor(F.col("y") / square).alias("sy"))
    dist = F.sqrt(F.pow(F.col("ax") - F.col("bx"), 2) + F.pow(F.col("ay") - F.col("by"), 2))
    pairs = (shuffled(left).join(right, [*k, "sx", "sy"]).where(dist <= F.col("_eps"))
             .select(*k, "a", "b", "wb").checkpoint(eager=True))
    deg = pairs.groupBy(*k, "a").agg(F.sum("wb").alias("degree"))
    roles = (shuffled(cells).join(deg.withColumnRenamed("a", "loc"), [*k, "loc"], "left")
             .withColumn("is_core", F.col("dense") | F.coalesce(F.col("degree") >= F.col("_mp"), F.lit(False)))
             .select(*k, "loc", "gx", "gy", "dense", "cell_node", "is_core", "x", "y", "_eps", "_side")
             .checkpoint(eager=True))
    core = roles.where("is_core")
    nodes = core.groupBy(*k, "gx", "gy").agg(F.min("loc").alias("node"))
    core_node = shuffled(core).join(nodes, [*k, "gx", "gy"]).select(*k, "loc", "node")
    na = core_node.select(*k, F.col("loc").alias("a"), F.col("node").alias("u"))
    nb = core_node.select(*k, F.col("loc").alias("b"), F.col("node").alias("v"))
    sparse_links = shuffled(pairs).join(na, [*k, "a"]).join(shuffled(nb), [*k, "b"]).where(F.col("u") != F.col("v")).select(*k, "u", "v")
    dense_links = _dense_cell_links(roles, k)
    comp = connected_components(nodes, sparse_links.unionByName(dense_links), k)
    numbers = _number_per_key(comp, k)
    node_cluster = shuffled(comp).join(numbers, [*k, "component"]).select(*k, "node", "cluster")
    core_clusters = shuffled(core_node).join(node_cluster, [*k, "node"]).select(*k, "loc", "cluster")
    border = (shuffled(pairs).join(roles.where(~F.col("is_core")).select(*k, F.col("loc").alias("a")), [*k, "a"], "left_semi")
              .join(shuffled(core_clusters.withColumnRenamed("loc", "b")), [*k, "b"])
              .groupBy(*k, "a").agg(F.min("cluster").alias("border_cluster")))
    return (shuffled(roles.select(*k, "loc", "is_core"))
            .join(core_clusters, [*k, "loc"], "left")
            .join(shuffled(border.withColumnRenamed("a", "loc")), [*k, "loc"], "left")
            .select(*k, "loc", "is_core",
                    F.coalesce("cluster", "border_cluster", F.lit(0)).cast("int").alias("cluster")))


def dbscan(accidents: DataFrame, eps_m: float = 25.0, min_pts: int = 3, keys: Sequence[str] = (),
           lat0: float | None = None) -> DataFrame:
    """DBSCAN label of every accident: keys, accident_id, cluster (0 for noise), is_core.

    Euclidean distance in the local metre projection, inclusive; ``min_pts`` counts the point
    itself. Accidents without both coordinates get cluster 0.
    """
    if eps_m <= 0 or min_pts < 1:
        raise ValueError("eps_m must be positive and min_pts at least 1")
    k = list(keys)
    pts = projected_points(accidents, k, lat0)
    locs = locations(pts, k)
    per_loc = grid_dbscan(locs, F.lit(float(eps_m)), F.lit(int(min_pts)), k)
    at = shuffled(locs.select(*k, "lat", "lon", "loc")).join(per_loc, [*k, "loc"])
    placed = (with_coordinates(accidents).select(*k, "accident_id", "lat", "lon").join(shuffled(at), [*k, "lat", "lon"], "left")
              .select(*k, "accident_id", F.coalesce("cluster", F.lit(0)).cast("int").alias("cluster"),
                      F.coalesce("is_core", F.lit(False)).alias("is_core")))
    # the others would all meet under one join key
    unplaced = accidents.where(F.col("lat").isNull() | F.col("lon").isNull())
    return placed.unionByName(unplaced.select(*k, "accident_id", F.lit(0).alias("cluster"), F.lit(False).alias("is_core")))


def neighbor_pairs(accidents: DataFrame, eps_m: float = 25.0) -> DataFrame:
    """All ordered accident pairs within ``eps_m`` metres, self-pairs included, with distance.

    The pairs are found between locations and then expanded to the accidents at each end; the
    expansion is the requested output, so its size is that of the answer.
    """
    pts = projected_points(accidents)
    locs = locations(pts)
    pairs = location_pairs(locs, eps_m).select("a", "b", "dist_m")
    at = shuffled(pts).join(locs.select("lat", "lon", "loc"), ["lat", "lon"]).select("loc", "accident_id")
    return (shuffled(pairs).join(at.withColumnRenamed("loc", "a").withColumnRenamed("accident_id", "a_id"), "a")
            .join(shuffled(at.withColumnRenamed("loc", "b").withColumnRenamed("accident_id", "b_id")), "b")
            .select("a_id", "b_id", "dist_m"))
