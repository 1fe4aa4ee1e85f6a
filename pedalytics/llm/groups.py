"""Joining linked rows into groups: within a task with arrays, across tasks with star rounds."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalytics.operators.clustering import connected_components


def unite(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Put the items ``a[i]`` and ``b[i]`` into one group each, in place.

    ``roots`` holds an item of the same group for every item, and itself for one of them.
    """
    while len(a):
        low, high = np.minimum(roots[a], roots[b]), np.maximum(roots[a], roots[b])
        apart = low != high
        a, b = a[apart], b[apart]
        np.minimum.at(roots, high[apart], low[apart])
        while (roots != (above := roots[roots])).any():
            roots[:] = above


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For every id in the links (u, v): node, and component, the smallest id it is linked with over any number of steps."""
    links = links.checkpoint(eager=True)
    nodes = links.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    return connected_components(nodes, links)
