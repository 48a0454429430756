"""Iterative solver for `x = b + A x`, where the sparse matrix is a weighted edge list."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import combinations_with_replacement, pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmart.plans.combine import union_all
from trailmart.plans.snapshots import IterationState, self_contained, snapshot

_STEPS_PER_ITERATE = 3
_ITERATES = [f"iterate_{i}" for i in range(7)]
_FIRST_DIFFERENCES = [f"({curr} - {prev})" for prev, curr in pairwise(_ITERATES)]
_SECOND_DIFFERENCES = [
    f"({prev} - {curr})" for prev, curr in pairwise(_FIRST_DIFFERENCES)
]

# To limit skew, the links of a high-degree node are salted into shards of about this size.
_LINKS_PER_SHARD = 50_000
_LINKS_PER_TASK = 2_000_000
_NODE_KEYS = ["id", "shards"]


class ConvergenceError(RuntimeError):
    """Raised when an iterative solver fails to converge to its tolerance."""


@self_contained
def solve_fixed_point(
    links: DataFrame, constants: DataFrame, tolerance: float, max_cycles: int = 200
) -> DataFrame:
    """Solve for the `value` of each `node`: its constant plus the weighted sum of incoming values.

    `links` has `source`, `target` and `weight`: each link contributes the source's value times the
    weight to its target. `constants` has `node` and `value` for every node. Nodes unreachable from
    any non-zero constant are exactly 0 and are omitted. The solver stops when no value has a
    relative change above `tolerance`.

    Each cycle runs 18 fixed-point steps, then estimates the limit from the differences between
    iterates (reduced rank extrapolation; Sidi 2008). Without this acceleration, visitors looping
    between a few pages would require thousands of passes over the links.
    """
    nodes = _assign_node_ids(links, constants)
    seed_nodes = nodes.filter(F.col("value") != 0)
    if seed_nodes.isEmpty():
        return seed_nodes.select("node", "value")
    base = seed_nodes.select(*_NODE_KEYS, "value")
    state = IterationState(base, keep=len(_ITERATES))
    with _persist_partitioned_links(_shard_links(links, nodes)) as matrix:
        for _ in range(max_cycles):
            iterates = [state.rows.select(*_NODE_KEYS, "value")]
            for _ in _ITERATES[1:]:
                iterates.append(state.advance(_iterate(matrix, base, iterates[-1])))
            state.advance(_extrapolate(state.advance(_pivot_iterates(iterates))))
            if state.rows.filter(F.col("change") > tolerance).isEmpty():
                return state.rows.join(nodes.select("id", "node"), "id").select(
                    "node", "value"
                )
    raise ConvergenceError(f"no convergence to {tolerance} within {max_cycles} cycles")


def _assign_node_ids(links: DataFrame, constants: DataFrame) -> DataFrame:
    """Assign each node a `shards` count and a stable `id`, a much faster join key than its name."""
    num_shards = F.ceil(F.count("*") / _LINKS_PER_SHARD).cast("int")
    nodes = (
        union_all([constants, links.select(F.col("source").alias("node"))])
        .groupBy("node")
        .agg(F.sum("value").alias("value"), num_shards.alias("shards"))
    )
    return snapshot(nodes.withColumn("id", F.monotonically_increasing_id()))


def _shard_links(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Key the links by source ID (`sender`) and salt (`shard`), keeping `weight` and the target."""
    sources = nodes.selectExpr(
        "node AS source", "id AS sender", "shards AS sender_shards"
    )
    shard = F.pmod(F.hash("id"), "sender_shards").alias("shard")
    joined = links.join(sources, "source").join(
        nodes.withColumnRenamed("node", "target"), "target"
    )
    return snapshot(joined.select("sender", shard, "weight", *_NODE_KEYS))


@contextmanager
def _persist_partitioned_links(stored: DataFrame) -> Iterator[DataFrame]:
    """Cache the links partitioned and sorted by join key, so each step shuffles only the values.

    If an executor is lost, its partitions are recomputed from the `stored` snapshot.
    """
    num_partitions = stored.count() // _LINKS_PER_TASK + 1
    cached = stored.repartition(num_partitions, "sender", "shard").sortWithinPartitions(
        "sender", "shard"
    )
    cached.persist().count()
    try:
        yield cached
    finally:
        cached.unpersist()


def _iterate(matrix: DataFrame, base: DataFrame, values: DataFrame) -> DataFrame:
    for _ in range(_STEPS_PER_ITERATE):
        replicated = values.selectExpr(
            "id AS sender", "explode(sequence(0, shards - 1)) AS shard", "value"
        )
        contributions = matrix.join(replicated, ["sender", "shard"]).selectExpr(
            *_NODE_KEYS, "weight * value"
        )
        values = (
            base.union(contributions)
            .groupBy(*_NODE_KEYS)
            .agg(F.sum("value").alias("value"))
        )
    return values


def _pivot_iterates(iterates: Sequence[DataFrame]) -> DataFrame:
    renamed = [
        df.toDF(*_NODE_KEYS, name) for df, name in zip(iterates, _ITERATES, strict=True)
    ]
    agg_exprs = [F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in _ITERATES]
    return union_all(renamed).groupBy(*_NODE_KEYS).agg(*agg_exprs)


def _extrapolate(history: DataFrame) -> DataFrame:
    """Return the minimum-residual combination of iterates and its relative residual (`change`)."""
    vectors = [*_SECOND_DIFFERENCES, _FIRST_DIFFERENCES[-1]]
    dot_products = [
        f"coalesce(sum({a} * {b}), 0)"
        for a, b in combinations_with_replacement(vectors, 2)
    ]
    gram = np.zeros((len(vectors), len(vectors)))
    gram[np.triu_indices(len(vectors))] = tuple(
        history.selectExpr(*dot_products).first()
    )
    coeffs = _solve_least_squares(gram + np.triu(gram, 1).T)

    value = _linear_combination(_ITERATES[-1], _FIRST_DIFFERENCES[1:], coeffs)
    change = F.abs(
        F.try_divide(
            _linear_combination(_FIRST_DIFFERENCES[-1], _SECOND_DIFFERENCES, -coeffs),
            value,
        )
    )
    return history.select(*_NODE_KEYS, value.alias("value"), change.alias("change"))


def _solve_least_squares(gram: np.ndarray) -> np.ndarray:
    """Fit the last vector as a linear combination of the others, given their Gram matrix.

    Plain fixed-point iteration always converges, so all coefficients are 0 unless the fit is a
    clear improvement on it.
    """
    lhs = gram[:-1, :-1]
    rhs = gram[:-1, -1]
    target_norm_sq = gram[-1, -1]
    scale = np.sqrt(np.diag(lhs))
    scale[scale == 0] = 1
    scaled_lhs = lhs / np.outer(scale, scale)
    coeffs = np.linalg.lstsq(scaled_lhs, rhs / scale, rcond=1e-14)[0] / scale
    return coeffs if coeffs @ rhs > target_norm_sq / 2 else np.zeros_like(coeffs)


def _linear_combination(
    start: str, vectors: Sequence[str], coeffs: np.ndarray
) -> Column:
    terms = [
        f"{coeff:.17e}D * {vector}"
        for coeff, vector in zip(coeffs, vectors, strict=True)
    ]
    return F.expr(" + ".join([start, *terms]))
