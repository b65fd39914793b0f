"""Traversal of parent-child hierarchies of arbitrary depth.

Both operators take one row per ``node`` with its ``parent``. A root is its own parent; a parent may
also be null or unknown, and links may form cycles.

Both use pointer jumping. Each node keeps a pointer, ``up``, to an ancestor. A pass follows that
pointer three more times, quadrupling the distance covered, so a chain of a million nodes takes
eleven passes. The state stays at one row per node: full ancestor lists are never built.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.operators.joins import join_on, join_one_to_one, lookup, resolve_reference
from loadbay.operators.tables import project
from loadbay.sources.scratch import materialize

_HOPS_PER_PASS = 3


def resolve_roots(nodes: DataFrame, separator: str = "/") -> DataFrame:
    """Resolve each node's root by following its parent links.

    ``status`` is 'rooted', 'orphan' (a parent is null or unknown) or 'cycle'. Rooted nodes also get
    their ``root``, their ``depth`` and the ``path`` from the root to the node.
    """
    is_root = F.equal_null("parent", "node")
    state = materialize(
        project(
            nodes,
            "node",
            "parent",
            up=F.when(~is_root, F.col("parent")),
            root=F.when(is_root, F.col("node")),
            depth=(~is_root).cast("int"),
            path="node",
        )
    )
    updates = {
        "just_ended": F.isnotnull("up") & F.isnull("next_up"),
        "root": F.coalesce("root", "next_root"),
        "depth": F.col("depth") + F.coalesce("next_depth", F.lit(0)),
        "path": F.concat_ws(separator, "next_path", "path"),
    }
    while True:
        state = materialize(_jump_pointers(state, ["root", "depth", "path"], updates))
        # Chains resolve in order of length, so if none resolved on the last hop, only cycles remain.
        if state.filter("just_ended").isEmpty():
            break

    has_root = F.isnotnull("root")
    return project(
        state,
        "node",
        "parent",
        status=F.when(has_root, "rooted")
        .when(F.isnull("up"), "orphan")
        .otherwise("cycle"),
        root="root",
        depth=F.when(has_root, F.col("depth")),
        path=F.when(has_root, F.col("path")),
    )


def subtree_sums(nodes: DataFrame, weights: Sequence[str]) -> DataFrame:
    """Add ``total_<weight>``: the sum over a node and all its descendants, each counted once.

    Each pass propagates a node's partial sums to the ancestors it hops over. This is exact for
    nodes that are not on a cycle. A node on a cycle is reachable from every node that leads into
    that cycle, so it gets the sum over those nodes instead.
    """
    totals = [f"total_{name}" for name in weights]
    nodes = materialize(nodes)
    state = project(
        nodes,
        "node",
        *weights,
        up=F.nullif("parent", "node"),
        least="node",
        **dict(zip(totals, weights)),
    )
    state = materialize(resolve_reference(state, "up", nodes, "node"))
    updates = {
        "least": F.least("least", "next_least"),
        "least_fell": F.col("next_least") < F.col("least"),
        "receivers": F.array_append("receivers", F.col("up")),
    }
    converged = False
    while not converged:
        jumped = _jump_pointers(
            state.withColumn("receivers", F.array("node")), ["least"], updates
        )
        jumped = materialize(jumped)
        messages = project(jumped, *totals, node=F.explode("receivers")).dropna(
            subset="node"
        )
        # Sums on a cycle grow without bound and are discarded, so overflowing to null is safe.
        sums = messages.groupBy("node").agg(
            *(F.try_sum(name).alias(name) for name in totals)
        )
        state = join_one_to_one(
            jumped.select("node", *weights, "up", "least"), sums, "node"
        )
        converged = _only_cycles_remain(jumped)

    summed = join_one_to_one(state, _cycle_sums(jumped, weights), "node", "left")
    total_exprs = {
        total: F.coalesce(f"loop_{name}", total) for total, name in zip(totals, weights)
    }
    return project(summed, "node", *weights, **total_exprs)


def _jump_pointers(
    state: DataFrame, columns: Sequence[str], updates: Mapping[str, Column]
) -> DataFrame:
    """Run one pass, applying ``updates`` per hop with the target's columns prefixed ``next_``."""
    next_columns = {f"next_{name}": name for name in ("up", *columns)}
    targets = project(state, up="node", **next_columns)
    for _ in range(_HOPS_PER_PASS):
        joined = lookup(state, targets, "up")
        state = joined.withColumns({**updates, "up": F.col("next_up")}).drop(
            *next_columns
        )
    return state


def _only_cycles_remain(state: DataFrame) -> bool:
    """Return whether all pointers target cycle nodes and ``least`` has converged in each cycle.

    The set of target nodes shrinks with every hop until it contains only the nodes on cycles.
    """
    targets_unchanged = F.countDistinct(
        F.element_at("receivers", -1)
    ) == F.countDistinct("up")
    return state.agg(targets_unchanged & (F.count_if("least_fell") == 0)).first()[0]


def _cycle_sums(state: DataFrame, weights: Sequence[str]) -> DataFrame:
    """Compute ``loop_<weight>`` per cycle node: the sum over all nodes that reach its cycle."""
    by_target = state.dropna(subset="up").groupBy(F.col("up").alias("node"))
    target_sums = by_target.agg(*(F.sum(name).alias(name) for name in weights))
    members = join_one_to_one(target_sums, state.select("node", "least"), "node")
    cycles = members.groupBy("least").agg(
        *(F.sum(name).alias(f"loop_{name}") for name in weights)
    )
    return join_on(members.select("node", "least"), cycles, "least").drop("least")
