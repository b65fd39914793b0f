"""Detect physical plan operators that would not scale."""

from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql.readwriter import DataFrameWriter

from tests.support import settings

# Make Spark plan as if every table were too large to broadcast.
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
_FORBIDDEN_OPERATORS = (
    "Cartesian",
    "BroadcastNestedLoop",
    "BroadcastHashJoin",
    "Python",
    "Pandas",
    "Limit",
)
# Marker in the join key names of join_one_to_one. These joins cannot have key skew.
_ONE_TO_ONE_MARKER = "_sole_key_"
_watched = {}


@contextmanager
def watching_writes():
    """Patch DataFrameWriter to record each written DataFrame for ``plans_that_scale``."""
    original_init = DataFrameWriter.__init__

    def record_write(writer, df):
        # Streaming micro-batches run in their own session, so record them for every watched session.
        session = df.sparkSession
        is_micro_batch = session.sparkContext.getLocalProperty("streaming.sql.batchId")
        for watched_session, dfs in list(_watched.items()):
            if watched_session is session or is_micro_batch:
                dfs.append(df)
        original_init(writer, df)

    with patch.object(DataFrameWriter, "__init__", record_write):
        yield


@contextmanager
def plans_that_scale(spark):
    """Assert that each DataFrame written in the block or added to the yielded list has a scalable plan."""
    dfs = _watched[spark] = []
    try:
        with settings(spark, NO_BROADCAST_CONF):
            yield dfs
            assert dfs
            assert [
                violation
                for df in dfs
                for violation in _find_plan_violations(get_executed_plan(df))
            ] == []
    finally:
        del _watched[spark]


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _find_plan_violations(plan):
    lines = plan.rpartition("== Initial Plan ==")[2].splitlines()
    nodes = [
        (len(line) - len(text), text) for line in lines if (text := line.lstrip(" :+-"))
    ]

    def iter_children(parent):
        depth = nodes[parent][0]
        for index in range(parent + 1, len(nodes)):
            if nodes[index][0] <= depth:
                return
            if nodes[index][0] == depth + 3:
                yield index

    def get_input_operator(index):
        """Return the input operator of a join or window, skipping its Sort if present."""
        return nodes[index + nodes[index][1].startswith("Sort ")][1]

    for index, (_, text) in enumerate(nodes):
        name = text.split()[0]
        if any(pattern in name for pattern in _FORBIDDEN_OPERATORS):
            yield text
        elif name == "Window" and "SinglePartition" in get_input_operator(index + 1):
            yield f"one task for {text}"
        elif (
            name in ("SortMergeJoin", "ShuffledHashJoin")
            and _ONE_TO_ONE_MARKER not in text
        ):
            if not all(
                "ENSURE_REQUIREMENTS" in get_input_operator(child)
                for child in iter_children(index)
            ):
                yield f"a hot key cannot be split in {text}"
