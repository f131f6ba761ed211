"""Iterative message passing on the bipartite graph of groups and users."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from tallyhall.operators.joins import skew_safe_join
from tallyhall.session import materialize

SIDES = ("group_id", "user_id")
EDGES_PER_SHARD = 20_000


@dataclass(frozen=True)
class BipartiteGraph:
    """Group-user edges, pre-partitioned for each direction so that an iteration only shuffles node values.

    A node's edges are sharded in proportion to its `degree`, and its value is replicated to each shard.
    """

    edges: dict[str, DataFrame]
    edges_per_shard: int

    def nodes(self, side: str) -> DataFrame:
        """Return the node ids on one side of the graph, each with its `degree`."""
        return self.edges[side].selectExpr(side, f"{side}_degree AS degree").distinct()

    def send(
        self,
        source: str,
        values: DataFrame,
        agg_expr: str,
        by: Sequence[str] = (),
        along: str = "true",
    ) -> DataFrame:
        """Propagate each source node's `value` along its edges and aggregate the results per target node.

        Both `values` and the result have a node id, `degree` and `value`. `agg_expr` is a SQL aggregate over the
        edge columns, the sender's `value` and `sender_degree`, and the receiver's `degree`. `by` lists extra
        grouping columns for nodes that hold several values, and `along` is a SQL filter on the edges.
        """
        (target,) = set(SIDES) - {source}
        shard_expr = (
            f"explode(sequence(0, (degree - 1) DIV {self.edges_per_shard})) AS shard"
        )
        replicated_values = values.selectExpr(
            source, *by, "value", "degree AS sender_degree", shard_expr
        )
        messages = (
            self.edges[source].filter(along).join(replicated_values, [source, "shard"])
        )
        grouped_messages = messages.withColumnRenamed(
            f"{target}_degree", "degree"
        ).groupBy(target, "degree", *by)
        return grouped_messages.agg(expr(agg_expr).alias("value"))


@contextmanager
def two_sided_graph(
    edges: DataFrame, edges_per_shard: int = EDGES_PER_SHARD
) -> Iterator[BipartiteGraph]:
    """Yield a cached graph built from distinct edges. Materialize results before exit, when it is unpersisted.

    The cache is backed by a checkpoint, from which partitions are recovered if an executor is lost.
    """
    with_degrees = edges = materialize(edges)
    for side in SIDES:
        with_degrees = skew_safe_join(
            with_degrees,
            edges.groupBy(side).agg(count("*").alias(f"{side}_degree")),
            [side],
            "inner",
        )
    with_degrees = materialize(with_degrees)
    max_partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = min(max_partitions, with_degrees.count() // edges_per_shard + 1)

    edges_by_source = {}
    for source, target in (SIDES, SIDES[::-1]):
        shard = expr(
            f"pmod(xxhash64({target}), ({source}_degree - 1) DIV {edges_per_shard} + 1)"
        )
        sharded = with_degrees.withColumn("shard", shard).repartition(
            num_partitions, source, "shard"
        )
        edges_by_source[source] = sharded.sortWithinPartitions(
            source, "shard"
        ).persist()
    try:
        yield BipartiteGraph(edges_by_source, edges_per_shard)
    finally:
        for cached_df in edges_by_source.values():
            cached_df.unpersist()
