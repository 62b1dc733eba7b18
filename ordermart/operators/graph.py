"""Connected components by randomized contraction, following Bögeholz, Brand and Todor (ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.operators.frames import skew_safe_join
from ordermart.scratch import materialize

# This search radius lets a star or a dense cluster collapse in one contraction.
MAX_HOPS = 4


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Select each node's leader: the node within `MAX_HOPS` edges that ranks first in a seeded random order."""
    directed_edges = edges.selectExpr(
        "inline(array(struct(a AS node, b AS near), struct(b AS node, a AS near)))"
    )
    neighbours = directed_edges.selectExpr("node", "explode(array(node, near)) AS near")
    min_leader = F.min_by("leader", F.xxhash64("leader", F.lit(seed))).alias("leader")
    leaders = neighbours.toDF("node", "leader").groupBy("node").agg(min_leader)
    for _ in range(MAX_HOPS - 1):
        leaders = (
            skew_safe_join(neighbours, leaders.toDF("near", "leader"), "near", "inner")
            .groupBy("node")
            .agg(min_leader)
        )
    return leaders


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    return (
        edges.join(leaders.toDF("a", "leader_a"), "a")
        .join(leaders.toDF("b", "leader_b"), "b")
        .filter("leader_a != leader_b")
        .selectExpr(
            "least(leader_a, leader_b) AS a", "greatest(leader_a, leader_b) AS b"
        )
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with its `component`, which is identified by one of its member nodes.

    `edges` must be a materialized, two-column, undirected edge list. Each iteration merges the nodes that
    share a leader, which removes most nodes on average. The number of iterations is therefore logarithmic,
    even for a graph that is one long chain.
    """
    edges = edges.toDF("a", "b")
    leader_mappings = [materialize(_select_leaders(edges, seed=0))]
    while not (
        edges := materialize(_contract_edges(edges, leader_mappings[-1]))
    ).isEmpty():
        leader_mappings.append(
            materialize(_select_leaders(edges, seed=len(leader_mappings)))
        )
    # Propagate labels in reverse, so each join only involves the nodes remaining at that iteration.
    labels = leader_mappings.pop().toDF("node", "component")
    for leaders in reversed(leader_mappings):
        labelled = leaders.join(labels.toDF("leader", "component"), "leader", "left")
        labels = labelled.select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return labels
