"""Connected components of a graph, for the jobs that group rows into clusters, families and campaigns."""

import logging
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from zonesift.operators.sizes import write_and_measure
from zonesift.operators.skew import skew_join
from zonesift.sources.files import make_scratch_path

log = logging.getLogger(__name__)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each node of the undirected edges ``(a, b)``. Any member may be the label.

    The graph is contracted until no edges remain: each node picks a leader from itself and its neighbors, and the
    edges between different leaders form the next graph. Picking leaders by hash shrinks the graph by a constant factor
    per iteration, even on chains (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). The
    first iteration picks the smallest node instead, which collapses entire stars if their hub IDs sort first.

    Each iteration is written as a table. A checkpoint would inherit its plan's size estimate, which grows with
    repeated self-joins until query planning stalls.
    """
    scratch_dir = make_scratch_path(edges.sparkSession, "components")
    edges = edges.checkpoint()

    contractions = []
    for iteration in count():
        priority = (
            struct(xxhash64("neighbour", lit(iteration)), "neighbour")
            if iteration
            else col("neighbour")
        )
        leaders, size = write_and_measure(
            edges.withColumn("node", explode(array("a", "b")))
            .withColumn("neighbour", explode(array("a", "b")))
            .groupBy("node")
            .agg(
                min_by("neighbour", priority).alias("leader"),
                (F.count("*") / 2).alias("count"),
            ),
            f"{scratch_dir}/leaders-{iteration}",
        )
        contractions.append((leaders.drop("count"), size))

        # The count column is the node's degree, which the skew joins use to identify hot keys.
        for src, dst in ("a", "b"), ("b", "a"):
            lookup = leaders.toDF(src, f"{src}_leader", "count")
            edges = skew_join(
                edges,
                lookup.drop("count"),
                [src],
                salt_by=dst,
                table_size=size,
                key_counts=lookup,
            )
        edges, edges_size = write_and_measure(
            edges.where(col("a_leader") != col("b_leader"))
            .select(
                least("a_leader", "b_leader").alias("a"),
                greatest("a_leader", "b_leader").alias("b"),
            )
            .distinct(),
            f"{scratch_dir}/edges-{iteration}",
        )
        log.info(
            "%d edges are left after contraction %d", edges_size.rows, iteration + 1
        )
        if not edges_size.rows:
            break

    leaders, size = contractions.pop()
    components = leaders.toDF("node", "component")
    while contractions:
        leaders, _ = contractions.pop()
        leader_components = components.withColumnRenamed("node", "leader")
        member_counts = leaders.groupBy("leader").count()
        members = skew_join(
            leaders,
            leader_components,
            ["leader"],
            "left",
            salt_by="node",
            table_size=size,
            key_counts=member_counts,
        )
        components = members.select(
            "node", coalesce("component", "leader").alias("component")
        )
        if contractions:
            components, size = write_and_measure(
                components, f"{scratch_dir}/components-{len(contractions)}"
            )
    return components
