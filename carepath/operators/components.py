"""Connected components of records linked through shared keys.

Records are linked when they share a key value (an account, an MRN).  The
link relation is kept as the bipartite graph record — key, never as pairs of
records: a key shared by a third of all records is one node with many edges,
not a quadratic set of pairs.

Each round passes the smallest record id from records to keys and back
(two aggregates), then lets every record take the label of its label
(pointer jumping).  A label is always a record of the same component, so the
jump is safe, and it roughly halves the remaining distance on long chains: the
number of rounds grows with the logarithm of the largest component's diameter
rather than with the diameter itself.  Labels only decrease, so the rounds stop
when none changes.  Every few rounds the labels are checkpointed to the shared
folder so that the plan and the recovery lineage stay short.

The jump joins each record to the record its label names.  In a giant
component many records share that label, so the hot side is the streamed one,
which adaptive execution splits across tasks; the other side has one row per
record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepath.session import work_dir

CHECKPOINT_EVERY = 4


def connected_components(nodes: DataFrame, node: str, memberships: DataFrame, key: str,
                         max_rounds: int = 1000) -> DataFrame:
    """``(node, component, component_size)`` where ``component`` is the smallest node id of the component.

    ``nodes`` lists every node (isolated ones included); ``memberships`` holds
    ``(node, key)`` links with non-NULL keys.  Raises when ``max_rounds`` pass
    without convergence.
    """
    work_dir(nodes.sparkSession)
    edges = memberships.select(node, key).filter(F.col(key).isNotNull()).distinct()
    labels = nodes.select(node).distinct().withColumn("component", F.col(node))
    held = None
    for round_no in range(1, max_rounds + 1):
        key_labels = (edges.join(labels, node).groupBy(key).agg(F.min("component").alias("_key_label")))
        offered = edges.join(key_labels, key).groupBy(node).agg(F.min("_key_label").alias("_offered"))
        proposed = (labels.join(offered, node, "left")
                    .select(node, F.col("component").alias("_old"),
                            F.least("component", F.coalesce("_offered", "component")).alias("component")))
        # Jump through the stored labels of the last round, not the ones being
        # computed: the same shortcut, without evaluating this round twice.
        parents = labels.select(F.col(node).alias("_via"), F.col("component").alias("_jump"))
        updated = (proposed.join(parents, F.col("component") == F.col("_via"), "left")
                   .select(node, F.least("component", F.coalesce("_jump", "component")).alias("component"), "_old")
                   .select(node, "component", (F.col("component") < F.col("_old")).alias("_changed")))
        updated = updated.checkpoint() if round_no % CHECKPOINT_EVERY == 0 else updated.persist()
        changed = updated.filter(F.col("_changed")).count()
        if held is not None:
            held.unpersist()
        held = updated
        labels = updated.drop("_changed")
        if changed == 0:
            sizes = labels.groupBy("component").agg(F.count("*").alias("component_size"))
            return labels.join(sizes, "component").select(node, "component", "component_size")
    raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
