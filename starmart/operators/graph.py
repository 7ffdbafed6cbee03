"""Connected components of records linked by shared attribute values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.sources.store import stored


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``nodes`` has one column ``id``; ``links`` has (``id``, ``value``) pairs,
    and two nodes sharing a value are linked.  Labels propagate through the
    node-value graph: each round, every value takes the smallest label of its
    nodes and every node the smallest label of its values.  Both steps are
    aggregations that combine partially before the shuffle, so a value
    shared by a huge number of nodes costs one row per task.  Values of a
    single node link nothing and are left out from the start; the node-value
    join is split by adaptive execution if a value is skewed.  After each
    round every node also takes its label's label (pointer jumping): labels
    are always node ids of the same component and never grow, so this is
    safe and lets a long chain settle in logarithmically many rounds.
    Labels are stored each round so the plan stays short.  Rounds stop
    when no label changes; they end, since labels only ever shrink.  Returns (``id``, ``component``).
    """
    links = stored(links.where(F.col("value").isNotNull()).select("id", "value").distinct(), "links")
    shared = links.groupBy("value").agg(F.count(F.lit(1)).alias("nodes")).where("nodes > 1").select("value")
    links = stored(links.join(shared, "value", "left_semi"), "shared-links")
    linked = links.select("id").distinct().join(nodes, "id", "left_semi")
    labels = stored(linked.select("id", F.col("id").alias("label")), "labels")
    changed = 1
    while changed:
        value_label = links.join(labels, "id").groupBy("value").agg(F.min("label").alias("vlabel"))
        offered = links.join(value_label, "value").groupBy("id").agg(F.min("vlabel").alias("offer"))
        stepped = labels.join(offered, "id", "left").select(
            "id", "label", F.least("label", F.coalesce("offer", "label")).alias("step")
        )
        jump = stepped.select(F.col("id").alias("step"), F.col("step").alias("jump"))
        jumped = stepped.join(jump, "step", "left").select("id", "label", F.least("step", F.coalesce("jump", "step")).alias("new_label"))
        new = stored(jumped, "labels")
        changed = new.where(F.col("new_label") != F.col("label")).limit(1).count()
        labels = new.select("id", F.col("new_label").alias("label"))
    # Nodes without a shared value took no part in the rounds.
    return nodes.select("id").distinct().join(labels, "id", "left").select("id", F.coalesce("label", "id").alias("component"))


def component_sizes(labels: DataFrame) -> DataFrame:
    """(id, component, component_size); sizes aggregate partially per task."""
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select("id", "component", "component_size")
