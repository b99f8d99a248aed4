"""Identity groups: user ids linked, transitively, by shared sessions.

The links form a bipartite graph of users and sessions. Connected groups
are found by min-label propagation over that graph: every session takes the
smallest label of its users, every user the smallest label of its sessions,
until no label changes. Each round is two grouped aggregations over the
distinct (user, session) edges, so no pairs of users are ever formed, and
the labels are checkpointed every round to keep the plan short.

A label is always a user id of the same group, so each round also lets a
user take its label's own label (pointer jumping). Propagation alone needs
as many rounds as the longest chain of linked users; with the jump a chain
settles in a number of rounds that grows with the logarithm of its length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.sources.tables import ensure_checkpoint_dir


def connected_groups(edges: DataFrame) -> DataFrame:
    """``user_id, group_id`` for the users of ``edges`` (user_id, session):
    ``group_id`` is the smallest user id reachable through shared sessions."""
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    edges = edges.checkpoint(eager=True)
    labels = edges.select("user_id").distinct().withColumn("label", F.col("user_id")).checkpoint(eager=True)
    while True:
        # Written out, so that a session of very many users can be split in the next join.
        session_label = edges.join(labels, "user_id").groupBy("session").agg(F.min("label").alias("label")).checkpoint()
        offered = edges.join(session_label, "session").groupBy("user_id").agg(F.min("label").alias("offer"))
        proposed = labels.join(offered, "user_id", "left").select(
            "user_id",
            F.least("label", F.coalesce("offer", "label")).alias("proposed"),
            F.col("label").alias("old"),
        )
        # Many users share a group's label, so this join key is hot; the other
        # side has one row per key and adaptive skew handling splits the hot side.
        via = labels.select(F.col("user_id").alias("_via"), F.col("label").alias("_jump"))
        updated = (
            proposed.join(via, proposed["proposed"] == via["_via"], "left")
            .select(
                "user_id",
                F.least("proposed", F.coalesce("_jump", "proposed")).alias("new"),
                "old",
            )
            .checkpoint(eager=True)
        )
        changed = updated.where(F.col("new") != F.col("old")).limit(1).count()
        labels = updated.select("user_id", F.col("new").alias("label"))
        if changed == 0:
            return labels.withColumnRenamed("label", "group_id")


def user_identity_groups(events: DataFrame) -> DataFrame:
    """Every non-null user id with its group (smallest id) and the group's size."""
    users = events.where(F.col("user_id").isNotNull()).select(F.col("user_id").cast("long").alias("user_id")).distinct()
    edges = events.where(F.col("user_id").isNotNull() & F.col("session").isNotNull()).select(
        F.col("user_id").cast("long").alias("user_id"), "session"
    ).distinct()
    groups = connected_groups(edges)
    assigned = users.join(groups, "user_id", "left").select(
        "user_id", F.coalesce("group_id", "user_id").alias("group_id")
    )
    # Written out, both sides of the join are plain exchanges, which adaptive
    # execution splits where one group holds most users.
    assigned = assigned.checkpoint()
    sizes = assigned.groupBy("group_id").agg(F.count(F.lit(1)).cast("long").alias("group_size")).checkpoint()
    return assigned.join(sizes, "group_id").select("user_id", "group_id", "group_size")
