"""Identity resolution: customer ids of one person joined into clusters.

Two ids are linked when their payloads carry the same normalized name and
the same valid birthdate. Clusters are the connected components of these
links, labelled by their smallest id.

Links are built as stars (each id to the smallest id sharing its name and
birthdate), never as all pairs of a group, and components are found by
iterated minimum-label propagation over those edges, with lineage cut by a
written table in the shared storage every few rounds.
"""

from __future__ import annotations

import sys

import unicodedata

import pandas as pd
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# The UDF's code travels with the task, so executors need not have this
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

from eventmart.functions.dates import valid_date
from eventmart.session import materialize


def _normalize_names(names: pd.Series) -> pd.Series:
    def norm(s):
        if s is None:
            return None
        return unicodedata.normalize("NFC", " ".join(s.split())).casefold()

    return names.map(norm)


normalize_name = F.pandas_udf(_normalize_names, StringType())


def identity_links(nested: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes (normalized customer ids) and star edges between ids of one person."""
    payload = nested.where(F.col("data").isNotNull()).select(
        F.lower(F.trim(F.col("data.customer_id"))).alias("cid"),
        F.col("data.name").alias("name"),
        F.col("data.birthdate").alias("birthdate"),
    ).where(F.col("cid").isNotNull() & (F.col("cid") != ""))
    # Written once: names are normalized for distinct rows only, and not for every event.
    triples = materialize(payload.distinct(), "identity-payloads")
    nodes = triples.select("cid").distinct()
    person = triples.select(
        "cid", normalize_name(F.col("name")).alias("n"), valid_date("birthdate").alias("b")
    ).where(F.col("n").isNotNull() & (F.col("n") != "") & F.col("b").isNotNull())
    person = materialize(person.distinct(), "identity-persons")
    groups = person.groupBy("n", "b").agg(F.min("cid").alias("hub"))
    edges = person.join(groups, ["n", "b"]).where(F.col("cid") != F.col("hub")).select(
        F.col("cid").alias("src"), F.col("hub").alias("dst")
    ).distinct()
    return nodes, edges


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 200, checkpoint_every: int = 3) -> DataFrame:
    """Smallest node of each node's connected component.

    Each round (1) sends every node's label across its edges in both
    directions and keeps the minimum, then (2) replaces each label by its own
    label's label (pointer jumping). A label is always a node of the same
    component no larger than the node, so at the fixed point every component
    carries its smallest node; pointer jumping halves long chains each round,
    so rounds grow with the logarithm of the component diameter. Reaching
    ``max_rounds`` without a fixed point raises instead of returning partial
    clusters.
    """
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = materialize(both, "identity-edges")
    labels = materialize(nodes.select(F.col("cid").alias("node"), F.col("cid").alias("label")), "identity-labels")
    persisted = []
    for i in range(max_rounds):
        sent = both.join(labels, both.src == labels.node).select(F.col("dst").alias("node"), "label")
        spread = labels.unionByName(sent).groupBy("node").agg(F.min("label").alias("label"))
        hop = spread.select(F.col("node").alias("_target"), F.col("label").alias("_hop"))
        new = spread.join(hop, spread.label == hop._target, "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("_hop"), F.col("label"))).alias("label")
        )
        if (i + 1) % checkpoint_every == 0:
            new = materialize(new, "identity-labels")
        else:
            new = new.persist(StorageLevel.MEMORY_AND_DISK)
            persisted.append(new)
        old = labels.withColumnRenamed("label", "old")
        changed = new.join(old, "node").where(F.col("label") != F.col("old")).limit(1).count()
        labels = new
        if changed == 0:
            break
    else:
        raise RuntimeError(f"identity components did not settle in {max_rounds} rounds")
    labels = materialize(labels, "identity-labels")
    for df in persisted:
        df.unpersist()
    return labels


def identity_clusters(nested: DataFrame) -> DataFrame:
    """One row per normalized customer id: its cluster id and cluster size."""
    nodes, edges = identity_links(nested)
    edges = materialize(edges, "identity-links")
    # Most ids have no links; they are clusters of their own and stay out of the rounds.
    linked = edges.select(F.explode(F.array("src", "dst")).alias("cid")).distinct()
    found = connected_components(linked, edges)
    sizes = found.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    joined = found.join(sizes, "label").select(F.col("node").alias("customer_id"), F.col("label").alias("cluster_id"), "cluster_size")
    # Apart from the others, so that a reader of larger clusters only need not look at every id.
    alone = nodes.join(found, F.col("cid") == F.col("node"), "left_anti").select(
        F.col("cid").alias("customer_id"), F.col("cid").alias("cluster_id"), F.lit(1).cast("long").alias("cluster_size")
    )
    return joined.unionByName(alone)
