"""Connected components of links between documents, fingerprints or texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.operators.identity import connected_components


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For each end of the links (src, dst): the smallest node that it is connected to.

    Columns: node, root. No links give no rows. Work and state stay distributed;
    the rounds grow with the logarithm of the longest chain.
    """
    nodes = links.select(F.col("src").alias("cid")).union(links.select("dst")).distinct()
    return connected_components(nodes, links).select("node", F.col("label").alias("root"))
