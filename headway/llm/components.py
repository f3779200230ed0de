"""Connected components of a link table, computed with joins only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.llm.steps import settle


def _lowest(pairs: DataFrame) -> DataFrame:
    """Per ``a``, the smallest node among itself and its ``b`` neighbours.
    Stored, so that the join that follows can split a node with very many
    neighbours over several tasks."""
    return settle(
        pairs.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low")),
        "components-lowest",
    )


def _state(pairs: DataFrame) -> tuple:
    row = pairs.agg(
        F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)")).alias("digest")
    ).first()
    return row["n"], row["digest"]


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Root of every linked node: rows ``(node, root)``, where ``root`` is the
    smallest node reachable over the links.

    ``links`` names undirected edges in two columns of one orderable integer
    type; repeated edges, self-links and NULL ends are allowed and add nothing.
    Nodes without a link to another node are not returned; no links give no rows.

    Each round hangs a node's larger neighbours, then its smaller ones, on its
    smallest neighbour. The graph shrinks to stars in about log(n) rounds, and
    every round aggregates before it shuffles.
    """
    edges = settle(
        links.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"))
        .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("a") != F.col("b")))
        .distinct(),
        "components-links",
    )
    state = _state(edges)
    while state[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = settle(
            both.join(_lowest(both), "a")
            .where(F.col("b") > F.col("a"))
            .select(F.col("b").alias("a"), F.col("low").alias("b"))
            .distinct(),
            "components-larger",
        )
        hung = larger.join(_lowest(larger), "a")
        edges = settle(
            hung.where(F.col("b") != F.col("low"))
            .select(F.col("b").alias("a"), F.col("low").alias("b"))
            .unionByName(hung.select("a", F.col("low").alias("b")))
            .distinct(),
            "components-stars",
        )
        before, state = state, _state(edges)
        if state == before:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
