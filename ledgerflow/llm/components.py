"""Connected components of a link table, without gathering a component anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(doc_id, class_id) for every end of ``links`` (a, b); class_id is the component's smallest id.

    Every node points to a smaller node of its component. In each pass, the two
    ends of a link and the nodes they point to take the smallest of those, and
    then every node takes what its target points to. Minima combine before
    the shuffle, so a node with very many links costs no more than others.
    """
    links = links.filter("a <> b")
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    labels = stored(
        both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least")).select(
            "node", F.least("node", "least").alias("label")
        ),
        "components",
    )
    while True:
        of_a = labels.select(F.col("node").alias("a"), F.col("label").alias("label_a"))
        of_b = labels.select(F.col("node").alias("b"), F.col("label").alias("label_b"))
        ends = links.join(of_a, "a").join(of_b, "b").filter("label_a <> label_b")
        offers = ends.select(
            F.explode(F.array("a", "b", "label_a", "label_b")).alias("node"), F.least("label_a", "label_b").alias("label")
        )
        old = labels.select("node", "label", F.col("label").alias("old"))
        hooked = (
            old.unionByName(offers, allowMissingColumns=True)
            .groupBy("node")
            .agg(F.min("label").alias("label"), F.min("old").alias("old"))
        )
        target = labels.select(F.col("node").alias("label"), F.col("label").alias("further"))
        moved = hooked.join(target, "label").select("node", F.least("label", "further").alias("label"), "old")
        moved = stored(moved, "components")
        labels = moved.select("node", "label")
        if moved.filter("label <> old").isEmpty():
            return labels.select(F.col("node").alias("doc_id"), F.col("label").alias("class_id"))
