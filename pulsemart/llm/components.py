"""Connected components of a graph represented as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsemart.llm.steps import join_materialized, stored


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component``, given materialized edges between long ids.

    The endpoints are the columns ``a`` and ``b``. Each component is labelled with one of its node
    ids. In every iteration, each node is labelled with its minimum neighbour, and nodes that share
    a label are contracted into one. After the first iteration, neighbours are ordered by a new hash
    each time, so that even a path graph shrinks by a constant factor per iteration.
    """
    label_history: list[DataFrame] = []
    while not label_history or not edges_df.isEmpty():
        endpoints = F.explode(F.array("a", "b"))
        neighbours_df = edges_df.withColumn("node", endpoints).select(
            "node", endpoints.alias("other")
        )
        priority = (
            F.xxhash64("other", F.lit(len(label_history)))
            if label_history
            else F.col("other")
        )
        labels_df = stored(
            neighbours_df.groupBy("node").agg(F.min_by("other", priority).alias("name"))
        )
        for endpoint in "ab":
            labelled_df = join_materialized(
                edges_df, labels_df.withColumnRenamed("node", endpoint), [endpoint]
            )
            edges_df = labelled_df.withColumn(endpoint, F.col("name")).drop("name")
        edges_df = stored(edges_df.filter("a <> b").distinct())
        label_history.append(labels_df)

    components_df = label_history.pop().toDF("node", "component")
    for labels_df in reversed(label_history):
        joined_df = join_materialized(
            labels_df, components_df.toDF("name", "component"), ["name"], "left"
        )
        components_df = stored(
            joined_df.selectExpr("node", "coalesce(component, name) AS component")
        )
    return components_df
