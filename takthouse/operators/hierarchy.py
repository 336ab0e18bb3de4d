"""Transitive closure of a parent-child table of any depth, tolerating cycles and missing parents."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, posexplode

from takthouse.session import materialize


def build_closure_table(
    nodes: DataFrame, node_column: str, parent_column: str
) -> DataFrame:
    """Return one row per node and `ancestor` with their `distance`. Each node is its own ancestor at distance 0.

    A parent missing from `nodes` is listed as an ancestor and ends the path. Each iteration doubles the distance
    covered, so depth d takes log2(d) iterations. Keeping only the shortest distance ensures termination on cycles.
    """
    closure = nodes.select(
        node_column,
        posexplode(array(node_column, parent_column)).alias("distance", "ancestor"),
    )
    closure = closure.filter(col("ancestor").isNotNull())
    depth = 1
    while True:
        frontier = closure.filter(col("distance") == depth).select(
            node_column, col("ancestor").alias("_via")
        )
        extensions = closure.select(
            col(node_column).alias("_via"),
            "ancestor",
            (col("distance") + depth).alias("distance"),
        )
        observation = Observation()
        closure = materialize(
            closure.unionByName(frontier.join(extensions, "_via").drop("_via"))
            .groupBy(node_column, "ancestor")
            .agg(F.min("distance").alias("distance"))
            .observe(observation, F.max("distance").alias("distance")),
            "ancestry",
        )
        depth *= 2
        if observation.get["distance"] != depth:
            return closure
