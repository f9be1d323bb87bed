"""PageRank on an undirected graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from trunkline.operators.graph.adjacency import to_bidirectional_edges, messenger
from trunkline.storage.scratch import IterationState, materialize

_CHECKPOINT_INTERVAL = 5


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute the `degree` and PageRank `score` of each `node`. Scores start at 1 and always sum to the node count.

    Parallel edges are deduplicated. Isolated nodes distribute their score evenly across all nodes. They all
    have the same score, which is tracked as a scalar, so no iteration needs a global sum.
    """
    directed_edges = materialize(
        to_bidirectional_edges(edges.select("a", "b")).distinct()
    )
    state = IterationState()
    scores = state.advance(
        directed_edges.groupBy("node").agg(
            count("*").alias("degree"), lit(1.0).alias("score")
        )
    )
    isolated_fraction = 1 - scores.count() / max(nodes.count(), 1)
    isolated_score = 1.0

    with messenger(directed_edges) as send_messages:
        for iteration in range(1, iterations + 1):
            isolated_score = 1 - damping + damping * isolated_fraction * isolated_score
            score = isolated_score + damping * F.sum(col("score") / col("degree"))
            messages_by_node = send_messages(scores).groupBy(
                col("neighbour").alias("node")
            )
            scores = messages_by_node.agg(
                count("*").alias("degree"), score.alias("score")
            )
            if iteration % _CHECKPOINT_INTERVAL == 0 or iteration == iterations:
                scores = state.advance(scores)
    return nodes.join(scores, "node", "left").fillna(
        {"degree": 0, "score": isolated_score}
    )
