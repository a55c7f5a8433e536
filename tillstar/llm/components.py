"""Connected components of the document graph."""

from pyspark.sql import DataFrame

from tillstar.operators.components import contract_graph, resolve_components
from tillstar.sources.scratch import ScratchDir


def link_components(edges: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Assign a ``component`` to each ``node`` of the materialized ``edges`` (``low``, ``high``).

    Distributed graph contraction runs until no edges remain, so no task has to hold the full graph.
    """
    merges, empty_edges = contract_graph(
        edges.select("low", "high"), scratch, leaving=0
    )
    return scratch.keep(
        resolve_components(merges) if merges else empty_edges.toDF("node", "component")
    )
