"""Group adjacent warm grid cells into regions using connected components."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
    rint,
    struct,
    xxhash64,
)

from tillcast.joins import null_safe_join
from tillcast.operators.placing import get_promo_cell_days
from tillcast.rules import DEFAULT_RULES, Rules
from tillcast.schemas import LOCATION_DAY_KEY
from tillcast.sources.workspace import materialize

# (north, east) offsets for four of a cell's eight neighbours. Edges are undirected, so the rest are redundant.
_FORWARD_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def warm_regions(weather: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Assign each date's promotion cells to connected regions of adjacent warm cells.

    Cells are adjacent if they share a side or corner; longitudes do not wrap. A region is identified by its cell
    with the lowest latitude, then longitude. Neither a date nor a region has to fit in a single task.
    """
    cells_per_degree = 10.0**rules.decimals
    grid_cols = {
        "row": rint(col("lat") * cells_per_degree),
        "column": rint(col("lng") * cells_per_degree),
    }
    warm_cells = (
        get_promo_cell_days(weather, rules)
        .select(*LOCATION_DAY_KEY)
        .withColumns(grid_cols)
    )
    # The generated node IDs are non-deterministic, so materialize them before use.
    cells = materialize(
        warm_cells.withColumn("node", monotonically_increasing_id()), "warm-cells"
    )

    neighbours = [
        struct(
            (col("row") + row_offset).alias("row"),
            (col("column") + col_offset).alias("column"),
        )
        for row_offset, col_offset in _FORWARD_NEIGHBOUR_OFFSETS
    ]
    candidates = cells.select("node", "date", inline(array(*neighbours)))
    edges = candidates.join(
        cells.select("date", *grid_cols, col("node").alias("other")),
        ["date", *grid_cols],
    )
    components = find_connected_components(edges.select("node", "other"))

    labelled = materialize(
        _relabel(cells.select(*LOCATION_DAY_KEY, "node"), "node", components), "regions"
    )
    first_cell = F.min(
        struct(col("lat").alias("region_lat"), col("lng").alias("region_lng"))
    )
    regions = labelled.groupBy("node").agg(
        first_cell.alias("first"), F.count("*").alias("region_cells")
    )
    return null_safe_join(labelled, regions, ["node"], "left").select(
        *LOCATION_DAY_KEY, "first.*", "region_cells"
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the edge list (``node``, ``other``) to its component's representative, ``leader``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration maps every node to the
    lowest-hash node among itself and its neighbours, then contracts the graph to those leaders. The graph shrinks
    by a constant factor on average, so even a long chain needs only a logarithmic number of iterations.
    """
    leader_mappings = []
    edges = materialize(edges, "edges")
    for seed in count():
        candidates = edges.selectExpr(
            "stack(4, node, node, node, other, other, node, other, other) AS (node, choice)"
        )
        leader = min_by("choice", xxhash64(lit(seed), "choice"))
        leaders = materialize(
            candidates.groupBy("node").agg(leader.alias("leader")), "leaders"
        )
        leader_mappings.append(leaders)
        contracted_edges = _relabel(
            _relabel(edges, "node", leaders), "other", leaders
        ).filter("node <> other")
        canonical_edges = contracted_edges.selectExpr(
            "least(node, other) AS node", "greatest(node, other) AS other"
        )
        edges = materialize(canonical_edges.distinct(), "edges")
        if edges.isEmpty():
            break

    # Compose the mappings in reverse so each join is bounded by the size of its own iteration.
    components = leader_mappings.pop()
    for leaders in reversed(leader_mappings):
        components = _relabel(leaders, "leader", components)
    return components


def _relabel(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node ID in ``column`` with its leader, leaving unmapped nodes unchanged."""
    mapping = leaders.selectExpr(f"node AS {column}", "leader AS replacement")
    mapped = null_safe_join(df, mapping, [column], "left")
    return mapped.withColumn(column, coalesce("replacement", column)).drop(
        "replacement"
    )
