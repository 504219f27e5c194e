"""Iterative algorithms on the user-user graph and the bipartite user-movie graph."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from reelkin.functions.kernels import join_up
from reelkin.operators.matrix import Axis, RatingMatrix
from reelkin.plans.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_aggregates,
    release,
)
from reelkin.plans.skew import look_up
from reelkin.settings import ROWS_PER_TASK


def _contract_graph(
    edges: DataFrame, iteration: int
) -> tuple[DataFrame, int, DataFrame]:
    """Merge each node into the node with the lowest hash among itself and its neighbours.

    The hash is seeded with ``iteration``, so the order differs each time. Returns the
    ``(node_id, parent_id)`` mapping, its row count, and the edges between different parents.
    """
    min_hash_node = f"if(xxhash64({iteration}, node_id) < xxhash64({iteration}, other_id), node_id, other_id)"
    parents, n_nodes = materialize_with_count(
        edges.selectExpr(
            "explode(array(node_id, other_id)) AS node_id", f"{min_hash_node} AS first"
        )
        .groupBy("node_id")
        .agg(expr(f"min_by(first, xxhash64({iteration}, first)) AS parent_id"))
    )
    for _ in range(2):
        edges = look_up(edges, parents, "node_id", n_nodes)
        edges = edges.selectExpr("other_id AS node_id", "parent_id AS other_id")
    edges = edges.filter("node_id != other_id").selectExpr(
        "least(node_id, other_id) AS node_id", "greatest(node_id, other_id) AS other_id"
    )
    return parents, n_nodes, edges.distinct()


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of materialized ``(node_id, other_id)`` edges.

    Returns ``(node_id, component_id, component_size)``, where ``component_id`` is the component's
    lowest node id. Each contraction shrinks the graph by a constant factor, even on a path graph
    (Bögeholz, Brand and Todor, "In-database Connected Component Analysis", 2020). Once the edge
    count is small enough, the remaining graph is solved in a single task.
    """
    levels = []
    for iteration in count():
        parents, n_nodes, edges = _contract_graph(edges, iteration)
        levels.append((parents, n_nodes))
        edges, n_edges = materialize_with_count(edges)
        if n_edges <= ROWS_PER_TASK.of(edges.sparkSession):
            break

    roots = edges.groupBy().applyInArrow(join_up, "node_id BIGINT, parent_id BIGINT")
    n_roots = min(2 * n_edges, n_nodes)
    for parents, n_nodes in reversed(levels):
        with_roots = look_up(
            parents, roots.toDF("parent_id", "root_id"), "parent_id", n_roots, "left"
        )
        roots = materialize(
            with_roots.selectExpr("node_id", "nvl(root_id, parent_id) AS parent_id")
        )
        n_roots = n_nodes

    components = roots.groupBy("parent_id").agg(
        F.min("node_id").alias("component_id"), F.count("*").alias("component_size")
    )
    return look_up(roots, components, "parent_id", n_roots).drop("parent_id")


def compute_k_core(matrix: RatingMatrix, min_movies: int, min_raters: int) -> DataFrame:
    """Return the largest set of cells in which every user and movie meets its minimum degree.

    Users and movies below their minimum are pruned until none remain. The cells are never
    rewritten: each iteration only reads the cells of newly pruned nodes and decrements the degrees
    of their neighbours.
    """
    axes = {"user": matrix.users, "item": matrix.items}
    below_min_degree = f"size < if(axis = 'user', {min_movies}, {min_raters})"

    def select_ids(nodes: DataFrame, axis_name: str) -> DataFrame:
        return nodes.filter(f"axis = '{axis_name}'").selectExpr(f"id AS {axis_name}_id")

    def get_degrees(axis_name: str, axis: Axis) -> DataFrame:
        return axis.sizes.selectExpr(
            f"'{axis_name}' AS axis", f"{axis.key} AS id", "size"
        )

    def get_degree_deltas(
        pruned: DataFrame, n_pruned: int, axis_name: str, other_axis: str
    ) -> DataFrame:
        cells = axes[axis_name].look_up(
            matrix.seen, select_ids(pruned, axis_name), "left_semi", n_pruned
        )
        return cells.selectExpr(
            f"'{other_axis}' AS axis", f"{other_axis}_id AS id", "-1L AS size"
        )

    nodes = get_degrees("user", matrix.users).union(get_degrees("item", matrix.items))
    n_to_prune = nodes.filter(below_min_degree).count()
    while n_to_prune:
        previous_nodes = nodes
        to_prune = nodes.filter(below_min_degree)
        nodes, stats = materialize_with_aggregates(
            nodes.filter(f"NOT {below_min_degree}")
            .union(get_degree_deltas(to_prune, n_to_prune, "user", "item"))
            .union(get_degree_deltas(to_prune, n_to_prune, "item", "user"))
            .groupBy("axis", "id")
            .agg(F.sum("size").alias("size"))
            .filter("size > 0"),
            short=expr(f"count_if({below_min_degree})"),
        )
        n_to_prune = stats["short"]
        release(previous_nodes)

    cells = matrix.cells
    for axis_name, axis in axes.items():
        cells = axis.look_up(cells, select_ids(nodes, axis_name), "left_semi")
    return cells
