"""Property-based tests comparing executor-side numeric kernels with brute-force results."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from reelkin.functions.kernels import DenseVectors, SparseCentres, join_up
from tests.support import squared_distances

rng_strategy = st.integers(0, 2**32).map(np.random.default_rng)
hypothesis_settings = settings(max_examples=25, deadline=None, database=None)


@hypothesis_settings
@given(rng_strategy, st.integers(1, 40), st.integers(1, 6))
def test_nearest_centroid(rng, n_users, k):
    points = rng.integers(0, 3, (n_users, 9)) * 1.0
    centroids = rng.integers(0, 4, (k, 9)) / 2
    points[:, 0], centroids[:, 0], centroids[:, 1] = 1, 0, 1
    clusters, items = centroids.nonzero()
    table = pa.table(
        {
            "cluster_id": clusters * 2,
            "item_id": items,
            "weight": centroids[clusters, items],
        }
    )
    actual = SparseCentres(table).nearest(
        pa.array([point.nonzero()[0] for point in points]),
        pa.array([point[point > 0] for point in points]),
    )
    distances = squared_distances(points, centroids)
    assert (
        actual.field("cluster_id").to_pylist()
        == (distances.argmin(axis=1) * 2).tolist()
    )
    assert actual.field("sq_distance").to_pylist() == distances.min(axis=1).tolist()


@hypothesis_settings
@given(rng_strategy, st.integers(1, 2000), st.integers(1, 900))
def test_top_k_dot_products_with_many_ties(rng, n_movies, max_k):
    movies = rng.integers(-4, 5, (n_movies, 3)) * 1.0
    queries = rng.integers(-2, 3, (9, 3))
    k_per_query = rng.integers(1, max_k + 1, 9)
    query_data = {
        "query_id": range(9),
        "vector": list(queries),
        "wanted": k_per_query,
        "bar": [-np.inf] * 9,
    }
    index = DenseVectors(pa.table({"item_id": range(n_movies), "vector": list(movies)}))
    (actual,) = index.search(pa.table(query_data))
    ranked = np.argsort(-queries @ movies.T, axis=1, kind="stable")
    assert actual["item_id"].to_pylist() == [
        item for row, k in zip(ranked, k_per_query) for item in row[:k]
    ]


@hypothesis_settings
@given(
    st.lists(
        st.tuples(st.integers(-20, 20), st.integers(-20, 20)), min_size=1, max_size=40
    )
)
def test_connected_components(edges):
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    actual = join_up(pa.table(list(map(list, zip(*edges))), ["node_id", "other_id"]))
    assert dict(zip(*actual.to_pydict().values())) == {
        node: min(c) for node, c in components.items()
    }
