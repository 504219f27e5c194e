"""Test that streaming clustering stores each cell once, in its output, with no state store."""

from reelkin.sources.output import Output
from reelkin.streaming.clusters import stream_cluster_updates
from tests.support import rows, write_rows, write_tables


def test_new_ratings_merge_into_stored_cells_without_streaming_state(spark, tmp_path):
    first_batch = [(1, 10, 4.0, 0), (1, 10, 2.0, 1), (1, 11, 5.0, 2), (2, 12, 3.0, 3)]
    second_batch = [
        (1, 10, 3.0, 4),
        (1, 10, 3.0, 4),
        (1, 11, 9.0, 5),
        (3, 12, 1.0, 6),
        (None, 12, 1.0, 7),
    ]
    data_dir = write_tables(tmp_path / "in", ratings=first_batch)
    out_dir = tmp_path / "out"
    stream_cluster_updates(spark, data_dir, str(out_dir), k=2)
    write_rows(
        tmp_path / "in" / "ratings.parquet" / "later.parquet", "ratings", second_batch
    )
    for _ in range(2):
        members_df = stream_cluster_updates(spark, data_dir, str(out_dir), k=2)

    cells = rows(
        Output(spark, str(out_dir)).read("cells"), "user_id", "item_id", "n", "rating"
    )
    assert cells == [(1, 10, 4, 3.0), (1, 11, 1, 5.0), (2, 12, 1, 3.0), (3, 12, 1, 1.0)]
    assert rows(members_df, "user_id", "n_peers") == [(1, 0), (2, 1), (3, 1)]
    assert not (out_dir / "_stream" / "state").exists()
