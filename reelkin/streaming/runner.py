"""Exactly-once processing of a stream into output tables."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from reelkin.plans.scratch import materialize, scratch_scope
from reelkin.sources.output import Change, Output

_LAST_BATCH_KEY = "last_batch"


def process_available_batches(
    stream: DataFrame,
    output: Output,
    compute_changes: Callable[[DataFrame], Mapping[str, Change]],
) -> None:
    """Process all available input files, converting each micro-batch into table changes.

    Spark checkpoints the stream's offsets and state in the output directory. Each batch's changes
    are committed together with its batch ID, so a batch replayed after a restart is not applied
    twice. Scratch tables are released after each batch.
    """

    @scratch_scope()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Read the full batch even on replay, because Spark only updates its state when it is read.
        materialized_df = materialize(batch_df, reader=output.spark)
        if batch_id > output.notes.get(_LAST_BATCH_KEY, -1):
            output.stage(**compute_changes(materialized_df))
            output.note(**{_LAST_BATCH_KEY: batch_id})
            output.commit()

    query = (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode("update")
        .option("checkpointLocation", f"{output.folder}/_stream")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if _LAST_BATCH_KEY not in output.notes:
        output.publish(
            **compute_changes(output.spark.createDataFrame([], stream.schema))
        )
