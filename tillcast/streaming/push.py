"""Streaming feature push: every new feature row goes to the offline history
and into the online latest-per-key snapshot, exactly once across restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillcast.operators.latest import SnapshotStore


def push_features(
    stream: DataFrame,
    history_path: str,
    snapshot: SnapshotStore,
    checkpoint: str,
    available_now: bool = True,
):
    """Run the push stream.

    Each micro-batch is written to its own history folder (``batch=<id>``)
    with overwrite, and folded into snapshot version ``id + 1`` built from the
    newest earlier version.  A batch replayed after a failure rewrites the
    same folder and the same version, so neither output loses or repeats
    rows; the checkpoint records which batches are done.
    """

    def write_batch(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{history_path}/batch={batch_id:08d}")
        snapshot.fold(df, version=batch_id + 1)

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query
