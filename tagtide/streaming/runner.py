"""Run streaming queries until all available input is processed."""

from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tagtide.session import temporary_settings

STREAM_SETTINGS = {
    # Keep state on local disk, backed by the checkpoint, rather than on the executors' heaps.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.multipleWatermarkPolicy": "min",
    # Retain every batch's progress update, since a run's row counts are summed from them.
    "spark.sql.streaming.numRecentProgressUpdates": "1000000",
}


def build_foreach_batch_sink(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    output_mode: str = "append",
) -> DataStreamWriter:
    """Build a ``foreachBatch`` sink. ``process_batch`` must be idempotent to handle retries."""
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return writer.option("checkpointLocation", checkpoint_dir)


def build_parquet_sink(
    stream: DataFrame, path: str, checkpoint_dir: str
) -> DataStreamWriter:
    """Build a sink that appends each row to a Parquet directory exactly once."""
    return stream.writeStream.format("parquet").options(
        path=path, checkpointLocation=checkpoint_dir
    )


def run_available_now(
    spark: SparkSession, *sinks: DataStreamWriter
) -> list[StreamingQuery]:
    """Run the sinks concurrently on all available input and return the completed queries."""
    queries = []
    with ExitStack() as stack:
        # A query copies the session's settings when it starts.
        with temporary_settings(spark, STREAM_SETTINGS):
            for sink in sinks:
                queries.append(sink.trigger(availableNow=True).start())
                stack.callback(queries[-1].stop)
        for query in queries:
            query.awaitTermination()
    return queries


def append_and_count(stream: DataFrame, path: str, checkpoint_dir: str) -> int:
    """Append all available input to a Parquet directory and return this run's row count."""
    observed = stream.observe("written", F.count("*"))
    (query,) = run_available_now(
        stream.sparkSession, build_parquet_sink(observed, path, checkpoint_dir)
    )
    return sum(
        row[0]
        for progress in query.recentProgress
        for row in progress.observedMetrics.values()
    )
