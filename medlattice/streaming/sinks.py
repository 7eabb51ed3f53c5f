"""Streaming sinks with exactly-once micro-batch writes."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from medlattice.session import configured, is_local
from medlattice.sources.scratch import scratch_scope
from medlattice.sources.store import Store

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_LAST_BATCH_ID_KEY = "last_batch_id"
_INCOMING = "incoming"


def start_append_sink(
    df: DataFrame, output: str, table: str, interval: str | None = None
) -> StreamingQuery:
    """Append rows to the Parquet directory ``<output>/<table>`` using Spark's exactly-once file sink."""
    return _start(
        df,
        df.writeStream.format("parquet").option("path", f"{output}/{table}"),
        output,
        interval,
    )


def start_overwrite_sink(
    df: DataFrame, output: str, table: str, interval: str | None = None
) -> StreamingQuery:
    """Overwrite a store table with the complete result of a streaming aggregation on each micro-batch."""
    return _start_foreach_batch(
        df,
        "complete",
        lambda store, batch: store.replace(table, batch),
        output,
        interval,
    )


def start_transactional_sink(
    df: DataFrame,
    process_batch: Callable[[Store, DataFrame], None],
    output: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``process_batch`` on each micro-batch and commit its changes to the store atomically.

    The batch is written to a staging table first, so ``process_batch`` can read it repeatedly and Spark has the
    size statistics to decide whether to broadcast it.
    """

    def stage_and_process(store: Store, batch: DataFrame) -> None:
        store.replace(_INCOMING, batch)
        process_batch(store, store.read(_INCOMING))
        store.withdraw(_INCOMING)

    return _start_foreach_batch(df, output_mode, stage_and_process, output, interval)


def batch_no(store: Store) -> Column:
    """Return the current micro-batch ID as a literal column. IDs increase monotonically, even across restarts."""
    return F.lit(store.notes[_LAST_BATCH_ID_KEY]).cast("bigint")


def _start_foreach_batch(
    df: DataFrame,
    output_mode: str,
    process_batch: Callable[[Store, DataFrame], None],
    output: str,
    interval: str | None,
) -> StreamingQuery:
    store = Store(df.sparkSession, output)

    def process_idempotently(batch: DataFrame, batch_id: int) -> None:
        last_batch_id = store.notes.get(_LAST_BATCH_ID_KEY, -1)
        if batch_id not in (last_batch_id, last_batch_id + 1):
            raise RuntimeError(
                f"The checkpoint is at batch {batch_id}, but {output} holds batch {last_batch_id}"
            )
        if batch_id == last_batch_id:
            # Replay: the query stopped between the store commit and the checkpoint commit.
            # Consume the batch anyway so that stateful operators update their state.
            batch.write.format("noop").mode("append").save()
            return
        with scratch_scope(), store.transaction():
            store.notes[_LAST_BATCH_ID_KEY] = batch_id
            process_batch(store, batch)

    return _start(
        df,
        df.writeStream.outputMode(output_mode).foreachBatch(process_idempotently),
        output,
        interval,
    )


def _start(
    df: DataFrame, writer: DataStreamWriter, output: str, interval: str | None
) -> StreamingQuery:
    """Trigger a micro-batch every ``interval`` (e.g. ``"1 minute"``); if unset, process available data and stop."""
    writer = writer.option("checkpointLocation", f"{output}/checkpoint")
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    conf = df.sparkSession.conf
    defaults = {
        name: value
        for name, value in _state_store_settings(df.sparkSession).items()
        if not conf.get(name, None)
    }
    # A query copies the session config on start, so the original values can be restored immediately.
    with configured(df.sparkSession, defaults):
        return writer.start()


def _state_store_settings(spark: SparkSession) -> dict[str, str]:
    """Return the default state store settings, which the session config can override.

    State never expires, so RocksDB keeps it on disk rather than on the heap. State partitions are never coalesced
    and each opens a RocksDB instance, so local mode uses one partition per core.
    """
    settings = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    if is_local(spark):
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return settings
