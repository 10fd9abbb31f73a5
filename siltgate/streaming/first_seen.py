"""Streaming deduplication with no limit on how late a duplicate can arrive."""

from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

from siltgate.functions.columns import quoted
from siltgate.session import settings
from siltgate.sources.files import IncrementalSource, stream_table
from siltgate.sources.tables import AppendTable
from siltgate.streaming.drain import drain

# Without a watermark, state can never be evicted, so it must be stored on disk.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def append_first_seen(
    new: IncrementalSource, target: AppendTable, arrival: str
) -> bool:
    """Append each distinct row once, with its minimum ``arrival`` in the first batch containing it.

    Rows are duplicates if they match on every column except ``arrival``. The target is never read,
    so the cost of a batch does not depend on the target's size. This uses an aggregation instead of
    ``dropDuplicates`` because it collapses duplicates before the shuffle and controls which one is
    kept. A row is new if it has appeared only in the current micro-batch.
    """
    store, stream_df = target.store, new.stream
    if new.rows_of:
        # Stage the rows first: Spark can only keep state for a stream of the actual rows.
        name = f"{target.name}_arrivals"
        comment = f"All rows that were offered to {target.name}."
        arrivals_table = AppendTable(
            store, name, new.like.schema, comment, owner=target
        )
        drain(new, arrivals_table, arrivals_table.write)
        stream_df = stream_table(store, name).stream
    dedup_keys = [quoted(column) for column in stream_df.columns if column != arrival]
    deduped_df = (
        stream_df.withColumn("_batch_time", current_timestamp())
        .groupBy(*dedup_keys)
        .agg(
            F.min(quoted(arrival)).alias(arrival),
            (F.min("_batch_time") == F.max("_batch_time")).alias("_new"),
        )
        .filter("_new")
    )
    conf = {
        key: store.spark.conf.get(key, value)
        for key, value in _ROCKSDB_STATE_SETTINGS.items()
    }
    with settings(store.spark, conf):
        return drain(
            IncrementalSource(deduped_df, deduped_df),
            target,
            target.write,
            output_mode="update",
        )
