"""Run a streaming query until it has processed all available data."""

from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from siltgate.sources.files import IncrementalSource
from siltgate.sources.tables import StoredTable


def drain(
    arrivals: IncrementalSource,
    target: StoredTable,
    handle: Callable[[DataFrame, str], object],
    output_mode: str = "append",
) -> bool:
    """Pass each new micro-batch and its label to ``handle``, using ``target``'s checkpoint.

    An unfinished batch is retried on the next call with the same rows and label. Exceptions from
    ``handle`` are re-raised without Spark's wrapper. Returns whether any batch was processed.
    """
    errors, processed_batch_ids = [], []

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            handle(arrivals.rows(batch_df), str(batch_id))
            processed_batch_ids.append(batch_id)
        except Exception as error:
            errors.append(error)
            raise

    query = (
        arrivals.stream.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .queryName(f"{target.store.database}.{target.name}")
        .option("checkpointLocation", target.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    except StreamingQueryException:
        if not errors:
            raise
    finally:
        query.stop()
    if errors:
        raise errors[0]
    return bool(processed_batch_ids)
