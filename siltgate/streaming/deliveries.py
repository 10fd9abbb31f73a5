"""Incremental processing of a batch table that is loaded in complete, numbered deliveries.

Only delivery numbers are collected to the driver. A ``transform`` must keep the delivery column.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from siltgate.sources.files import DELIVERY
from siltgate.sources.scratch import workspace
from siltgate.sources.store import Store
from siltgate.sources.tables import AppendTable, StoredTable

Transform = Callable[[DataFrame], DataFrame]


def for_each_new_delivery(
    df: DataFrame,
    target: StoredTable,
    handle: Callable[[DataFrame, str], object],
    transform: Transform = lambda df: df,
) -> None:
    """Call ``handle`` on each delivery not in ``target``, in ascending order, labelled by number.

    A backlog is first written out partitioned by delivery, so a source that is not partitioned
    that way is scanned once rather than once per delivery.
    """
    pending = _new_deliveries(df, target)
    backlog_df = transform(df.filter(col(DELIVERY).isin(list(pending))))
    with workspace(df.sparkSession) as temp_dir:
        if len(pending) > 1:
            backlog_df.write.parquet(temp_dir, partitionBy=DELIVERY)
            schema = backlog_df.schema.toNullable()
            backlog_df = (
                df.sparkSession.read.schema(schema).parquet(temp_dir).to(schema)
            )
        for delivery, label in pending.items():
            handle(backlog_df.filter(col(DELIVERY) == delivery), label)


def append_new_deliveries(
    store: Store, name: str, df: DataFrame, transform: Transform, comment: str
) -> AppendTable:
    """Transform and append all deliveries that are not yet in the table, in one pass."""
    table = AppendTable(store, name, transform(df).schema, comment)
    pending = _new_deliveries(df, table)
    table.write_each(
        transform(df.filter(col(DELIVERY).isin(list(pending)))), DELIVERY, pending
    )
    return table


def _new_deliveries(df: DataFrame, table: StoredTable) -> dict[int, str]:
    numbers = [number for (number,) in df.select(DELIVERY).distinct().collect()]
    if None in numbers:
        raise ValueError(f"rows for {table.name} must all have a delivery number")
    return {
        number: str(number)
        for number in sorted(numbers)
        if not table.holds(str(number))
    }
