"""A single job that maintains current and history tables for any number of CSV change feeds."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, struct

from siltgate.functions.columns import quoted, union_all
from siltgate.operators.changes import VALID_FROM, ChangeFeed
from siltgate.sources.files import Files
from siltgate.sources.store import Store
from siltgate.streaming.steps import CurrentTable, HistoryTable, Step, StreamingTable
from siltgate.streaming.workflow import Workflow


@dataclass(frozen=True)
class Replica:
    """A change feed's landing ``folder``, schema (``columns``) and read settings.

    The feed is replicated to ``<name>_changes``, ``<name>_current`` and ``<name>_history``.
    """

    name: str
    folder: str
    columns: str
    feed: ChangeFeed
    options: Mapping[str, str] = field(default_factory=dict)

    def steps(self) -> list[Step]:
        name, changes = self.name, f"{self.name}_changes"
        files = Files(
            f"{name}_files", self.folder, "csv", self.columns, options=self.options
        )
        merge_kwargs = {"reads": changes, "feed": self.feed}
        return [
            StreamingTable(
                changes, reads=files, comment=f"Every change to {name}, as it came."
            ),
            CurrentTable(
                f"{name}_current",
                **merge_kwargs,
                comment=f"The current rows of {name}.",
            ),
            HistoryTable(
                f"{name}_history", **merge_kwargs, comment=f"All versions of {name}."
            ),
        ]


def replicate(store: Store, replicas: Iterable[Replica]) -> Store:
    """Ingest each feed's new files. Rows without a parseable key or sequence are quarantined."""
    return Workflow(
        "replication", [step for replica in replicas for step in replica.steps()]
    ).run(store)


def key_summary(store: Store, replica: Replica, value_col: str) -> DataFrame:
    """Return each key's version count, first and last ``value_col``, and whether it is current."""
    keys = replica.feed.key_columns
    version = struct(VALID_FROM, col(quoted(value_col)).alias("value")).alias(
        "_version"
    )
    history_df = store.table(f"{replica.name}_history").select(*keys, version)
    current_df = store.table(f"{replica.name}_current").select(*keys)
    return (
        union_all([history_df, current_df])
        .groupBy(*keys)
        .agg(
            count("_version").alias("versions"),
            F.min("_version")["value"].alias("earliest_value"),
            F.max("_version")["value"].alias("latest_value"),
            bool_or(col("_version").isNull()).alias("is_current"),
        )
    )
