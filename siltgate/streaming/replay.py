"""Repair and reprocess quarantined rows."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from siltgate.functions.columns import quoted
from siltgate.operators.rules import FAILED_RULES, Action
from siltgate.sources.scratch import leaving_nothing
from siltgate.sources.tables import AppendTable
from siltgate.streaming.gate import QualityGate

_REPLAY_LABEL_PREFIX = "replay."


def replay_quarantine(
    gate: QualityGate, repair: Callable[[DataFrame, DataFrame], DataFrame]
) -> DataFrame:
    """Move rows that pass validation after ``repair`` from a gate's quarantine to its table.

    ``repair`` receives the quarantined rows and the rows that originally passed validation. It must
    return one row per quarantined row, with all its columns. Returns the released rows.

    Released rows are first logged in ``<name>_released`` with their ``original`` values. Both
    tables are updated from that log, so an interrupted replay is completed by the next one.
    """
    target, quarantine = gate.table, gate.quarantine
    label = f"{_REPLAY_LABEL_PREFIX}{quarantine.generation}"
    valid_df = target.read_batches(
        [
            batch
            for batch in target.labels()
            if not batch.startswith(_REPLAY_LABEL_PREFIX)
        ]
    )
    row_id = struct("_metadata.file_path", "_metadata.row_index").alias(
        "quarantined_at"
    )
    quarantined_df = quarantine.read().select(
        "*", struct("*").alias("original"), row_id
    )
    enforced_rules = gate.rules.with_action(Action.DROP, Action.QUARANTINE, Action.FAIL)
    name = f"{target.name}_released"
    comment = f"Repaired rows of {target.name}, and what they were."
    with leaving_nothing(target.store.spark):
        repaired_df = repair(quarantined_df.drop(FAILED_RULES), valid_df).filter(
            enforced_rules.all_hold()
        )
        release_log = AppendTable(
            target.store, name, repaired_df.schema, comment, owner=target
        )
        release_log.write(repaired_df, label)
    released_df = release_log.read_batches([label])
    target.write(released_df, label)
    quarantine.rewrite(
        quarantined_df.join(released_df, "quarantined_at", "anti").select("original.*")
    )
    return released_df.select(*map(quoted, target.schema.names))
