"""Incremental, quality-checked tables on plain Apache Spark."""

from siltgate.operators.changes import ChangeFeed
from siltgate.operators.rules import (
    Action,
    InvalidRule,
    Rule,
    RuleSet,
    any_present,
    required,
)
from siltgate.session import build_session
from siltgate.sources.files import Files
from siltgate.sources.store import Store
from siltgate.streaming.definitions import load_workflow
from siltgate.streaming.landing import ingest_landing_folder
from siltgate.streaming.replication import Replica, replicate
from siltgate.streaming.steps import (
    CurrentTable,
    DistinctTable,
    HistoryTable,
    MaterializedView,
    StreamingTable,
    SummaryTable,
    TableCheck,
    TaggedRules,
)
from siltgate.streaming.summaries import Summary
from siltgate.streaming.verdicts import RuleViolation
from siltgate.streaming.workflow import Workflow

__all__ = [
    "Action",
    "ChangeFeed",
    "CurrentTable",
    "DistinctTable",
    "Files",
    "HistoryTable",
    "InvalidRule",
    "MaterializedView",
    "Replica",
    "Rule",
    "RuleSet",
    "RuleViolation",
    "Store",
    "StreamingTable",
    "Summary",
    "SummaryTable",
    "TableCheck",
    "TaggedRules",
    "Workflow",
    "any_present",
    "build_session",
    "ingest_landing_folder",
    "load_workflow",
    "replicate",
    "required",
]
