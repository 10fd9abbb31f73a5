"""TOML workflow definitions, for users who define their tables in SQL without writing Python."""

import tomllib
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from siltgate.operators.changes import ChangeFeed
from siltgate.operators.rules import Rule
from siltgate.sources.files import Files
from siltgate.streaming import steps
from siltgate.streaming.summaries import Summary
from siltgate.streaming.workflow import Workflow

KINDS = {
    "streaming_table": steps.StreamingTable,
    "distinct_table": steps.DistinctTable,
    "current_table": steps.CurrentTable,
    "history_table": steps.HistoryTable,
    "summary_table": steps.SummaryTable,
    "materialized_view": steps.MaterializedView,
    "table_check": steps.TableCheck,
}


def load_workflow(
    toml_text: str,
    paths: Mapping[str, str] | None = None,
    parameters: Mapping[str, Any] | None = None,
) -> Workflow:
    """Build a workflow from TOML that defines each table's SQL, comment and constraints.

    Each ``[files.<name>]`` section holds the arguments of a :class:`Files`, and each
    ``[tables.<name>]`` section holds a ``kind`` and the arguments of that step. ``paths`` (keyed by
    file source name) and ``parameters`` override the values in the TOML. Each entry in ``rules``
    has either a ``name`` and a ``condition``, or a ``catalog`` and a ``tag`` that selects its rules.
    """
    config = tomllib.loads(toml_text)
    file_configs = config.get("files", {})
    for name, path in (paths or {}).items():
        if name not in file_configs:
            raise ValueError(f"the workflow reads no files named {name}")
        file_configs[name]["path"] = path
    files, table_steps = {}, []
    for name, kwargs in file_configs.items():
        with _section_error_context(f"files.{name}"):
            files[name] = Files(name, **kwargs)
    for name, kwargs in config["tables"].items():
        with _section_error_context(f"tables.{name}"):
            table_steps.append(_build_step(name, files, **kwargs))
    merged_parameters = {**config.get("parameters", {}), **(parameters or {})}
    return Workflow(config["name"], table_steps, merged_parameters)


@contextmanager
def _section_error_context(title: str) -> Iterator[None]:
    """Add the section title to errors caused by a missing, unknown or invalid key."""
    try:
        yield
    except (TypeError, ValueError) as error:
        raise ValueError(f"[{title}]: {error}") from error


def _build_step(
    name: str, files: Mapping[str, Files], kind: str, **kwargs: Any
) -> steps.Step:
    if kind not in KINDS:
        raise ValueError(f"the kind must be one of {', '.join(KINDS)}")

    def resolve_sources(names: str | list[str]) -> list[steps.Source]:
        return [
            files.get(src, src)
            for src in ([names] if isinstance(names, str) else names)
        ]

    def parse_rule(catalog: str | None = None, **spec: Any) -> Rule | steps.TaggedRules:
        return (
            steps.TaggedRules(*resolve_sources(catalog), **spec)
            if catalog
            else Rule(**spec)
        )

    parsers = {
        "reads": resolve_sources,
        "lookups": resolve_sources,
        "rules": lambda specs: [parse_rule(**spec) for spec in specs],
        "feed": lambda spec: ChangeFeed(**spec),
        "summary": lambda spec: Summary(**spec),
    }
    for key in parsers.keys() & kwargs.keys():
        kwargs[key] = parsers[key](kwargs[key])
    return KINDS[kind](name, **kwargs)
