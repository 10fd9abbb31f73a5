from pathlib import Path

import pytest

from siltgate import load_workflow
from siltgate.cli import EXIT_REFUSED, main
from tests.comparing import to_multiset
from tests.support import land_csv

EXAMPLE_CONFIG_PATH = Path(__file__).parents[1] / "examples" / "customers.toml"
HEADER = ["id", "country", "op", "seq"]


def test_example_workflow_runs_and_reports_rule_violations(store, tmp_path, capsys):
    source = tmp_path / "in"
    storage_args = ["--storage", store.location]
    run_args = [
        "run",
        str(EXAMPLE_CONFIG_PATH),
        *storage_args,
        "--path",
        f"changes={source}",
        "--parameter",
        "least=2",
    ]
    changes = [
        (1, "NO", "put", 1),
        (2, "NO", "put", 2),
        (3, "SE", "put", 3),
        (1, "", "put", 4),
    ]
    land_csv(source, HEADER, changes + changes)
    assert main(run_args) == 0
    assert to_multiset(store.table("customers_per_country")) == to_multiset([("NO", 2)])
    assert to_multiset(store.table("change_volume")) == to_multiset([("put", 3, 3)])
    assert main(["compact", *run_args[1:]]) == 0
    assert main(["tables", *run_args[1:]]) == 0
    assert "|id,country,seq,delivery|3|" in capsys.readouterr().out.replace(" ", "")

    land_csv(source, HEADER, [(1, "DK", "merge", 5)])
    assert (
        main([*run_args, "--only", "changes_once", "changes_checked"]) == EXIT_REFUSED
    )
    assert "known_operation" in capsys.readouterr().err

    assert main(["report", *storage_args, "--table", "customers"]) == 0
    report = capsys.readouterr().out.replace(" ", "")
    assert "|changes_checked|known_operation|0|1|" in report


def test_workflow_config_errors_identify_invalid_entry():
    with pytest.raises(ValueError, match="no files named chnages"):
        load_workflow(EXAMPLE_CONFIG_PATH.read_text(), {"chnages": "folder"})
    with pytest.raises(ValueError, match=r"files\.changes.*path"):
        load_workflow(EXAMPLE_CONFIG_PATH.read_text())
    with pytest.raises(ValueError, match=r"tables\.changes_once.*coment"):
        load_workflow(
            EXAMPLE_CONFIG_PATH.read_text().replace("comment", "coment"),
            {"changes": "folder"},
        )
