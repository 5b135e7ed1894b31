import json
import re

import pytest
from quoteyard.cli import COMMANDS, main, options
from tests.support import values


@pytest.fixture
def run(tmp_path, capsys):
    """Run a CLI command against a temporary warehouse and return its stdout."""

    def run_command(*arguments):
        main([*map(str, arguments), "--target", str(tmp_path / "warehouse")])
        return capsys.readouterr().out

    return run_command


@pytest.mark.parametrize("command", COMMANDS, ids=lambda command: command.name)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command.name, "--help"])
    assert command.run.__doc__.split()[0] in capsys.readouterr().out


@pytest.mark.parametrize(
    "arguments",
    [
        ["load-dictionaries"],
        ["refresh-dividends", "--board", "TQBR"],
        ["refresh-archive", "--truncate"],
        ["refresh-all"],
        ["spawn-subtasks"],
        ["resume-backfills"],
        ["append-subtasks"],
        ["record-message-ids"],
        ["stream", "feed-health"],
    ],
    ids=" ".join,
)
def test_jobs_run_on_recorded_logs(run, data_root, tmp_path, arguments):
    source_dir = data_root / "sf0.001"
    run(*arguments, "--source", source_dir, "--seed", source_dir, "--now", "2024-08-01")
    assert list(tmp_path.glob("warehouse/tables/*/versions/1"))


@pytest.mark.parametrize(
    "arguments",
    [
        ["load-securities"],
        ["backfill-history", "--live"],
        ["submit", "RetryTask"],
        ["export", "nothing"],
        ["compact", "task_registry"],
    ],
)
def test_invalid_arguments_exit_with_error_message(run, capsys, arguments):
    with pytest.raises(SystemExit, match="1"):
        run(*arguments)
    assert capsys.readouterr().err.startswith("quoteyard: ")


def test_named_queries_are_listed_and_run(data_dir, capsys):
    main(["queries"])
    assert "topic_stats" in capsys.readouterr().out
    main(["query", "topic_stats", "--data", data_dir])
    assert "front_topic" in capsys.readouterr().out
