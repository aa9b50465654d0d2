"""The command-line load runner checks its arguments before starting Spark."""

from __future__ import annotations

from roadpulse.__main__ import main


def test_unknown_job_is_refused(capsys):
    assert main(["hotspot", "/nonexistent", "/nonexistent"]) == 2
    assert "unknown job" in capsys.readouterr().err


def test_wrong_argument_count_prints_usage(capsys):
    assert main(["date_and_type"]) == 2
    assert "python -m roadpulse" in capsys.readouterr().err
