"""End-to-end tests for listing and running queries through the CLI."""

from __future__ import annotations

import json
from dataclasses import replace

import pytest

from tests.builders import values
from touchline.cli import main


def test_cli_lists_and_runs_queries(spark, configure, messy_dir, tmp_path, capsys):
    configure("spark.sql.session.timeZone", "UTC")
    main(["list"])
    assert "best_trials" in capsys.readouterr().out
    main(
        [
            "query",
            "best_trials",
            "--tables",
            messy_dir,
            "--output",
            str(tmp_path / "best"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "best")).count() == 6
