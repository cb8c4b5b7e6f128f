"""The commands of a first run, and their exit status."""

import os
import subprocess
import sys

import pytest

from civicflow.commands import run_command

CSV = "case_number,address,filing_date,reason,district\nM1,1 Main St,2024-01-15,r,3\nM1,1 Main St,2024-01-15,r,3\nM2,2 Oak St,,,12\n"


def test_a_first_run(spark, tmp_path):
    raw, warehouse = tmp_path / "raw", str(tmp_path / "warehouse")
    raw.mkdir()
    (raw / "a.csv").write_text(CSV, encoding="utf-8")
    run = lambda command: run_command(spark, command, warehouse, str(raw))
    assert (run("seed"), run("seed")) == (13, 0)
    assert run("run:evictions:landing") == 3 and not os.path.exists(f"{warehouse}/landing_raw")
    assert [run(f"run:evictions:{stage}") for stage in ("landing:write", "staging", "staging", "core", "core")] == [3, 2, 0, 1, 0]
    assert run("checks") == 1
    for wrong in ("run:permits:landing", "run:evictions:other", "drop"):
        with pytest.raises(ValueError):
            run(wrong)


def test_a_failed_command_has_an_exit_status(tmp_path):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    done = subprocess.run([sys.executable, "-m", "civicflow", "--warehouse", str(tmp_path), "drop"], cwd=root,
                          capture_output=True, text=True, env=os.environ | {"PYSPARK_SUBMIT_ARGS": "--master local[1] pyspark-shell"})
    assert done.returncode != 0 and "no command 'drop'" in done.stderr
