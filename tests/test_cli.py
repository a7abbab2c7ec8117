"""The command-line runner lists every job and runs one."""

from __future__ import annotations

import inspect
import os
import subprocess
import sys
from pathlib import Path
from shopstream.plans.catalog import JOBS

ROOT = Path(__file__).resolve().parents[1]


def test_catalog_names_its_functions():
    assert len(JOBS) == 68 and all(fn.__name__ == name for name, fn in JOBS.items())


def test_list_prints_every_job():
    out = subprocess.run([sys.executable, "-m", "shopstream", "list"], cwd=ROOT, capture_output=True, text=True, timeout=120)
    assert out.returncode == 0 and sorted(out.stdout.split()) == sorted(JOBS)


def test_run_writes_result(sf01, scratch_dir):
    target = os.path.join(scratch_dir, "dau")
    cmd = [sys.executable, "-m", "shopstream", "run", "dau_total", sf01, "--master", "local[2]", "--param", "day=2025-12-10", "--out", target, "--format", "json"]
    out = subprocess.run(cmd, cwd=ROOT, capture_output=True, text=True, timeout=600)
    assert out.returncode == 0, out.stderr[-2000:]
    assert any(name.endswith(".json") for name in os.listdir(target))
