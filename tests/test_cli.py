"""The command-line runner, run as its own process."""

import os
import subprocess
import sys
import tempfile

from finmart.plans import monitoring

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def run(*args):
    env = {**os.environ, "PYTHONPATH": REPO}
    return subprocess.run([sys.executable, "-m", "finmart", *args], capture_output=True, text=True, env=env, timeout=600)


def test_runs_a_job_to_parquet(spark, sf01):
    target = os.path.join(tempfile.mkdtemp(prefix="finmart-cli-"), "batches")
    out = run("list_batches", sf01, "--out", target, "--master", "local[2]")
    assert out.returncode == 0, out.stderr[-2000:]
    stored = {tuple(r) for r in spark.read.parquet(target).collect()}
    assert stored == {tuple(r) for r in monitoring.list_batches_job(spark, sf01).collect()}
