"""The command line converts a folder and reports failures through its exit code."""

from __future__ import annotations

import subprocess
import sys
from pathlib import Path

ROOT = Path(__file__).resolve().parents[1]


def run(*args: str) -> subprocess.CompletedProcess:
    return subprocess.run([sys.executable, "-m", "ordermill", *args], cwd=ROOT, capture_output=True, text=True,
                          timeout=600)


def test_convert_then_strict_failure(tmp_path):
    (tmp_path / "b1").mkdir()
    (tmp_path / "b1" / "t.tbl").write_text("1|a|\n2|b, c|\n")
    (tmp_path / "b1" / "u.tbl").write_text("1|a|\n2|\n")
    ok = run("convert", str(tmp_path / "b1" / ".."))
    assert ok.returncode == 0, ok.stderr[-2000:]
    assert "b1\tt\twrite\twritten\t2\t0\t0" in ok.stdout
    text = "".join(p.read_text() for p in sorted((tmp_path / "b1" / "t.csv").glob("part-*")))
    assert text == '1,a\n2,"b, c"\n'
    (tmp_path / "b2").mkdir()
    (tmp_path / "b2" / "v.tbl").write_text("1|a|\n2|\n")
    strict = run("convert", str(tmp_path), "--strict")
    assert strict.returncode == 1
    assert "b2\tv\twrite\tfailed" in strict.stdout


def test_validate_export_and_load(tmp_path, sf0001):
    validate = run("validate", sf0001)
    assert validate.returncode == 0, validate.stderr[-2000:]
    assert "dss_lineitem\tl_comment\t" in validate.stdout
    export = run("export", sf0001, str(tmp_path / "csv"))
    assert export.returncode == 0 and export.stdout.count("\twritten\t") == 8
    (tmp_path / "dumps" / "b1").mkdir(parents=True)
    (tmp_path / "dumps" / "b1" / "region.tbl").write_text("0|AFRICA|x|\n1|AMERICA|\n")
    load = run("load", str(tmp_path / "dumps"), str(tmp_path / "typed"))
    assert load.returncode == 0 and "region\t2\t0\t1\t0" in load.stdout
