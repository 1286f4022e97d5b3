"""Arrival streams: every file processed exactly once across stops, restarts and late files."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from ordermill.sources.fs import FileSystem
from ordermill.streaming import arrivals

# Made-up dump files for the test.
FILES = {
    "d1/region.tbl": "0|AFRICA|x|\n1|AMERICA|y|\n",
    "d1/nation.tbl": "0|ALDORA|0|c|\n",
    "d2/region.tbl": "2|ASIA|z|\n",
    "d2/nation.tbl": "1|BRENVIK|1|c|\n2|CASTERIA|1|\n",
    "d3/region.tbl": "3|EUROPE|w|\n",
}
# delivery order: d1's nation file arrives late, after files of d2
WAVES = [["d1/region.tbl", "d2/region.tbl"], ["d2/nation.tbl", "d1/nation.tbl"], ["d3/region.tbl"]]


def deliver(landing: Path, names: list[str], clock: list[int]) -> None:
    for name in names:
        target = landing / name
        target.parent.mkdir(parents=True, exist_ok=True)
        staged = landing / f".{name.replace('/', '_')}.tmp"
        staged.write_text(FILES[name])
        os.replace(staged, target)
        clock[0] += 60
        os.utime(target, (clock[0], clock[0]))


def run(query) -> None:
    query.awaitTermination()
    assert query.exception() is None


def test_conversion_stream_survives_restarts(spark, tmp_path):
    landing, out, ckpt = tmp_path / "landing", tmp_path / "out", tmp_path / "ckpt"
    landing.mkdir()
    clock = [1_700_000_000]
    for wave in WAVES:
        deliver(landing, wave, clock)
        run(arrivals.convert_arrivals(spark, str(landing), str(out), str(ckpt), max_files_per_trigger=1))
    # a restart with nothing new changes nothing
    run(arrivals.convert_arrivals(spark, str(landing), str(out), str(ckpt)))
    got = {(r.batch, r.table_name): r.rows for r in arrivals.converted_arrivals(spark, str(out)).collect()}
    assert got == {("d1", "region"): 2, ("d1", "nation"): 1, ("d2", "region"): 1, ("d2", "nation"): 2,
                   ("d3", "region"): 1}
    assert all((out / b / f"{t}.csv" / "_SUCCESS").exists() for b, t in got)
    status = spark.read.parquet(str(out / "_status"))
    assert status.count() == len(FILES)


def test_loading_stream_appends_each_file_once(spark, tmp_path):
    landing, out, ckpt = tmp_path / "landing", tmp_path / "out", tmp_path / "ckpt"
    landing.mkdir()
    clock = [1_700_000_000]
    for wave in WAVES:
        deliver(landing, wave, clock)
        run(arrivals.load_arrivals(spark, str(landing), str(out), str(ckpt)))
        run(arrivals.load_arrivals(spark, str(landing), str(out), str(ckpt)))
    totals = {r.table_name: (r.rows, r.short_rows) for r in arrivals.loaded_arrivals(spark, str(out)).collect()}
    assert totals == {"region": (4, 0), "nation": (3, 1)}
    regions = sorted(r.r_name for r in arrivals.typed_table(spark, str(out), "region").collect())
    assert regions == ["AFRICA", "AMERICA", "ASIA", "EUROPE"]


def test_replayed_batch_after_a_crash_changes_nothing(spark, tmp_path):
    landing, out, ckpt = tmp_path / "landing", tmp_path / "out", tmp_path / "ckpt"
    landing.mkdir()
    clock = [1_700_000_000]
    deliver(landing, [name for wave in WAVES for name in wave], clock)
    run(arrivals.load_arrivals(spark, str(landing), str(out), str(ckpt), max_files_per_trigger=2))
    before = sorted(tuple(r) for r in arrivals.typed_table(spark, str(out), "nation").collect())
    # emulate a crash after the last batch wrote its outputs but before it was committed
    commits = sorted((ckpt / "commits").iterdir(), key=lambda p: int(p.name) if p.name.isdigit() else -1)
    last = [p for p in commits if p.name.isdigit()][-1]
    last.unlink()
    crc = last.with_name(f".{last.name}.crc")
    if crc.exists():
        crc.unlink()
    run(arrivals.load_arrivals(spark, str(landing), str(out), str(ckpt), max_files_per_trigger=2))
    after = sorted(tuple(r) for r in arrivals.typed_table(spark, str(out), "nation").collect())
    assert after == before
    totals = {r.table_name: r.rows for r in arrivals.loaded_arrivals(spark, str(out)).collect()}
    assert totals == {"region": 4, "nation": 3}


def test_conversion_stream_replays_a_failed_write(spark, tmp_path, monkeypatch):
    landing, out, ckpt = tmp_path / "landing", tmp_path / "out", tmp_path / "ckpt"
    landing.mkdir()
    deliver(landing, WAVES[0], [1_700_000_000])
    with monkeypatch.context() as broken:
        broken.setattr(FileSystem, "rename", lambda self, src, dst: False)
        with pytest.raises(StreamingQueryException):
            arrivals.convert_arrivals(spark, str(landing), str(out), str(ckpt)).awaitTermination()
    run(arrivals.convert_arrivals(spark, str(landing), str(out), str(ckpt)))
    got = {(r.batch, r.table_name): r.rows for r in arrivals.converted_arrivals(spark, str(out)).collect()}
    assert got == {("d1", "region"): 2, ("d2", "region"): 1}
    assert (out / "d1" / "region.csv" / "_SUCCESS").exists()
