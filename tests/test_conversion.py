"""Conversion, planning, compaction and verification on hand-built dump folders."""

from __future__ import annotations

import csv
import io
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ordermill.plans import conversion, export
from ordermill.sources.dumps import discover_dump_files, number_lines, read_dump_lines
from ordermill.sources.fs import FileSystem
from tests.conftest import plan_text

# Made-up dump lines for the test, deliberately malformed (short, long, bad number, no pipe).
EDGE = (
    "1|plain|1.50|\n"
    "2|comma, inside|2.00|\n"
    '3|"quoted" word|007|\n'
    "4| padded |4.00|\n"
    "5||5.00|\n"
    "6|short|\n"
    "7|long|7.00|extra|\n"
    "8|bad number|abc|\n"
    "\n"
    "9|no closing pipe|9.00"
)

EXPECTED = [
    ["1", "plain", "1.50"], ["2", "comma, inside", "2.00"], ["3", '"quoted" word', "007"],
    ["4", " padded ", "4.00"], ["5", None, "5.00"], ["6", "short", None], ["7", "long", "7.00"],
    ["8", "bad number", "abc"], ["9", "no closing pipe", "9.00"],
]


def make_folder(root: Path, files: dict[str, str | bytes]) -> str:
    for name, content in files.items():
        p = root / name
        p.parent.mkdir(parents=True, exist_ok=True)
        p.write_bytes(content.encode("utf-8") if isinstance(content, str) else content)
    return str(root)


def read_output(folder: Path) -> list[list[str | None]]:
    text = "".join(p.read_text(encoding="utf-8") for p in sorted(folder.glob("part-*")))
    rows = []
    for raw in text.splitlines():
        fields = next(csv.reader(io.StringIO(raw), quotechar='"', doublequote=True))
        # conversion writes NULL as an empty field and never writes the empty string
        rows.append([None if f == "" else f for f in fields])
    return rows


def statuses(df):
    return {(r.batch, r.table_name): (r.action, r.status, r.rows, r.short_rows, r.long_rows) for r in df.collect()}


def test_edge_lines_convert_to_exact_fields(spark, tmp_path):
    root = make_folder(tmp_path / "in", {"b1/t.tbl": EDGE, "b1/crlf.tbl": EDGE.replace("\n", "\r\n") + "\r\n"})
    got = statuses(conversion.convert_folder(spark, root))
    assert got[("b1", "t")] == ("write", "written", 9, 1, 1)
    assert got[("b1", "crlf")] == ("write", "written", 9, 1, 1)
    assert read_output(Path(root, "b1", "t.csv")) == EXPECTED
    assert read_output(Path(root, "b1", "crlf.csv")) == EXPECTED
    assert Path(root, "b1", "t.csv", "_SUCCESS").exists()


def test_rerun_skips_and_overwrite_replaces(spark, tmp_path):
    root = make_folder(tmp_path / "in", {"b1/t.tbl": EDGE})
    conversion.convert_folder(spark, root).collect()
    assert statuses(conversion.convert_folder(spark, root))[("b1", "t")] == ("skip", "skipped", None, None, None)
    assert statuses(conversion.convert_folder(spark, root, overwrite=True))[("b1", "t")][:2] == ("overwrite", "written")
    assert read_output(Path(root, "b1", "t.csv")) == EXPECTED


def test_partial_output_is_rewritten(spark, tmp_path):
    root = make_folder(tmp_path / "in", {"b1/t.tbl": EDGE, "b1/t.csv/part-00000-old.csv": "stale,row\n"})
    assert statuses(conversion.convert_folder(spark, root))[("b1", "t")][:2] == ("write", "written")
    assert read_output(Path(root, "b1", "t.csv")) == EXPECTED


def test_strict_mode_fails_whole_file(spark, tmp_path):
    root = make_folder(tmp_path / "in", {"b1/t.tbl": EDGE, "b1/ok.tbl": "1|a|\n2|b|\n"})
    got = statuses(conversion.convert_folder(spark, root, strict=True))
    assert got[("b1", "t")] == ("write", "failed", None, 1, 1)
    assert got[("b1", "ok")] == ("write", "written", 2, 0, 0)
    assert not Path(root, "b1", "t.csv").exists()


def test_blank_first_line_fails(spark, tmp_path):
    root = make_folder(tmp_path / "in", {"b1/t.tbl": "\n1|a|\n"})
    assert statuses(conversion.convert_folder(spark, root))[("b1", "t")] == ("write", "failed", None, None, None)
    assert not Path(root, "b1", "t.csv").exists()


def test_empty_and_missing_folders(spark, tmp_path):
    (tmp_path / "empty").mkdir()
    assert conversion.convert_folder(spark, str(tmp_path / "empty")).count() == 0
    assert conversion.convert_folder(spark, str(tmp_path / "missing")).count() == 0


def test_discovery_is_one_level_and_case_sensitive(spark, tmp_path):
    root = make_folder(tmp_path / "in", {"b1/a.tbl": "1|\n", "b1/b.TBL": "1|\n", "b1/c.csv": "x\n",
                                          "b1/deep/d.tbl": "1|\n", "b2/e.tbl": "12|\n", "b2/zero.tbl": b""})
    got = {(r.batch, r.table_name): r.size_bytes for r in discover_dump_files(spark, root).collect()}
    assert got == {("b1", "a"): 3, ("b2", "e"): 4}


@pytest.mark.parametrize("exists,complete,overwrite,action", [
    (False, False, False, "write"), (True, True, False, "skip"), (True, True, True, "overwrite"),
    (False, False, True, "write"), (True, False, False, "write"), (True, False, True, "overwrite"),
])
def test_plan_matrix(spark, exists, complete, overwrite, action):
    files = spark.createDataFrame([("b", "t")], "batch string, table_name string")
    outputs = spark.createDataFrame([("b", "t", complete)] if exists else [], conversion.OUTPUT_SCHEMA)
    assert conversion.plan_conversions(files, outputs, overwrite).collect()[0].action == action


def test_line_numbers_follow_file_order_across_splits(spark, tmp_path):
    lines = [f"{i}|{'x' * (i % 37)}|" for i in range(1, 3001)]
    root = make_folder(tmp_path / "in", {"b/big.tbl": "\n".join(lines) + "\n", "b/small.tbl": "a|\nb|\n"})
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = read_dump_lines(spark, [str(Path(root, "b", "big.tbl")), str(Path(root, "b", "small.tbl"))])
        assert df.rdd.getNumPartitions() > 5
        numbered = number_lines(df, group=["path"]).select("file_name", "line_no", "line").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    big = sorted((r.line_no, r.line) for r in numbered if r.file_name == "b/big.tbl")
    assert big == list(enumerate(lines, start=1))
    assert sorted((r.line_no, r.line) for r in numbered if r.file_name == "b/small.tbl") == [(1, "a|"), (2, "b|")]


def test_multi_split_conversion_keeps_order(spark, tmp_path):
    lines = [f"{i}|v{i}|" for i in range(1, 2001)]
    root = make_folder(tmp_path / "in", {"b/big.tbl": "\n".join(lines) + "\n"})
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        conversion.convert_folder(spark, root).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    out = Path(root, "b", "big.csv")
    assert len(list(out.glob("part-*"))) > 1
    assert read_output(out) == [[str(i), f"v{i}"] for i in range(1, 2001)]
    report = {r.table_name: r for r in export.verify_conversion(spark, root).collect()}["big"]
    assert (report.dump_records, report.csv_records, report.mismatched) == (2000, 2000, 0)


def test_compaction_keeps_bytes_and_order(spark, tmp_path):
    parts = {f"b/t.csv/part-{i:05d}-x.csv": "".join(f"{i},{j},\"q\"\"{j}\"\n" for j in range(50)) for i in range(4)}
    parts["b/t.csv/_SUCCESS"] = ""
    root = make_folder(tmp_path / "in", parts)
    original = b"".join(Path(root, "b", "t.csv", f"part-{i:05d}-x.csv").read_bytes() for i in range(4))
    for n in (1, 3):
        dest = tmp_path / f"out{n}"
        row = export.compact_outputs(spark, root, str(dest), n_files=n).collect()[0]
        merged = b"".join(p.read_bytes() for p in sorted((dest / "b" / "t.csv").glob("part-*")))
        assert merged == original
        assert (row.files, row.bytes, row.records) == (len(list((dest / "b" / "t.csv").glob("part-*"))),
                                                        len(original), 200)
        assert 1 <= row.files <= n
        assert (dest / "b" / "t.csv" / "_SUCCESS").exists()


def test_compaction_fails_folder_without_parts(spark, tmp_path):
    root = make_folder(tmp_path / "in", {"b/t.csv/_SUCCESS": ""})
    row = export.compact_outputs(spark, root, str(tmp_path / "out")).collect()[0]
    assert (row.files, row.bytes, row.records) == (None, None, None)
    assert not (tmp_path / "out" / "b" / "t.csv").exists()


def test_verification_finds_changed_and_missing_records(spark, tmp_path):
    root = make_folder(tmp_path / "in", {"b1/t.tbl": EDGE})
    conversion.convert_folder(spark, root).collect()
    part = sorted(Path(root, "b1", "t.csv").glob("part-*"))[0]
    text = part.read_text(encoding="utf-8").replace("2.00", "2.01")
    part.write_text(text + "10,extra,row\n", encoding="utf-8")
    part.with_name(f".{part.name}.crc").unlink()  # the local checksum no longer matches the edited file
    row = export.verify_conversion(spark, root).collect()[0]
    assert (row.dump_records, row.csv_records, row.mismatched) == (9, 10, 2)


def test_plain_rewrite_files(spark, tmp_path):
    root = make_folder(tmp_path / "in", {"b1/t.tbl": EDGE.replace("\n", "\r\n")})
    got = conversion.rewrite_folder_plain(spark, root).collect()
    assert [(r.status, r.rows) for r in got] == [("written", 10)]
    text = "".join(p.read_text() for p in sorted(Path(root, "b1", "t.csv").glob("part-*")))
    assert text.splitlines()[1] == "2,comma, inside,2.00"
    assert text.splitlines()[8] == ""
    assert FileSystem(spark).is_complete(str(Path(root, "b1", "t.csv")))
    assert [r.status for r in conversion.rewrite_folder_plain(spark, root).collect()] == ["skipped"]


def test_expected_tables_without_input_are_reported(spark, tmp_path):
    root = make_folder(tmp_path / "in", {"b1/t.tbl": "1|a|\n", "b1/u.tbl": b"", "b2/t.tbl": "2|b|\n"})
    got = statuses(conversion.convert_folder(spark, root, expected=["t", "u"]))
    assert got[("b1", "t")][:2] == ("write", "written")
    assert got[("b1", "u")] == ("write", "missing", None, None, None)
    assert got[("b2", "u")] == ("write", "missing", None, None, None)
    assert len(got) == 4
    assert len(statuses(conversion.convert_folder(spark, str(tmp_path / "in"), overwrite=True))) == 2


def test_names_with_spaces_and_plus_signs(spark, tmp_path):
    root = make_folder(tmp_path / "in", {"batch one+x/t t.tbl": "1|a b|\n2|c|\n"})
    got = statuses(conversion.convert_folder(spark, root))
    assert got == {("batch one+x", "t t"): ("write", "written", 2, 0, 0)}
    assert read_output(Path(root, "batch one+x", "t t.csv")) == [["1", "a b"], ["2", "c"]]
    row = export.verify_conversion(spark, root).collect()[0]
    assert (row.batch, row.table_name, row.dump_records, row.csv_records, row.mismatched) == \
        ("batch one+x", "t t", 2, 2, 0)
    counts = conversion.output_record_counts(spark, root).collect()
    assert [(r.batch, r.table_name, r.records) for r in counts] == [("batch one+x", "t t", 2)]


def test_names_are_taken_from_paths_without_a_regular_expression_for_every_line(spark, tmp_path):
    root = make_folder(tmp_path / "in", {"b/t.tbl": "1|a|\n", "b/t.csv/part-00000-x.csv": "1,a\n", "b/t.csv/_SUCCESS": ""})
    lines, counts = read_dump_lines(spark, str(Path(root, "b", "t.tbl"))), conversion.output_record_counts(spark, root)
    assert [r.file_name for r in lines.collect()] == ["b/t.tbl"]
    assert [tuple(r) for r in counts.collect()] == [("b", "t", 1)]
    assert "regexp" not in plan_text(lines) + plan_text(counts)


def test_compaction_rerun_keeps_complete_output(spark, tmp_path):
    parts = {f"b/t.csv/part-{i:05d}-x.csv": f"{i},a\n{i},b\n" for i in range(3)} | {"b/t.csv/_SUCCESS": ""}
    root = make_folder(tmp_path / "in", parts)
    dest = tmp_path / "out"
    first = export.compact_outputs(spark, root, str(dest)).collect()[0]
    merged = dest / "b" / "t.csv"
    stamp = {p.name: p.stat().st_mtime_ns for p in merged.iterdir()}
    again = export.compact_outputs(spark, root, str(dest)).collect()[0]
    assert (again.files, again.bytes, again.records) == (first.files, first.bytes, first.records) == (1, 24, 6)
    assert {p.name: p.stat().st_mtime_ns for p in merged.iterdir()} == stamp


def test_blocked_output_is_reported_failed(spark, tmp_path):
    # a plain file occupies the output folder's name, so the output cannot be placed
    root = make_folder(tmp_path / "in", {"b1/t.tbl": "1|a|\n", "b1/t.csv": "not a folder\n", "b1/u.tbl": "2|b|\n"})
    got = statuses(conversion.convert_folder(spark, root))
    assert got[("b1", "t")][:2] == ("write", "failed")
    assert got[("b1", "u")] == ("write", "written", 1, 0, 0)
    assert Path(root, "b1", "t.csv").read_text() == "not a folder\n"
    assert not [p for p in Path(root).iterdir() if p.name.startswith("_staging")]


def test_unreadable_file_fails_alone(spark, tmp_path):
    root = make_folder(tmp_path / "in", {"b1/t.tbl": "1|a|\n", "b1/u.tbl": "2|b|\n"})
    tasks = conversion._plan(spark, root, root, False, None, ".csv")
    Path(root, "b1", "u.tbl").unlink()  # removed after listing, before reading
    conversion._measure(spark, tasks)
    by_table = {t.table_name: t for t in tasks}
    assert (by_table["t"].width, by_table["t"].rows) == (2, 1)
    assert by_table["u"].status == "failed"


def test_plain_rewrite_overwrite_replaces_output(spark, tmp_path):
    root = make_folder(tmp_path / "in", {"b1/t.tbl": "1|a, b|\n\n2|c|\r\n"})
    conversion.rewrite_folder_plain(spark, root).collect()
    again = conversion.rewrite_folder_plain(spark, root, overwrite=True).collect()
    assert [(r.action, r.status, r.rows) for r in again] == [("overwrite", "written", 3)]
    text = "".join(p.read_text() for p in sorted(Path(root, "b1", "t.csv").glob("part-*")))
    assert text == "1,a, b\n\n2,c\n"


def test_new_replaced_and_resumed_outputs_are_equal(spark, tmp_path):
    # made-up lines that CSV writers like to quote differently
    text = "#2|a\\|\n |x, y|\n|'q'|\n3|\"z\"|\n"
    root = make_folder(tmp_path / "in", {"b/t.tbl": text, "b/one.tbl": "x|\n||\n|\ny|\n", "b/half.tbl": text,
                                         "b/half.csv/part-0": "half written"})
    read = lambda name: b"".join(p.read_bytes() for p in sorted(Path(root, "b", f"{name}.csv").glob("part-*")))
    conversion.convert_folder(spark, root)
    first = {name: read(name) for name in ("t", "one", "half")}
    assert first["half"] == first["t"]
    conversion.convert_folder(spark, root, overwrite=True)
    assert {name: read(name) for name in first} == first
    assert {r.table_name: (r.dump_records, r.csv_records, r.mismatched) for r in export.verify_conversion(spark, root).collect()} == {
        "t": (4, 4, 0), "half": (4, 4, 0), "one": (4, 4, 0)}


def test_verification_finds_an_extra_last_column(spark, tmp_path):
    root = make_folder(tmp_path / "in", {"b/wide.tbl": "1|2|3|\n", "b/thin.tbl": "1|\n", "b/wide.csv/part-0": "1,2,3,4\n",
                                         "b/thin.csv/part-0": "1,2\n", "b/wide.csv/_SUCCESS": "", "b/thin.csv/_SUCCESS": ""})
    assert {r.table_name: r.mismatched for r in export.verify_conversion(spark, root).collect()} == {"wide": 1, "thin": 1}


def test_compaction_follows_changed_sources_and_refuses_partial_ones(spark, tmp_path):
    root = make_folder(tmp_path / "in", {"b/t.tbl": "1|\n", "b/half.csv/part-0": "half written"})
    dest = tmp_path / "out"
    compact = lambda: {r.table_name: r.records for r in export.compact_outputs(spark, root, str(dest)).collect()}
    conversion.convert_folder(spark, root)
    assert compact() == {"t": 1, "half": None}
    Path(root, "b", "t.tbl").write_text("1|\n2|\n")
    conversion.convert_folder(spark, root, overwrite=True)
    assert compact() == {"t": 2, "half": None}
    assert b"".join(p.read_bytes() for p in (dest / "b" / "t.csv").glob("part-*")) == b"1\n2\n"


def test_failed_overwrite_keeps_the_earlier_output(spark, tmp_path, monkeypatch):
    for name, text in (("t", "1|a|\n"), ("u", "2|b|\n")):
        make_folder(tmp_path, {f"b1/{name}.tbl": text})
    root = str(tmp_path)
    conversion.convert_folder(spark, root)
    before = {p: p.read_bytes() for p in tmp_path.glob("b1/*.csv/*")}
    with monkeypatch.context() as patch:  # a write that fails in its tasks
        patch.setattr(conversion.P, "csv_record", lambda fields: F.raise_error(F.lit("made to fail")).cast("string"))
        failed = conversion.convert_folder(spark, root, overwrite=True).collect()
    assert {(r.action, r.status, r.rows) for r in failed} == {("overwrite", "failed", None)}
    assert {p: p.read_bytes() for p in tmp_path.glob("b1/*.csv/*")} == before
    make_folder(tmp_path, {"b1/t.tbl": "3|c|\n"})
    conversion.convert_folder(spark, root, overwrite=True)
    assert [r.value for r in spark.read.text(f"{root}/b1/t.csv").collect()] == ["3,c"]
    assert not list(tmp_path.glob("_staging-*"))
    # the replaced output is kept apart
    assert [r.value for r in spark.read.text(str(next(tmp_path.glob("_replaced-*/b1/t.csv")))).collect()] == ["1,a"]


def test_only_changed_dumps_are_converted_again(spark, tmp_path):
    import os

    texts = {"same": "1|a|\n2|b|\n", "swapped": "1|a|\n2|b|\n", "blank": "1|a|\n", "longer": "1|a|"}
    for name, text in texts.items():
        make_folder(tmp_path, {f"b1/{name}.tbl": text})
    root = str(tmp_path)
    run = lambda: {r.table_name: (r.action, r.status, r.rows) for r in conversion.convert_changed(spark, root).collect()}
    assert run() == {name: ("write", "written", text.count("a") + text.count("b")) for name, text in texts.items()}
    os.utime(tmp_path / "b1" / "same.tbl", (5, 5))
    for name, text in {"swapped": "2|b|\n1|a|\n", "blank": "\n1|a|\n", "longer": "1|a|\n", "new": "7|\n"}.items():
        make_folder(tmp_path, {f"b1/{name}.tbl": text})
    changed = {"same": ("skip", "skipped", 2), "swapped": ("overwrite", "written", 2), "blank": ("overwrite", "failed", None),
               "longer": ("overwrite", "written", 1), "new": ("write", "written", 1)}
    assert run() == changed
    assert [r.value for r in spark.read.text(f"{root}/b1/swapped.csv").collect()] == ["2,b", "1,a"]
    assert [r.value for r in spark.read.text(f"{root}/b1/blank.csv").collect()] == ["1,a"]
    assert run() == {name: (("skip", "skipped", rows) if rows else ("overwrite", "failed", None)) for name, (_, _, rows) in changed.items()}


def test_records_keep_their_order_past_part_99999(spark, tmp_path):
    from ordermill.plans import export
    from ordermill.sources.fs import FileSystem

    # part files named as a very large write names them
    folder = tmp_path / "in" / "b1" / "t.csv"
    folder.mkdir(parents=True)
    names = ["part-00002-x-c000.txt", "part-99999-x-c000.txt", "part-100000-x-c000.txt", "part-100001-x-c000.txt", "part-1000000-x-c000.txt"]
    for i, name in enumerate(names):
        (folder / name).write_text(f"{i}\n{i}.5\n")
    (folder / "_SUCCESS").write_text("")
    assert [e.name for e in FileSystem(spark).part_files(str(folder))] == names
    assert export.compact_folder(spark, str(folder), str(tmp_path / "out"), n_files=2)[2] == 10
    merged = "".join(open(e.path.removeprefix("file:")).read() for e in FileSystem(spark).part_files(str(tmp_path / "out")))
    assert merged.split() == [f"{i}{half}" for i in range(5) for half in ("", ".5")]
    first = conversion.output_digests(spark, str(tmp_path / "in")).collect()
    (tmp_path / "one" / "b1").mkdir(parents=True)
    (tmp_path / "out").rename(tmp_path / "one" / "b1" / "t.csv")
    assert conversion.output_digests(spark, str(tmp_path / "one")).collect() == first
