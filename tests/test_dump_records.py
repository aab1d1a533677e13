"""Dump records against a brute-force cutter that reads each file as one string."""

from __future__ import annotations

import re

import duckdb
import pytest

from conftest import assert_same_rows, data_dir
from linkstats.sources.dump import dump_records, read_dump_records
from linkstats.sources.text_files import read_lines

LINE_END_SPACE = re.compile(r"[ \t\r\f\x0b]+$")


def brute_force_records(rows, joiner, trim):
    """Cut each file by scanning its lines in order; the plain definition of a record."""
    files = {}
    for file_name, line_no, line in rows:
        files.setdefault(file_name, []).append((line_no, line))
    out = []
    for file_name, lines in files.items():
        lines.sort()
        tags = []
        for line_no, line in lines:
            text = LINE_END_SPACE.sub("", line) if trim else line
            for m in re.finditer(r"</?page>", text):
                tags.append((line_no, m.start(), m.group(0)))
        by_no = {n: (LINE_END_SPACE.sub("", t) if trim else t) for n, t in lines}
        ordinals = {}
        for i, (line_no, pos, tag) in enumerate(tags):
            if tag != "<page>" or i + 1 >= len(tags) or tags[i + 1][2] != "</page>":
                continue
            end_no, end_pos, _ = tags[i + 1]
            if end_no == line_no:
                xml = by_no[line_no][pos:end_pos + 7]
            else:
                parts = [by_no[line_no][pos:]]
                parts += [by_no[n] for n in range(line_no + 1, end_no)]
                parts.append(by_no[end_no][:end_pos + 7])
                xml = joiner.join(parts)
            ordinals[line_no] = ordinals.get(line_no, 0) + 1
            out.append((file_name, line_no, ordinals[line_no], xml))
    return out


def _lines(folder):
    path = f"{data_dir(folder)}/dump_lines.parquet"
    return duckdb.sql(f"SELECT file_name, line_no, line FROM '{path}'").fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("joiner,trim", [("", True), (" ", True), ("\n", False)])
def test_records_match_brute_force(spark, folder, joiner, trim):
    lines = spark.read.parquet(f"{data_dir(folder)}/dump_lines.parquet")
    got = dump_records(lines, joiner=joiner, trim=trim).collect()
    want = brute_force_records(_lines(folder), joiner, trim)
    assert want
    assert_same_rows([tuple(r) for r in got], want)


def test_small_line_ranges_change_nothing(spark):
    lines = spark.read.parquet(f"{data_dir('sf0.01')}/dump_lines.parquet")
    small = dump_records(lines, lines_per_range=7).collect()
    assert_same_rows([tuple(r) for r in small], [tuple(r) for r in dump_records(lines).collect()])


def test_edge_layouts(spark):
    rows = [
        ("f", 1, "<mediawiki>"),
        ("f", 2, "  <page>  "),
        ("f", 3, "    <title>A</title>\r"),
        ("f", 4, "  </page><page><title>B</title></page>"),
        ("f", 5, "</page>"),
        ("f", 6, "<page><title>C</title>"),
    ]
    df = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    got = sorted(tuple(r) for r in dump_records(df).collect())
    assert got == [
        ("f", 2, 1, "<page>    <title>A</title>  </page>"),
        ("f", 4, 1, "<page><title>B</title></page>"),
    ]


def test_raw_files_keep_pages_across_splits(spark, tmp_path):
    pages = [f"  <page>\n    <title>P{i}</title>  \n    <text>x y</text>\n  </page>" for i in range(300)]
    path = tmp_path / "dump.xml"
    path.write_text("<mediawiki>\n</page>\n" + "\n".join(pages) + "\n  <page>\n    <title>cut</title>\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        rows = read_dump_records(spark, str(path)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(r.xml for r in rows) == sorted(
        f"<page>    <title>P{i}</title>    <text>x y</text>  </page>" for i in range(300)
    )


def test_numbered_lines_of_split_files(spark, tmp_path):
    texts = {f"{name}.txt": [f"{name} {i}\r" for i in range(n)] for name, n in [("a", 900), ("b", 1), ("c", 400)]}
    for name, lines in texts.items():
        (tmp_path / name).write_bytes("".join(x + "\n" for x in lines).encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        rows = read_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    got = sorted((r.file_name.rsplit("/", 1)[1], r.line_no, r.line) for r in rows)
    assert got == [(name, i + 1, x) for name, lines in texts.items() for i, x in enumerate(lines)]
