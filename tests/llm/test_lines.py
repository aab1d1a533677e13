"""Removal of repeated lines against plain Python on made-up rows."""

from __future__ import annotations

import random
import re
from collections import defaultdict

from linkstats.llm.line_runs import drop_repeated_lines


def key(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))


def expected(texts, documents=3, least=20):
    holders = defaultdict(set)
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    gone = lambda i, line: len(key(line)) >= least and len(holders[key(line)]) >= documents and i < max(holders[key(line)])
    out = {}
    for i, text in texts.items():
        lines = (text or "").split("\n")
        kept = [line for line in lines if not gone(i, line)]
        out[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def test_lines_go_from_all_but_the_last_document(spark):
    rng = random.Random(4)
    pool = [f"Line number {i} of the PAGE Ünder Éxamination" for i in range(60)] + ["short one", "", "x" * 19, "y" * 20, "　wide spaces are no white space　"]
    dress = lambda line: rng.choice([line, f"  {line}\t", line.upper() if line.isascii() else line, line.swapcase(), f"{line}\r"])
    texts = {i * 7 - 100: "\n".join(dress(rng.choice(pool)) for _ in range(rng.randint(1, 12))) for i in range(80)}
    texts |= {i: "the line that nearly every document has\n" + (texts.get(i) or "") for i in list(texts)[:70]}
    texts |= {1000: None, 1001: "", 1002: "\n\n", 1003: "z" * 100_000}
    docs = spark.createDataFrame([(i, t, 1, "k") for i, t in texts.items()], "doc_id long, text string, id int, line string").repartition(5)
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.kept) for r in drop_repeated_lines(docs).collect()}
    assert got == expected(texts)
    assert sum(n for _, n, _ in got.values()) > 100


def test_odd_rows(spark):
    line = "a line that is long enough"
    schema = "doc_id long, text string"
    rows = spark.createDataFrame([(None, line), (None, None), (1, line), (1, line), (2, f"{line}\n{line}")], schema)
    got = sorted((r.doc_id or 0, r.n_dropped, r.kept) for r in drop_repeated_lines(rows).collect())
    assert got == [(0, 0, ""), (0, 1, ""), (1, 1, ""), (1, 1, ""), (2, 0, f"{line}\n{line}")]
    assert drop_repeated_lines(rows.limit(0)).count() == 0
