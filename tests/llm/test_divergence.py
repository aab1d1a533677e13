"""Source divergence against whole-number arithmetic in plain Python on made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from linkstats.llm.source_divergence import source_divergence

SCHEMA = "doc_id long, text string, lang string, source string, chunk string, n int"


def expected(rows, top):
    groups, holders = defaultdict(Counter), defaultdict(set)
    for i, text, lang, source in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        groups[lang or "", source or ""].update(terms)
        for t in terms:
            holders[lang or "", t].add(i)
    out = set()
    for lang in {x for x, _ in groups}:
        kept = [t for x, t in holders if x == lang and len(holders[x, t]) >= 3]
        own = {s: Counter({t: c[t] for t in kept}) for (x, s), c in groups.items() if x == lang}
        whole = sum(own.values(), Counter())
        share = lambda c: {t: 1 + 10**9 * (c[t] + 1) // (sum(c.values()) + len(kept)) for t in kept}
        p, q = {s: share(c) for s, c in own.items()}, share(whole)
        f = lambda a, b: (a - b) ** 2 // b
        for s in own:
            pair = {o: sum(f(p[s][t], p[o][t]) for t in kept) for o in own if o != s}
            term = {t: f(p[s][t], q[t]) for t in kept if own[s][t] and p[s][t] > q[t]}
            for part, values, most in (("pair", pair, None), ("term", term, top)):
                ranked = sorted(values.items(), key=lambda x: (-x[1], x[0].encode()))[:most]
                out |= {(lang, s, part, item, value, k) for k, (item, value) in enumerate(ranked, 1)}
    return out


def test_divergence(spark):
    rng = random.Random(8)
    words = [f"{a}{b}" for a in "aébßdİ" for b in ("the", "On", "x1y", "re-do", "don't", "𝔸b", "。", "ÉT")]
    rows = []
    for i in range(150):
        text = " ".join(rng.choice(words[: rng.randint(2, len(words))]) + rng.choice(["", "", ",", "."]) for _ in range(rng.randint(0, 40)))
        rows.append((i, text, rng.choice(["en", "en", "de", None]), rng.choice(["s1", "s2", "s3", None, "é"])))
    # Three documents share a word only through different chunks, two share another.
    rows += [(200, "rare!", "xx", "a"), (201, "rare?", "xx", "b"), (202, "(rare) twice", "xx", "b"), (203, "twice 123", "xx", "c"), (204, None, "yy", "a"), (205, "", "yy", "b"), (206, "one", "zz", "a")]
    docs = spark.createDataFrame([(*r, "chunk", 1) for r in rows], SCHEMA).repartition(4)
    got = [tuple(r) for r in source_divergence(docs, top=20).select("lang", "source", "part", "item", "value", "rank").collect()]
    assert len(got) == len(set(got)) and set(got) == expected(rows, 20)
    assert source_divergence(docs.limit(0)).count() == 0
