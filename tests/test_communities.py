"""Topics of pages on small made-up wikis."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from linkstats.operators import communities, links

PAGES = "page_id long, rev_id long, title string, text string"


def quality(pairs, group):
    ends = Counter(group[x] for pair in pairs for x in pair)
    inside = sum(group[a] == group[b] for a, b in pairs)
    return inside / len(pairs) - sum(n * n for n in ends.values()) / (2 * len(pairs)) ** 2


def hangs_together(pairs, members):
    near = defaultdict(set)
    for a, b in pairs:
        near[a].add(b)
        near[b].add(a)
    seen, todo = set(), [min(members)]
    while todo:
        page = todo.pop()
        if page not in seen:
            seen.add(page)
            todo += near[page] & members
    return seen == members


def test_planted_topics_are_found(spark):
    rng = random.Random(4)
    topic = {page: page % 5 for page in range(1, 81)}
    pairs = {(a, b) for a in topic for b in topic if a < b and rng.random() < (0.5 if topic[a] == topic[b] else 0.02)}
    pairs |= {(1, b) for b in topic if b > 1 and b % 3 == 0}  # a hub that links to every topic
    out = defaultdict(list)
    for a, b in pairs:
        out[a].append(b)
        if b % 2:
            out[b].append(a)  # links in both directions count once
    rows = [(page, 1, f"P{page}", " ".join(f"[[P{x}]]" for x in out[page]) + f" [[P{page}]]") for page in topic]
    rows.append((99, 1, "Alone", "[[Missing page]]"))
    pages = spark.createDataFrame(rows, PAGES)
    found = {r.page_id: r.community_id for r in communities.page_communities(pages, links.link_edges(pages)).collect()}

    assert set(found) == {*topic, 99} and found[99] == 99
    members = defaultdict(set)
    for page, group in found.items():
        members[group].add(page)
    assert all(group == min(of) and hangs_together(pairs, of) for group, of in members.items())
    assert quality(pairs, found) >= 0.95 * quality(pairs, topic)


def test_groups_that_fall_apart_are_split(spark):
    chain = [(i, i + 1) for i in range(1, 9) if i != 5]
    both = spark.createDataFrame([(a, b) for x, y in chain for a, b in ((x, y), (y, x))], "src long, dst long")
    nodes = spark.createDataFrame([(i, 7) for i in range(1, 10)], "node long, grp long")
    names = {r.node: r.name for r in communities._connected(both, nodes).collect()}
    assert names == {i: 1 if i <= 5 else 6 for i in range(1, 10)}


def test_no_pages(spark):
    pages = spark.createDataFrame([], PAGES)
    assert communities.page_communities(pages, links.link_edges(pages)).collect() == []
