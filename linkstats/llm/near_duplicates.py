"""Near-duplicate documents by HyperMinHash sketches, confirmed on the full shingle sets.

1. Each distinct set of word shingles gets a sketch: one hash per shingle, whose top bits choose one
   of 512 registers; a register keeps the leading-zero count of its smallest hash and ten bits after
   it.
2. Groups of four registers are band keys; registers that a short text leaves empty are filled from
   full ones, each in an order of its own. Two sets of similarity 0.8 share none of the 32 bands
   about once in 20 million pairs. In each band every set is paired with one leading set only.
3. Pairs whose estimated similarity (corrected for registers that agree by chance) could reach the
   threshold are compared on their full sets, and those that pass are joined to components.
4. Where a band still holds several components, each set outside the component of the band's leading
   set meets every set of another component, in blocks of bounded size that report only the links it
   takes to join components. So no link is lost to step 2, and no pairs within a group are listed.
   Bands of more than one block hold texts of one template: there, sets meet only where they share one of
   their rarest shingles, as similar sets always do.

Documents with equal sets take part as one set, so copies cost nothing beyond their sketch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkstats.llm.tables import components, fixed_binary, grouped, looked_up, stored
from linkstats.llm.words import gram_hashes, mix, split_words, text_blocks

BITS = 9
REGISTERS = 1 << BITS
BAND = 4
BANDS = 32
MANTISSA = 10
BLOCK = 512
_EDGES = np.arange(1, REGISTERS, dtype=np.uint64) << np.uint64(64 - BITS)


def _probes() -> np.ndarray:
    """For each register that the bands read (a column), itself and then all registers in an order of its own."""
    own = np.arange(0, REGISTERS, REGISTERS // (BAND * BANDS))
    turns = mix(np.arange(1, REGISTERS * len(own) + 1, dtype=np.uint64)).reshape(REGISTERS, len(own))
    return np.concatenate([own[None], np.argsort(turns, 0)])


_PROBES = _probes()


def shingle_set(words: np.ndarray, n: int) -> np.ndarray:
    """Sorted distinct hashes of a text's n-word shingles; a shorter text is one shingle, an empty one none."""
    return np.unique(gram_hashes(words, min(n, max(1, len(words)))))


def registers(shingles: np.ndarray) -> np.ndarray:
    """Per register, leading-zero count and mantissa of its smallest hash, plus one; 0 where it has none."""
    at = np.concatenate([[0], np.searchsorted(shingles, _EDGES), [len(shingles)]])
    rest = (shingles[np.minimum(at[:-1], len(shingles) - 1)] << np.uint64(BITS)) | np.uint64(REGISTERS - 1)
    fraction, exponent = np.frexp(rest.astype(np.float64))
    value = ((64 - exponent) << MANTISSA) + (fraction * (2 << MANTISSA)).astype(np.int64) % (1 << MANTISSA) + 1
    return np.where(at[1:] > at[:-1], value, 0).astype(np.uint16)


def band_keys(sketches: np.ndarray) -> np.ndarray:
    """The band keys of each sketch.

    An empty register takes the value of the first full one in an order of its own, marked with its
    place. So each register of two short sets agrees with the chance of their similarity, whatever
    the others do, as full registers do.
    """
    source = np.tile(_PROBES[0], (len(sketches), 1))
    row, place = np.nonzero(sketches[:, _PROBES[0]] == 0)
    for probe in _PROBES[1:]:
        if not len(row):
            break
        source[row, place] = probe[place]
        empty = sketches[row, probe[place]] == 0
        row, place = row[empty], place[empty]
    filled = (np.take_along_axis(sketches, source, 1).astype(np.uint64) << np.uint64(16)) + source.astype(np.uint64)
    keys = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(sketches), 1))
    for k in range(BAND):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + filled[:, k * BANDS : (k + 1) * BANDS])
    return keys.view(np.int64)


def chance_matches(n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """Expected number of registers that agree although their smallest hashes differ, for sets of n and m shingles.

    With n / 512 hashes to a register, its smallest one (scaled to 0..1) has the density
    r * exp(-r * x); within one leading-zero count, two independent ones fall into the same of the
    1,024 mantissa steps with the chance integrated here.
    """
    r, s = np.maximum(n, 1)[:, None] / REGISTERS, np.maximum(m, 1)[:, None] / REGISTERS
    top = 0.5 ** np.arange(0, 40)
    inside = np.exp(-(r + s) * top / 2) - np.exp(-(r + s) * top)
    return REGISTERS * (r * s / (r + s) * inside * top / 2 / (1 << MANTISSA)).sum(1)


def similarity(a: np.ndarray, b: np.ndarray, n: np.ndarray, m: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated Jaccard similarity of sketches a and b, row by row, and the number of registers it rests on."""
    used = ((a > 0) | (b > 0)).sum(1)
    same = ((a == b) & (a > 0)).sum(1) - chance_matches(n, m)
    return same / np.maximum(used, 1), used


def _possible(a: np.ndarray, b: np.ndarray, n: np.ndarray, m: np.ndarray, threshold: float) -> np.ndarray:
    """Pairs that may reach the threshold: 4.5 standard errors below it still count, and sizes must allow it.

    The registers are a sample of the union without repeats, and of a short text nearly all of it.
    """
    estimate, used = similarity(a, b, n, m)
    left_out = np.maximum(0, 1 - used * (1 + threshold) / np.maximum(n + m, 1))
    slack = 4.5 * np.sqrt(threshold * (1 - threshold) * (left_out + 0.02) / np.maximum(used, 1))
    return (estimate >= threshold - slack) & (np.minimum(n, m) >= threshold * np.maximum(n, m))


def _sketch(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches):
        words = split_words(block)
        sizes, digests, sketches = [], [], []
        for a, b in zip(words.first, words.first[1:]):
            shingles = shingle_set(words.hashes[a:b], n)
            sizes.append(len(shingles))
            digests.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
            sketches.append(registers(shingles).tobytes() if len(shingles) else None)
        yield pa.RecordBatch.from_arrays(
            [block.rows.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(sketches, pa.binary())],
            ["doc_id", "n_shingles", "digest", "sketch"],
        )


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 2000):
            part = batch.slice(at, 2000)
            keys = band_keys(fixed_binary(part.column("sketch"), np.uint16, REGISTERS))
            lists = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, keys.shape[1], dtype=np.int32), keys.ravel())
            yield pa.RecordBatch.from_arrays([part.column("node"), lists], ["node", "bands"])


def _likely(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            a, b = (fixed_binary(batch.column(c), np.uint16, REGISTERS) for c in ("sketch_a", "sketch_b"))
            n, m = (batch.column(c).to_numpy() for c in ("n_a", "n_b"))
            yield batch.select(["a", "b"]).filter(pa.array(_possible(a, b, n, m, threshold)))


def _across(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links between the outside sets and the targets of each block, no more than it takes to join their components.

    The block's shingles form one sorted list with their owners, from which a set's overlap with all
    others is counted at once.
    """
    for block in grouped(batches, "block"):
        node, root, outside = (block.column(c).to_numpy().copy() for c in ("node", "component", "outside"))
        sets = [np.frombuffer(x, np.uint32) for x in block.column("short").to_pylist()]
        size = np.array([len(x) for x in sets])
        values, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), size)
        order = np.argsort(values, kind="stable")
        values, owner = values[order], owner[order]
        found = []
        for i in np.flatnonzero(outside):
            if (root == root[i]).all():
                continue
            low, high = np.searchsorted(values, sets[i], "left"), np.searchsorted(values, sets[i], "right")
            ends = np.cumsum(high - low)
            shared = np.bincount(owner[np.arange(ends[-1]) + np.repeat(high - ends, high - low)], minlength=len(sets))
            linked = (100 * shared >= percent * (size + size[i] - shared)) & (root != root[i])
            while linked.any():
                other = int(np.argmax(linked))
                found.append((min(node[i], node[other]), max(node[i], node[other])))
                root[root == root[other]] = root[i]
                linked &= root != root[i]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)], ["a", "b"])


def _sets(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches):
        words = split_words(block)
        sets = [shingle_set(words.hashes[a:b], n).tobytes() for a, b in zip(words.first, words.first[1:])]
        right = [xxhash.xxh3_128_digest(x) == y for x, y in zip(sets, block.rows.column("digest").to_pylist())]
        short = [np.sort(np.frombuffer(x, np.uint64).astype(np.uint32)).tobytes() for x in sets]
        columns = [block.rows.column("node"), pa.array(sets, pa.binary()), pa.array(short, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["node", "shingles", "short"]).filter(pa.array(right))


def _linked(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Compare each set with the one that leads its run of rows; only that one is held."""
    lead, left = None, None
    for batch in batches:
        a, b, first = (batch.column(c).to_pylist() for c in ("a", "b", "leads"))
        kept = []
        for i, shingles in enumerate(batch.column("shingles")):
            own = np.frombuffer(shingles.as_buffer(), np.uint64)
            if first[i]:
                lead, left = a[i], own
            elif lead == a[i]:
                both = np.count_nonzero(left[np.minimum(np.searchsorted(left, own), len(left) - 1)] == own)
                if 100 * both >= percent * (len(left) + len(own) - both):
                    kept.append(i)
        yield batch.select(["a", "b"]).take(pa.array(kept, pa.int64()))


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` that are similar enough on their full sets.

    All pairs of one ``a`` are compared beside its set, in runs of about a thousand, so a document
    with very many near copies is spread over tasks and its set is sent once per run.
    """
    many = pairs.groupBy("a").agg(F.ceil(F.count("*") / 1000).alias("runs"))
    pairs = pairs.join(many, "a").withColumn("run", F.pmod(F.xxhash64("b"), F.col("runs")))
    leads = pairs.select("a", "run").distinct().withColumn("leads", F.lit(True)).withColumn("b", F.col("a"))
    rows = leads.select("a", "run", "leads", "b").union(pairs.select("a", "run", F.lit(False), "b"))
    rows = rows.join(sets.select(F.col("node").alias("b"), "shingles"), "b")
    rows = rows.repartition("a", "run").sortWithinPartitions("a", "run", F.desc("leads"))
    return rows.select("a", "b", "leads", "shingles").mapInArrow(partial(_linked, percent=percent), "a long, b long")


def _shingle_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each shingle of each set."""
    for batch in batches:
        for node, shingles in zip(batch.column("node").to_pylist(), batch.column("shingles")):
            values = np.frombuffer(shingles.as_buffer(), np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(values), node)), pa.array(values)], ["node", "shingle"])


def _rarest(sets: DataFrame, percent: int) -> DataFrame:
    """The shingles (as ``band``) through which each set meets every set that is similar enough.

    With all shingles ordered from rare to frequent, the first one that two such sets share is among the first
    ``size - ceil(size * percent / 100) + 1`` of both. Those that no other set has are counted but not returned.
    """
    rows = stored(sets.select("node", "shingles").mapInArrow(_shingle_rows, "node long, shingle long"), "crowded")
    often = rows.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    shared = rows.join(often, "shingle").groupBy("node").agg(F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("shared"))
    size = sets.select("node", F.expr("octet_length(shingles) div 8").alias("size"))
    first = shared.join(size, "node").withColumn("first", F.expr(f"size(shared) - (size * {percent} + 99) div 100 + 1"))
    return first.where("first > 0").select("node", F.explode(F.expr("slice(shared, 1, int(first))")).alias("x")).select("node", F.col("x.shingle").alias("band"))


def _shared(rows: DataFrame) -> DataFrame:
    """The rows ``(node, band)`` whose band holds several sets, with the smallest of these, which leads the band."""
    ends = rows.groupBy("band").agg(F.min("node").alias("least"), F.max("node").alias("most")).where("least < most")
    return rows.join(ends.drop("most"), "band")


def _unsettled(members: DataFrame, labels: DataFrame) -> DataFrame:
    """The bands that hold several components: ``n`` sets, ``m`` of them outside the leading set's component."""
    lead = labels.select(F.col("node").alias("least"), F.col("component").alias("leading"))
    members = members.join(labels, "node").join(lead, "least").withColumn("outside", F.expr("component <> leading"))
    sizes = members.groupBy("band").agg(F.count("*").alias("n"), F.count_if("outside").alias("m")).where("m > 0")
    return members.join(sizes, "band").select("node", "component", "outside", "band", "n", "m")


def _apart(members: DataFrame, labels: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links that join sets which share a band but no component yet, found on 32 bits of each shingle."""
    bands = stored(_unsettled(members, labels), "unsettled")
    crowd = bands.where(f"n > {BLOCK}").select("node").distinct()
    rare = stored(_rarest(sets.join(crowd, "node", "left_semi"), percent), "rarest")
    rows = bands.where(f"n <= {BLOCK}").unionByName(_unsettled(_shared(rare), labels))
    rows = rows.selectExpr("*", f"ceil(n / {BLOCK}) as cols", f"ceil(m / {BLOCK}) as rows", "xxhash64(node) as own")
    target = rows.selectExpr("node", "component", "false as outside", "band", "pmod(own, cols) as col", "explode(sequence(0, rows - 1)) as row")
    query = rows.where("outside").selectExpr("node", "component", "outside", "band", "explode(sequence(0, cols - 1)) as col", "pmod(own, rows) as row")
    placed = target.unionByName(query).join(sets.select("node", "short"), "node")
    placed = placed.select("node", "component", "outside", "short", F.xxhash64("band", "col", "row").alias("block"))
    placed = placed.repartition("block").sortWithinPartitions("block")
    return placed.mapInArrow(partial(_across, percent=percent), "a long, b long").distinct()


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Group near-duplicate documents: ``doc_id, n_shingles, component_id, kept`` for each row of ``docs``.

    A document's set has its distinct ``n``-word shingles (A-Z in lower case, words parted by ASCII
    white space); with fewer words the whole text is one shingle. Two documents are linked when their
    sets share at least ``percent`` % of their union. ``component_id`` is the smallest ``doc_id`` that
    links reach, and ``kept`` marks the document with that id.

    A null text or one without words has no shingles and is linked with nothing. Repeated rows each
    give a row, all alike. A row without an id gets the component of the documents it is linked with
    and isn't kept; if none of them has an id, its component is null and it is kept. Other columns are
    ignored; an empty table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    schema = "doc_id long, n_shingles long, digest binary, sketch binary"
    sketched = stored(texts.mapInArrow(partial(_sketch, n=n), schema), "sketches")
    distinct = sketched.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("least_id"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"))
    distinct = stored(distinct.withColumn("node", F.monotonically_increasing_id()), "sets")

    banded = distinct.select("node", "sketch").mapInArrow(_bands, "node long, bands array<long>")
    banded = banded.select("node", F.explode("bands").alias("band"))
    members = stored(_shared(banded), "bands")

    side = {x: distinct.select(F.col("node").alias(x), F.col("n_shingles").alias(f"n_{x}"), F.col("sketch").alias(f"sketch_{x}")) for x in "ab"}
    pairs = members.where("least < node").select(F.col("least").alias("a"), F.col("node").alias("b")).distinct()
    likely = pairs.join(side["a"], "a").join(side["b"], "b").mapInArrow(partial(_likely, threshold=percent / 100), "a long, b long")

    wanted = distinct.join(members.select("node").distinct(), "node", "left_semi").select("node", "digest", F.col("least_id").alias("doc_id"))
    shingles = texts.join(wanted, texts.doc_id.eqNullSafe(wanted.doc_id))
    shingles = shingles.select("node", "digest", "text").mapInArrow(partial(_sets, n=n), "node long, shingles binary, short binary")
    shingles = stored(shingles.dropDuplicates(["node"]), "shingles")
    linked = stored(_confirm(likely, shingles, percent), "links")

    first = components(linked)
    nodes = members.select("node").distinct()
    labels = stored(nodes.join(first, "node", "left").select("node", F.coalesce("component", "node").alias("component")), "labels")
    more = stored(_confirm(_apart(members, labels, shingles, percent), shingles, percent), "links")
    final = components(more.union(first.select("component", "node")))

    named = distinct.join(final, "node", "left").select("digest", "least_id", F.coalesce("component", "node").alias("component"))
    named = named.join(named.groupBy("component").agg(F.min("least_id").alias("component_id")), "component").select("digest", "component_id")
    rows = sketched.select("doc_id", "n_shingles", "digest")
    alone = rows.where("digest is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    out = looked_up(rows.where("digest is not null"), stored(named, "components"), "digest").select(*alone.columns).unionByName(alone)
    return out.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()))
