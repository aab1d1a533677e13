"""Quality rules as a short-circuit cascade.

Each rule is a small function on a block of texts. A bounded sample tells what each rule costs and
how much it rejects; the rules then run in order of rejections per second, each only on the texts
that all before it let pass. The order changes the time a run takes and which rule is named for a
text that breaks several, never which texts are kept.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from linkstats.llm.words import NON_SPACE, Block, Words, byte_sums, gram_hashes, mix, span_hashes, split_words, text_blocks

#: Rows of each task in the sample from which the order of the rules is estimated.
SAMPLE_ROWS = 64
WINDOW = 5
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_CAPITALS = np.isin(np.arange(256), np.arange(0x41, 0x5B))
_LETTERS = _CAPITALS | np.isin(np.arange(256), np.arange(0x61, 0x7B))
_WORD_CHARACTERS = NON_SPACE.copy()
_WORD_CHARACTERS[0x80:0xC0] = False  # continuation bytes


class Signals:
    """Counts for each text of a block, computed when first asked for."""

    def __init__(self, block: Block) -> None:
        self.block = block

    def part(self, keep: np.ndarray) -> Signals:
        """The signals of the chosen texts; counts taken already are carried over."""
        size = np.diff(self.block.bounds)
        rest = Signals(Block(self.block.rows.filter(pa.array(keep)), self.block.data[np.repeat(keep, size)], np.concatenate([[0], np.cumsum(size[keep])])))
        counts = {name: value for name, value in vars(self).items() if name not in ("block", "words")}
        vars(rest).update({name: tuple(v[keep] for v in value) if isinstance(value, tuple) else value[keep] for name, value in counts.items()})
        return rest

    def _count(self, kind: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(kind[self.block.data])])
        return np.diff(total[self.block.bounds])

    @cached_property
    def words(self) -> Words:
        return split_words(self.block, lower=False)

    @cached_property
    def n_words(self) -> np.ndarray:
        return np.diff(self.words.first)

    @cached_property
    def word_chars(self) -> np.ndarray:
        return self._count(_WORD_CHARACTERS)

    @cached_property
    def n_symbols(self) -> np.ndarray:
        return self._count(_SYMBOLS)

    @cached_property
    def n_capitals(self) -> np.ndarray:
        return self._count(_CAPITALS)

    @cached_property
    def n_letters(self) -> np.ndarray:
        return self._count(_LETTERS)

    @cached_property
    def _lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Lines with a word, and how many different ones."""
        data, bounds = self.block.data, self.block.bounds
        feeds = np.flatnonzero(data == 0x0A)
        start = np.concatenate([bounds[:-1], feeds + 1])
        text = np.concatenate([np.arange(len(bounds) - 1), np.searchsorted(bounds, feeds, "right") - 1])
        order = np.lexsort((start, text))
        start, text = start[order], text[order]
        last = np.append(text[1:] != text[:-1], True)
        end = np.where(last, bounds[text + 1], np.append(start[1:], 0) - 1)
        solid = np.concatenate([[0], np.cumsum(NON_SPACE[data])])
        full = solid[end] > solid[start]
        start, end, text = start[full], end[full], text[full]
        keys = mix(span_hashes(byte_sums(data), start, end) + text.astype(np.uint64))
        _, first = np.unique(keys, return_index=True)
        n = len(bounds) - 1
        return np.bincount(text, minlength=n), np.bincount(text[first], minlength=n)

    @cached_property
    def n_lines(self) -> np.ndarray:
        """Lines with a word."""
        return self._lines[0]

    @cached_property
    def n_dup_lines(self) -> np.ndarray:
        """Lines with a word that equal an earlier one."""
        return self._lines[0] - self._lines[1]

    @cached_property
    def n_stutters(self) -> np.ndarray:
        """Words equal to the word before them."""
        first, hashes = self.words.first, self.words.hashes
        same = np.append(False, hashes[1:] == hashes[:-1])[: len(hashes)]
        same[first[:-1][first[:-1] < len(hashes)]] = False
        return np.diff(np.concatenate([[0], np.cumsum(same)])[first])

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """Words inside a window of five words that the text has twice or more."""
        first, n = self.words.first, len(self.words.hashes)
        if n < WINDOW:
            return np.zeros(len(first) - 1, np.int64)
        text = np.repeat(np.arange(len(first) - 1), np.diff(first))
        at = np.flatnonzero(text[: n - WINDOW + 1] == text[WINDOW - 1 :])
        keys = mix(gram_hashes(self.words.hashes, WINDOW)[at] + text[at].astype(np.uint64))
        order = np.argsort(keys)
        same = keys[order][1:] == keys[order][:-1]
        twice = at[order[np.append(same, False) | np.append(False, same)]] if len(at) else at
        edge = np.zeros(n + 1, np.int64)
        np.add.at(edge, twice, 1)
        np.add.at(edge, twice + WINDOW, -1)
        covered = np.concatenate([[0], np.cumsum(np.cumsum(edge[:-1]) > 0)])
        return np.diff(covered[first])


#: What breaks each rule. The first two are the floor every text must pass.
RULES: dict[str, Callable[[Signals], np.ndarray]] = {
    "too_short": lambda s: s.n_words < 10,
    "repeated_passages": lambda s: 100 * s.n_repeat_words > 20 * s.n_words,
    "repeated_lines": lambda s: 100 * s.n_dup_lines > 30 * s.n_lines,
    "symbols": lambda s: 10 * s.n_symbols > s.n_words,
    "capitals": lambda s: 100 * s.n_capitals > 60 * s.n_letters,
    "stutter": lambda s: 100 * s.n_stutters > 30 * s.n_words,
    "word_length": lambda s: (s.word_chars < 2 * s.n_words) | (s.word_chars > 15 * s.n_words),
}
FLOOR = ("too_short", "repeated_passages")


def first_broken(signals: Signals, order: list[str]) -> np.ndarray:
    """For each text the first rule in ``order`` that it breaks, as a position; -1 where it breaks none."""
    found = np.full(len(signals.block.bounds) - 1, -1)
    left = np.arange(len(found))
    for k, name in enumerate(order):
        broken = RULES[name](signals)
        found[left[broken]] = k
        if broken.any():
            left = left[~broken]
            if not len(left):
                break
            signals = signals.part(~broken)
    return found


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seconds, broken = dict.fromkeys(RULES, 0.0), dict.fromkeys(RULES, 0)
    first = next((b for b in batches if b.num_rows), None)
    for block in text_blocks([first.slice(0, SAMPLE_ROWS)] if first else []):
        for name, rule in RULES.items():
            began = time.perf_counter()
            broken[name] += int(rule(Signals(block)).sum())
            seconds[name] += time.perf_counter() - began
    yield pa.RecordBatch.from_pydict({"rule": list(RULES), "seconds": list(seconds.values()), "broken": list(broken.values())})


def rule_order(docs: DataFrame) -> list[str]:
    """The rules by rejections per second, estimated on the first ``SAMPLE_ROWS`` rows of every task.

    A task reads no further than that and sends only its sums.
    """
    sample = docs.select("text").mapInArrow(_measure, "rule string, seconds double, broken long")
    sums = sample.groupBy("rule").agg(F.sum("seconds").alias("seconds"), F.sum("broken").alias("broken")).collect()
    rate = {r.rule: r.broken / max(r.seconds, 1e-9) for r in sums}
    return sorted(RULES, key=lambda name: -rate.get(name, 0.0))


def _judge(batches: Iterator[pa.RecordBatch], order: list[str], counts: bool) -> Iterator[pa.RecordBatch]:
    names = pa.array([*order, None], pa.string())
    for block in text_blocks(batches):
        columns = {c: block.rows.column(c) for c in block.rows.schema.names if c != "text" or not counts}
        s = Signals(block)
        if counts:
            columns |= {c: pa.array(getattr(s, c), pa.int64()) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")}
            columns["base_failed"] = pa.array(np.logical_or.reduce([RULES[r](s) for r in FLOOR]))
        broken = first_broken(s, order)
        columns |= {"kept": pa.array(broken < 0), "rejected_by": names.take(pa.array(np.where(broken < 0, len(order), broken)))}
        yield pa.RecordBatch.from_pydict(columns)


def quality_counts(docs: DataFrame) -> DataFrame:
    """Judge each document and count what the rules look at: one row per row of ``docs``.

    Words are parted by ASCII white space. ``word_chars``: characters in words; ``n_symbols``: any of
    ``#*$%&|<>``; ``n_dup_lines``: lines with a word that equal an earlier one; ``n_repeat_words``:
    words in five-word windows that the text has twice or more. ``base_failed``: it breaks one of the
    two floor rules; ``kept``: it breaks no rule; ``rejected_by``: a rule that it breaks.

    A null text counts as empty and breaks ``too_short``. Repeated rows are judged alike.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    schema = "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean, rejected_by string"
    return texts.mapInArrow(partial(_judge, order=rule_order(texts), counts=True), schema)


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text breaks no rule, with all their columns."""
    names = [f"c{i}" for i in range(len(docs.columns))]
    text = names[[c.lower() for c in docs.columns].index("text")]
    plain = docs.toDF(*names).withColumnRenamed(text, "text")
    schema = StructType([*plain.schema, StructField("kept", BooleanType()), StructField("rejected_by", StringType())])
    judged = plain.mapInArrow(partial(_judge, order=rule_order(plain), counts=False), schema)
    return judged.where("kept").drop("kept", "rejected_by").toDF(*docs.columns)
