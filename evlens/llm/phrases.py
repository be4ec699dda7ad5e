"""Frequent word phrases and the collocations among them, mined by a sample and its border.

A phrase can only be frequent if the phrases without its first and without its last word
are. A sample of the documents, mined with a lower bar, proposes phrases; a pass over all
documents then counts exactly what is proposed and its border: the phrases that are not
proposed although both their parts are. Where a phrase of the border turns out frequent,
longer phrases may have been missed, so another pass counts what has become possible, until
no pass finds such a phrase. The result is exact whatever the sample holds.

Most phrases of the border are rare. Before they are counted by their text, a pass adds up
their occurrences in 2^32 counters that they share by hash. Only phrases whose counter
reaches the wanted number can be frequent, so only they are shuffled as text.

The proposed phrases travel as a filter of bits. A phrase that it wrongly reports is counted
for nothing and changes no result. The filter grows with the phrases up to 2^31 bits.

Text is in lower case (A-Z only). Phrases lie within pieces of text, cut at the marks
. , ; : ! ? and at line ends; words are divided by blanks and tabs. A null text counts as
empty, a null group as "und". Repeated rows count as often as they are there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evlens.llm.arrays import mix, text_slices, words_of
from evlens.sources.sinks import checkpoint_dir

SAMPLE_PARTS = 8
SAMPLE_BAR = 0.7
BROADCAST_GROUPS = 100_000
LEAST_BITS, MOST_BITS = 24, 31
SLICE_BYTES = 1 << 21
OUTPUT_ROWS = 1 << 15

_STEP = np.uint64(0x9E3779B97F4A7C15)
_KIND = np.zeros(256, np.uint8)
_KIND[[0x20, 0x09]] = 1
_KIND[[*b".,;:!?", *range(0x0A, 0x0E)]] = 2


def _slots(phrases: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The two bits of the filter that stand for each phrase, given the phrases' hashes."""
    mixed, last = mix(phrases), np.uint64((1 << bits) - 1)
    return mixed & last, (mixed >> np.uint64(32)) & last


def _is_set(seen: np.ndarray, slot: np.ndarray) -> np.ndarray:
    return (seen[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)


def _holds(seen: np.ndarray, phrases: np.ndarray) -> np.ndarray:
    """Whether the filter reports each phrase."""
    one, other = _slots(phrases, len(seen).bit_length() + 5)
    return _is_set(seen, one) & _is_set(seen, other)


def _counter(phrases: np.ndarray) -> np.ndarray:
    """The shared counter, one of 2^32, of each phrase."""
    return mix(phrases) >> np.uint64(32)


def _may_be_frequent(full: np.ndarray, phrases: np.ndarray) -> np.ndarray:
    """Whether each phrase has a full counter; `full` has a bit for every run of counters."""
    return _is_set(full, _counter(phrases) >> np.uint64(32 - (len(full).bit_length() + 5)))


def _group_hash(group: str) -> np.uint64:
    return words_of(pa.array(["\0" + "_".join(group.split())])).hashes[0]


def _phrase_slots(group: Column, phrase: Column, bits: int) -> Column:
    """The same two bits for phrases given as text."""

    @F.arrow_udf("array<long>")
    def find(groups: pa.Array, phrases: pa.Array) -> pa.Array:
        words = words_of(phrases)
        names = groups.dictionary_encode()
        hashes = np.array([_group_hash(g) for g in names.dictionary.to_pylist()], np.uint64)[names.indices.to_numpy()]
        counts = words.counts()
        with np.errstate(over="ignore"):
            for k in range(int(counts.max(initial=0))):
                longer = counts > k
                hashes[longer] = hashes[longer] * _STEP + words.hashes[words.first[:-1][longer] + k]
        return pa.FixedSizeListArray.from_arrays(pa.array(np.stack(_slots(hashes, bits), 1).ravel().astype(np.int64)), 2).cast(pa.list_(pa.int64()))

    return find(group, phrase)


class _Text:
    """The words of several texts, one blank after each, numbered by spelling."""

    def __init__(self, texts: list[bytes | None]):
        data = np.frombuffer(b"\n".join(t or b"" for t in texts).lower() + b"\n", np.uint8)
        kind = _KIND[data]
        solid = kind == 0
        before = np.concatenate(([False], solid[:-1]))
        starts, ends = np.flatnonzero(solid & ~before), np.flatnonzero(~solid & before)
        piece = np.cumsum(kind == 2)[starts]
        data = data.copy()
        data[ends] = 0x20
        solid[ends] = True
        self.data, self.first = data[solid], np.concatenate(([0], np.cumsum(ends - starts + 1)))
        last = np.flatnonzero(np.diff(piece, append=-1))
        self.room = np.repeat(last, np.diff(last, prepend=-1)) - np.arange(len(starts)) + 1  # words up to the end of the piece
        words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(self.first), pa.py_buffer(self.data)).dictionary_encode()
        self.word = words.indices.to_numpy().astype(np.int64)
        self.hashes = words_of(words.dictionary).hashes

    def phrases(self, at: np.ndarray, words: int) -> pa.Array:
        """The phrases of `words` words from each place on, without the last blank."""
        lengths = self.first[at + words] - 1 - self.first[at]
        bounds = np.concatenate(([0], np.cumsum(lengths)))
        picked = self.data[np.arange(bounds[-1]) + np.repeat(self.first[at] - bounds[:-1], lengths)]
        return pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(bounds), pa.py_buffer(picked)).cast(pa.string())


class _Possible(NamedTuple):
    """Phrases of one length in a text that are to be counted."""

    length: int
    hashes: np.ndarray
    n: np.ndarray  # occurrences in the text
    known: np.ndarray  # whether the filter reports the phrase
    at: np.ndarray  # a place where it starts

    def where(self, chosen: np.ndarray | slice) -> _Possible:
        return _Possible(self.length, *[values[chosen] for values in self[1:]])


def _possible(text: _Text, group: str, longest: int, before: np.ndarray | None, seen: np.ndarray) -> Iterator[_Possible]:
    """Phrases whose parts `seen` reports, unless `before` already did; single words where `before` is None."""
    code, hashes = text.word, _group_hash(group) * _STEP + text.hashes
    fresh = np.full(len(hashes), before is None)
    first = np.flatnonzero(np.diff(np.maximum.accumulate(code), prepend=-1))
    place = np.arange(len(code))
    for k in range(1, longest + 1):
        known, n = _holds(seen, hashes), np.bincount(code, minlength=len(hashes))
        yield _Possible(k, hashes, n, known, place[first]).where(fresh)
        if k == longest:
            return
        # A longer phrase is possible where this one and the one a word later are reported.
        reported, earlier = np.zeros((2, len(text.word) + 1), bool)
        reported[place] = known[code]
        if before is not None:
            earlier[place] = (~fresh & _holds(before, hashes))[code]
        both = np.flatnonzero(reported[place] & reported[place + 1] & (text.room[place] > k))
        place, code = place[both], code[both]
        if not len(place):
            return
        pairs = pa.array(code * len(text.hashes) + text.word[place + k]).dictionary_encode()
        first = np.flatnonzero(np.diff(np.maximum.accumulate(pairs.indices.to_numpy()), prepend=-1))
        hashes = hashes[code[first]] * _STEP + text.hashes[text.word[place[first] + k]]
        fresh = ~(earlier[place[first]] & earlier[place[first] + 1])
        code = pairs.indices.to_numpy().astype(np.int64)


def _count(text: _Text, group: str, longest: int, before: np.ndarray | None, seen: np.ndarray, full: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Occurrences of each possible phrase; with `full`, only of those that are reported or may be frequent."""

    def rows(phrases: pa.Array, n: np.ndarray, known: np.ndarray) -> pa.RecordBatch:
        keys = pc.binary_join_element_wise(pc.if_else(pa.array(known), f"{group}\n+", f"{group}\n-"), phrases, "")
        return pa.RecordBatch.from_arrays([keys, pa.array(n)], ["key", "n"])

    if before is None:
        yield rows(pa.array([""]), np.array([len(text.word)]), np.array([True]))
    for found in _possible(text, group, longest, before, seen):
        if full is not None:
            found = found.where(found.known | _may_be_frequent(full, found.hashes))
        for a in range(0, len(found.n), OUTPUT_ROWS):
            part = found.where(slice(a, a + OUTPUT_ROWS))
            yield rows(text.phrases(part.at, part.length), part.n, part.known)


def _each_text(batches: Iterator[pa.RecordBatch], use: Callable[[_Text, str], Iterator[pa.RecordBatch]]) -> Iterator[pa.RecordBatch]:
    """What `use` gives for the texts of each group, a slice at a time."""
    for batch in batches:
        for group in batch.column(0).unique().to_pylist():
            for part in text_slices(batch.filter(pc.equal(batch.column(0), group)), 1, SLICE_BYTES):
                text = _Text(part.column(1).to_pylist())
                if len(text.word):
                    with np.errstate(over="ignore"):
                        yield from use(text, group)
                del text
                pa.default_memory_pool().release_unused()


def _full_counters(docs: DataFrame, least: float, longest: int, seen: np.ndarray) -> np.ndarray:
    """A filter of the counters that reach `least`, shared by the possible phrases that `seen` does not report."""
    shared = docs.sparkSession.sparkContext.broadcast(seen)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def add(text: _Text, group: str) -> Iterator[pa.RecordBatch]:
            for found in _possible(text, group, longest, None, shared.value):
                rare = found.where(~found.known)
                yield pa.RecordBatch.from_arrays([pa.array(_counter(rare.hashes).astype(np.int64)), pa.array(rare.n)], ["counter", "n"])

        return _each_text(batches, add)

    full = docs.mapInArrow(count, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n"))
    full = full.where(F.col("n") >= least).select("counter").checkpoint()
    bits = _filter_bits(full.count())
    return _mark(np.zeros(1 << (bits - 6), np.uint64), full.select(F.shiftright("counter", 32 - bits).alias("slot")))


def _counted(docs: DataFrame, least: float, longest: int, before: np.ndarray | None, seen: np.ndarray, full: np.ndarray | None) -> DataFrame:
    """Phrases with exact counts of `least` or more, as (group, phrase, n, known), where known says whether `seen` reports the phrase.

    Rows are shuffled as one text, the group and the phrase with + or - for known between them, which keeps them small.
    """
    shared = docs.sparkSession.sparkContext.broadcast((before, seen, full))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _each_text(batches, lambda text, group: _count(text, group, longest, *shared.value))

    rows = docs.mapInArrow(count, "key string, n long").groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    phrase = F.substring_index("key", "\n", -1)
    group = F.expr("left(key, length(key) - length(substring_index(key, '\n', -1)) - 1)")
    return rows.select(group.alias("group"), F.substring(phrase, 2, 2**31 - 1).alias("phrase"), "n", phrase.startswith("+").alias("known"))


def _filter_bits(entries: int) -> int:
    return min(MOST_BITS, max(LEAST_BITS, (32 * entries).bit_length()))


def _mark(seen: np.ndarray, slots: DataFrame) -> np.ndarray:
    """The filter with more bits set. The driver gets the changed words of the filter, never the phrases."""
    words = slots.groupBy(F.expr("slot >> 6").alias("word"))
    words = words.agg(F.expr("bit_or(shiftleft(1L, cast(slot & 63 as int)))").alias("bits")).toArrow()
    out = seen.copy()
    out[words["word"].to_numpy()] |= words["bits"].to_numpy().view(np.uint64)
    return out


def _add(seen: np.ndarray, phrases: DataFrame) -> np.ndarray:
    """The filter with more phrases."""
    slot = F.explode(_phrase_slots(F.col("group"), F.col("phrase"), len(seen).bit_length() + 5))
    return _mark(seen, phrases.select(slot.alias("slot")))


def frequent_phrases(docs: DataFrame, least: float, longest: int, proposed: DataFrame | None = None) -> DataFrame:
    """All phrases of up to `longest` words that occur `least` times or more, as (group, phrase, n).

    The empty phrase stands for all words of a group. `docs` has a group and a text (binary). Each pass ends with a checkpoint, so a lost
    executor costs a pass at most. Without proposals every length takes a pass.
    """
    size = LEAST_BITS if proposed is None else _filter_bits(proposed.count())
    before, seen, full, found = None, np.zeros(1 << (size - 6), np.uint64), None, None
    if proposed is not None:
        seen = _add(seen, proposed)
        full = _full_counters(docs, least, longest, seen)
    while True:
        counted = _counted(docs, least, longest, before, seen, full).checkpoint()
        found = counted if found is None else found.union(counted)
        missed = counted.where(~F.col("known") & (F.size(F.split("phrase", " ")) < longest))
        if missed.isEmpty():
            return found.drop("known")
        before, seen, full = seen, _add(seen, missed), None


def collocations(
    docs: DataFrame, group: str = "lang", text: str = "text", least: int = 100, longest: int = 5, keep: int = 2000
) -> DataFrame:
    """Each group's `keep` best phrases of two words or more, as (group, rank, phrase, a, l, r, n, score).

    With a, l and r the occurrences of a phrase and of its two parts, and n those of all words,
    the score is floor(1000 a n / (l r)) for the cut that makes it smallest. Phrases that occur
    only inside one longer phrase are left out. Equal scores are ranked by occurrences, then by spelling.
    """
    checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col(group).cast("string"), F.lit("und")).alias("group"), F.col(text).cast("binary").alias("text"))
    drawn = F.pmod(F.xxhash64("text", F.monotonically_increasing_id()), F.lit(SAMPLE_PARTS)) == 0
    proposed = frequent_phrases(texts.where(drawn).checkpoint(), max(2, least / SAMPLE_PARTS * SAMPLE_BAR), longest)
    found = frequent_phrases(texts, least, longest, proposed)
    return _best(found, keep)


def _best(found: DataFrame, keep: int) -> DataFrame:
    """Score and rank frequent phrases by the counts of their parts."""
    counts = found.where("phrase <> ''")
    totals = found.where("phrase = ''").select("group", F.col("n").alias("total"))
    words = counts.select("group", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))
    longer = words.where(F.size("words") > 1).withColumn("cut", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
    for side, part in (("l", F.slice("words", F.lit(1), F.col("cut"))), ("r", F.slice("words", F.col("cut") + 1, F.size("words")))):
        longer = longer.withColumn(f"{side}_phrase", F.array_join(part, " "))
        longer = longer.join(counts.select("group", F.col("phrase").alias(f"{side}_phrase"), F.col("n").alias(side)), ["group", f"{side}_phrase"])
    longer = longer.join(F.broadcast(totals) if totals.count() <= BROADCAST_GROUPS else totals, "group")
    wide = {c: F.col(c).cast("decimal(18,0)") for c in ("a", "l", "r", "total")}
    longer = longer.select("group", "phrase", "a", "cut", "l", "r", F.col("total").alias("n"), (wide["a"] * wide["total"] * 1000).alias("over"), (wide["l"] * wide["r"]).alias("under"))
    longer = longer.groupBy("group", "phrase", "a", "n").agg(F.min(F.struct(F.expr("over div under").alias("score"), "cut", "l", "r")).alias("best"))

    inner = F.explode(F.array(F.slice("words", F.lit(1), F.size("words") - 1), F.slice("words", F.lit(2), F.size("words") - 1)))
    inner = words.where(F.size("words") > 2).select("group", inner.alias("inner"), "a")
    longer = longer.join(inner.select("group", F.array_join("inner", " ").alias("phrase"), "a"), ["group", "phrase", "a"], "left_anti")
    order = Window.partitionBy("group").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    longer = longer.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)
    return longer.select("group", F.col("rank").cast("long"), "phrase", "a", "best.l", "best.r", "n", "best.score")
