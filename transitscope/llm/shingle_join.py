"""Documents whose sets of word shingles are alike, found with adaptive prefixes.

Single shingles are shared by chance, the more often the larger the corpus. So each set is first
divided into parts by the shingles' hashes, a few shingles in each. Two sets that differ in few
shingles have most parts in common, and other texts hardly ever have a whole part in common. Large sets are taken in sections: linked sets differ in no more
than their share in at least one section, so each section is searched like a small set.

All parts are sorted by one order that puts frequent and short ones last. Two sets that share enough
parts then share some of their first ones: at least m of them, if each set's prefix is m - 1
longer than the shortest one possible. Each document picks its m: a longer prefix means more
rows and more chance meetings, but a partner must then share m of its parts before the two
sets are compared in full, which pays where a prefix can't do without frequent parts.

Members of a large group of copies share most of their prefixes, so they are first compared with
one central document for each part. Only documents that this leaves in different groups are
paired, which loses no link between groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitscope.llm.common import saved, text_key, texts_of, whole_text, words
from transitscope.llm.components import connected, smallest_reachable
from transitscope.operators.spatial import broadcast_checked

PERCENT = 85
MOST_MATCHES = 8
#: What comparing two sets costs, in rows of a shuffle.
COMPARISON = 16
#: How many documents a part meets by chance that no task found frequent.
CHANCE = 0.1
#: Frequent parts kept by each task and by all together, for the order only.
TASK_COUNTERS, COUNTERS = 1 << 16, 1 << 17
#: Longs of a sketch, 64 bits each, and about how many shingles one sketch stands for at most.
SKETCH, SECTION = 8, 512
MIX = np.uint64(0x9E3779B97F4A7C15)  # 2**64 divided by the golden ratio


def shingles(text: str, width: int) -> np.ndarray:
    """Ascending 64-bit hashes of a text's distinct runs of `width` words, mixed from its words'
    hashes; fewer words are one run, none are no run."""
    digest = xxhash.xxh64_intdigest
    found = np.array([digest(word) for word in words(text)], np.uint64)
    width = min(width, len(found))
    if not width:
        return np.zeros(0, np.int64)
    runs = np.full(len(found) - width + 1, width, np.uint64)
    for i in range(width):
        runs = (runs ^ (runs >> np.uint64(32))) * MIX + found[i : len(found) - width + 1 + i]
    runs = (runs ^ (runs >> np.uint64(32))) * MIX
    return np.unique((runs ^ (runs >> np.uint64(29))).view(np.int64))


def merged(held: tuple, keys: np.ndarray, times: np.ndarray, counters: int) -> tuple[np.ndarray, np.ndarray]:
    """Two Misra-Gries summaries as one: the largest count that finds no room is taken off all."""
    keys, place = np.unique(np.concatenate((held[0], keys)), return_inverse=True)
    times = np.bincount(place, np.concatenate((held[1], times)), len(keys)).astype(np.int64)
    if len(keys) > counters:
        times = times - np.partition(times, len(times) - counters - 1)[len(times) - counters - 1]
        keys, times = keys[times > 0], times[times > 0]
    return keys, times


def most_apart(size: int, other: int) -> int:
    """How many shingles at most are in only one of two linked sets of these sizes."""
    return (100 - PERCENT) * (size + other) // (100 + PERCENT)


def sketch(found: np.ndarray) -> np.ndarray:
    """One bit for each slot that holds an odd number of the set's shingles. Two sketches differ in at
    most as many bits as there are shingles in only one of the sets."""
    odd = np.bincount(found & (64 * SKETCH - 1), minlength=64 * SKETCH) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


class Section(NamedTuple):
    """A range of a set's hashes: its number, how many sections the set has, how many of the parts any
    linked set has too if they are close here, the parts' hashes, the longest part first, and a sketch."""

    number: int
    sections: int
    shared: int
    parts: np.ndarray
    sketch: np.ndarray


def divided(found: np.ndarray) -> list[Section]:
    """A set's sections, each divided into some more parts than linked sets can differ in there.

    Sets of 2**n to 2**(n + 1) - 1 shingles are divided alike. A set that may be linked to one of the
    next larger sizes is divided in both ways.
    """
    out = []
    largest = 100 * len(found) // PERCENT
    for bits in range(len(found).bit_length(), largest.bit_length() + 1) if len(found) else ():
        top = (1 << bits) - 1
        sections = max((1 << bits) // SECTION, 1)
        count = most_apart(top, top) // sections * 5 // 4 + 2
        apart = most_apart(len(found), min(largest, top)) // sections
        place = ((found >> 32) + (1 << 31)) * (count * sections) >> 32
        starts = np.flatnonzero(np.diff(place, prepend=-1))
        sums = (np.add.reduceat(found.view(np.uint64), starts) ^ np.uint64(count * sections)) * MIX
        hashes = (sums ^ (sums >> np.uint64(32))).view(np.int64)
        lengths = np.diff(starts, append=len(found))
        borders = np.arange(sections + 1) * count
        rows, ends = np.searchsorted(place, borders), np.searchsorted(place[starts], borders)
        for i in range(sections):
            own = slice(ends[i], ends[i + 1])
            parts = hashes[own][np.lexsort((hashes[own], -lengths[own]))]
            number = (bits << 32) + i
            if len(parts) <= apart:
                # All that two such sets share may be parts without a shingle; these count as one more.
                parts = np.append(parts, number)
            out.append(Section(number, sections, max(len(parts) - apart, 1), parts, sketch(found[rows[i] : rows[i + 1]])))
    return out


def frequent(width: int):
    """Parts that a task's documents share, each undercounted by at most all / TASK_COUNTERS."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, waiting, size = (np.zeros(0, np.int64), np.zeros(0, np.int64)), [], 0
        for batch in batches:
            for text in texts_of(batch.column(0)):
                for section in divided(shingles(text, width)):
                    waiting.append(section.parts)
                    size += len(section.parts)
                if size > 1 << 20:
                    held = merged(held, *np.unique(np.concatenate(waiting), return_counts=True), TASK_COUNTERS)
                    waiting, size = [], 0
        if waiting:
            held = merged(held, *np.unique(np.concatenate(waiting), return_counts=True), TASK_COUNTERS)
        shared = held[1] > 1
        yield pa.RecordBatch.from_arrays([pa.array(x[shared]) for x in held], names=["part", "n"])

    return run


def least_shared(size: int) -> int:
    """How many shingles a set of this size shares with any set that it is linked to."""
    return -(-PERCENT * size // 100)


def prefix(found: np.ndarray, often: np.ndarray, times: np.ndarray, shared: int | None = None) -> tuple[int, np.ndarray]:
    """The number of elements that a partner must share, and the first elements that it must share
    them with. `often` are the frequent elements in ascending order, `times` their counts. Linked
    sets have at least `shared` elements in common; if not given, as many as sets of shingles."""
    shortest = len(found) - (least_shared(len(found)) if shared is None else shared) + 1
    count = np.zeros(len(found), np.int64)
    if len(often):
        at = np.minimum(np.searchsorted(often, found), len(often) - 1)
        count = np.where(often[at] == found, times[at], 0)
    order = np.argsort(count, kind="stable")
    matches = np.arange(1, min(MOST_MATCHES, len(found) - shortest + 1) + 1)
    lengths = shortest + matches - 1
    meetings = np.cumsum(count[order[: lengths[-1]]])[lengths - 1] + CHANCE * lengths
    best = int(np.argmin(lengths + meetings * (1 + COMPARISON / matches)))
    return int(matches[best]), found[order[: lengths[best]]]


PREFIXES = "code long, size long, section long, sections int, matches int, sketch array<long>, first array<long>"


def prefixes(width: int, often: np.ndarray, times: np.ndarray):
    """One row for each section of each text's set, and one without a section for an empty set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for code, text in zip(batch.column(0).to_pylist(), texts_of(batch.column(1)), strict=True):
                found = shingles(text, width)
                for s in divided(found):
                    matches, first = prefix(s.parts, often, times, s.shared)
                    rows.append((code, len(found), s.number, s.sections, matches, s.sketch, first))
                if not len(found):
                    rows.append((code, 0, None, None, None, None, None))
            kinds = pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64())
            if rows:
                columns = [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in PREFIXES.split(", ")])

    return run


def shingle_column(text: Column, width: int) -> Column:
    @F.arrow_udf("array<long>")
    def sets(batch: pa.Array) -> pa.Array:
        return pa.array([shingles(t, width) for t in texts_of(batch)], pa.list_(pa.int64()))

    return sets(text)


def may_link() -> Column:
    """Whether the sets of documents `a` and `b` can be linked by their sizes and be close in this section."""
    close = 100 * F.least("a.size", "b.size") >= PERCENT * F.greatest("a.size", "b.size")
    differ = sum(F.bit_count(F.col("a.sketch")[i].bitwiseXOR(F.col("b.sketch")[i])) for i in range(SKETCH))
    return close & ((100 + PERCENT) * F.col("a.sections") * differ <= (100 - PERCENT) * (F.col("a.size") + F.col("b.size")))


def met(pairs: DataFrame, facts: DataFrame) -> DataFrame:
    """Pairs (node, other) that may be linked and share as many prefix parts of a section as one of them
    asks for, from one row (section, code, to) for each part that they share."""
    ends = F.least("code", "to").alias("node"), F.greatest("code", "to").alias("other")
    found = pairs.groupBy("section", *ends).agg(F.count("*").alias("met"))
    for side, name in (("node", "a"), ("other", "b")):
        found = found.join(facts.select("section", F.col("code").alias(side), F.struct("*").alias(name)), ["section", side])
    return found.where((F.col("met") >= F.least("a.matches", "b.matches")) & may_link()).select("node", "other").distinct()


def alike(pairs: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """The pairs (node, other) whose whole sets are alike. `texts` has one row (code, text) for each
    text, or a few where whole rows repeat."""
    pairs = saved(pairs, "candidates")
    codes = saved(pairs.select(F.explode(F.array("node", "other")).alias("code")).distinct(), "candidate-texts")
    sets = texts.join(broadcast_checked(codes), "code", "left_semi").select("code", shingle_column(F.col("text"), width).alias("found"))
    sets = saved(sets.dropDuplicates(["code"]), "shingle-sets")
    both = F.size(F.array_intersect("a", "b"))
    return (
        pairs.join(sets.select(F.col("code").alias("node"), F.col("found").alias("a")), "node")
        .join(sets.select(F.col("code").alias("other"), F.col("found").alias("b")), "other")
        .where(100 * both >= PERCENT * (F.size("a") + F.size("b") - both))
        .select("node", "other")
    )


def similar_documents(docs: DataFrame, width: int = 4) -> DataFrame:
    """One row per row of `docs`: doc_id, n_shingles (distinct runs of `width` words) and component_id,
    the smallest doc_id that links lead to, itself included.

    Sets are linked when they share at least PERCENT % of their union. Fewer words than `width` are
    one run. Null, empty and wordless texts have no runs and no links, not even to one another. Rows
    that repeat id and text get equal results. Null ids never name a component unless it has no
    other. Other columns are ignored.
    """
    every = docs.select("doc_id", text_key().alias("code"), whole_text().alias("text"))
    codes = saved(every.groupBy("code").agg(F.min("doc_id").alias("smallest"), F.count("*").alias("n")), "texts")
    # Of copies, one speaks for all with its text.
    copies = codes.where("n > 1").select(F.col("code").alias("copied"), "smallest")
    further = (F.col("code") == F.col("copied")) & (F.col("doc_id") != F.col("smallest"))
    texts = every.join(broadcast_checked(copies), further, "left_anti").select("code", "text")

    often = texts.select("text").mapInArrow(frequent(width), "part long, n long").groupBy("part").agg(F.sum("n").alias("n"))
    often = often.orderBy(F.desc("n"), "part").limit(COUNTERS).toArrow().sort_by("part")
    often = often["part"].to_numpy(), often["n"].to_numpy()
    rows = saved(texts.mapInArrow(prefixes(width, *often), PREFIXES), "prefixes")
    sizes = saved(rows.select("code", "size").distinct(), "sizes")

    together = Window.partitionBy("part")
    ends = F.min("code").over(together).alias("low"), F.max("code").over(together).alias("high")
    shared = rows.select("code", "section", F.explode("first").alias("part")).select("*", *ends, F.count("*").over(together).alias("n"))
    shared = saved(shared.where("low <> high").drop("low", "high").distinct(), "shared-prefixes")
    known = saved(shared.groupBy("code").agg(F.sum("n").alias("meets")), "meetings")
    facts = saved(rows.drop("first").join(known, "code", "left_semi").distinct(), "sections")
    # The document that meets most others is the likeliest centre of a group of copies.
    centre = F.max(F.struct("meets", "code")).over(together)["code"].alias("to")
    member = saved(shared.join(known, "code").select("part", "section", "code", centre), "centres")
    found = saved(alike(met(member.where("code <> to"), facts), texts, width), "spokes")

    groups = saved(connected(found), "first-groups")
    group = known.join(groups, F.col("code") == F.col("node"), "left").select("code", F.coalesce("component", "code").alias("group"))
    main = group.select(F.col("code").alias("to"), F.col("group").alias("main"))
    member = member.join(group, "code").join(main, "to").select("part", "section", "code", "group", "main")
    member = saved(member, "members")
    outside = member.where("group <> main")
    others = member.join(outside.select("part").distinct(), "part", "left_semi")
    outside, others = (
        side.join(facts.select("code", "section", F.struct("*").alias(name)), ["code", "section"])
        for side, name in ((outside, "a"), (others, "b"))
    )
    others = others.select("part", F.col("code").alias("to"), F.col("group").alias("other"), "b")
    apart = (F.col("group") != F.col("other")) & ((F.col("other") == F.col("main")) | (F.col("code") < F.col("to")))
    rest = alike(met(outside.join(others, "part").where(apart & may_link()), facts), texts, width)

    links = groups.select("node", F.col("component").alias("other")).unionByName(rest)
    named = smallest_reachable(codes.select("code", "smallest"), links).join(sizes, "code")
    own = F.when(F.col("size") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return every.select("doc_id", "code").join(named, "code").select(
        "doc_id", F.col("size").alias("n_shingles"), own.alias("component_id")
    )


def similar_shingle_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their runs of four words."""
    return similar_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
