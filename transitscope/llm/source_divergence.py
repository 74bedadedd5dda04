"""How differently the sources of a language use its words.

Tasks write each term they meet once with its counts, as a 64-bit digest beside its text. Only
digests are shuffled to find the terms that enough documents use. For those alone the smallest
and the largest text of a digest are compared: where they differ, terms share the digest and are
counted again by their text. Texts are joined back to the terms that the report names.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitscope.llm.common import saved, texts_of, whole_text

#: Bytes as terms see them: A-Z in lower case, other ASCII characters as spaces.
TERM_BYTES = bytes(b | 0x20 if chr(b).isalpha() else b if b > 0x7F else 0x20 for b in range(0x80)) + bytes(range(0x80, 0x100))
HELD_TERMS, HELD_TOKENS = 200_000, 4_000_000
TERM = ["home", "digest", "part"]
SCALE, SMOOTHING = 1_000_000_000, 5
COUNTED = "lang string, source string, digest long, term string, n long, documents long"


class Numbers(dict):
    """Numbers its keys in the order they come."""

    def __missing__(self, key) -> int:
        self[key] = number = len(self)
        return number


def term_counts(bits: int):
    """Count terms per language and source in a task; a full table is written and started anew."""

    def totals(labels: dict, terms: dict, found: list) -> Iterator[pa.RecordBatch]:
        if not found:
            return
        keys, times = (np.concatenate(x) for x in zip(*found, strict=True))
        keys, place = np.unique(keys, return_inverse=True)
        n, documents = np.bincount(place, times).astype(np.int64), np.bincount(place)
        names = list(terms)
        digests = np.array([xxhash.xxh64_intdigest(t) >> (64 - bits) for t in names], np.uint64).view(np.int64)
        texts = pa.array(names, pa.binary()).cast(pa.string())
        langs, sources = (pa.array(x, pa.string()) for x in zip(*labels, strict=True))
        for at in range(0, len(keys), 50_000):
            label, term = np.divmod(keys[at : at + 50_000], 1 << 32)
            columns = [langs.take(pa.array(label)), sources.take(pa.array(label)), pa.array(digests[term]), texts.take(pa.array(term))]
            columns += [pa.array(x[at : at + 50_000]) for x in (n, documents)]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "source", "digest", "term", "n", "documents"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels, terms, found, held = Numbers(), Numbers(), [], 0
        for batch in batches:
            for lang, source, text in zip(*(texts_of(c) for c in batch.columns), strict=True):
                words = text.encode().translate(TERM_BYTES).split()
                if not words:
                    continue
                used, times = np.unique(np.array([terms[w] for w in words]), return_counts=True)
                found.append((labels[lang, source] << 32 | used, times))
                held += len(used)
                if len(terms) > HELD_TERMS or held > HELD_TOKENS:
                    yield from totals(labels, terms, found)
                    labels, terms, found, held = Numbers(), Numbers(), [], 0
        yield from totals(labels, terms, found)

    return run


def smoothed(count: Column, total: Column, terms: Column) -> Column:
    """Share of a term in billionths, rounded down, plus one; exact for counts of any size."""
    whole = F.lit(SCALE).cast("decimal(10)") * (count + SMOOTHING).cast("decimal(19)")
    return F.call_function("div", whole, (total + SMOOTHING * terms).cast("decimal(19)")) + 1


def kept_terms(found: DataFrame, least_documents: int) -> tuple[DataFrame, DataFrame]:
    """Counts per group (home, digest, part, at, n) and texts (home, digest, part, term) of the terms
    in `least_documents` documents of their language. `part` tells apart terms with one digest."""
    enough = F.sum("documents") >= least_documents
    kept = found.groupBy("home", "digest").agg(enough.alias("kept")).where("kept").drop("kept")
    found = found.join(saved(kept, "kept-digests"), ["home", "digest"])
    counts = saved(
        found.groupBy("home", "digest", "at").agg(F.sum("n").alias("n"), F.min("term").alias("low"), F.max("term").alias("high")),
        "term-counts",
    )
    texts = counts.groupBy("home", "digest").agg(F.min("low").alias("term"), F.max("high").alias("high"))
    texts = saved(texts.select("home", "digest", F.lit(0).alias("part"), "term", (F.col("term") != F.col("high")).alias("mixed")), "terms")
    mixed = texts.where("mixed").select("home", "digest")

    again = found.join(mixed, ["home", "digest"]).groupBy("home", "digest", "term", "at")
    again = saved(again.agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")), "split-counts")
    split = again.groupBy("home", "digest", "term").agg(enough.alias("kept")).where("kept").drop("kept")
    split = split.withColumn("part", F.row_number().over(Window.partitionBy("home", "digest").orderBy("term")))
    split = saved(split, "split-terms")
    counts = counts.join(mixed, ["home", "digest"], "left_anti").select(*TERM[:2], F.lit(0).alias("part"), "at", "n")
    counts = counts.unionByName(again.join(split, ["home", "digest", "term"]).select(*TERM, "at", "n"))
    texts = texts.where("NOT mixed").select(*TERM, "term").unionByName(split.select(*TERM, "term"))
    return saved(counts, "kept-counts"), texts


def differences(unused: dict[int, np.ndarray]):
    """Sum |p - q| over a task's terms for every pair of sources of a language. `unused` holds what
    a source gives a term that it never uses."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            homes, places, shares = (c.to_pylist() for c in batch.columns)
            rows = defaultdict(list)
            for row, home in enumerate(homes):
                rows[home].append(row)
            for home, mine in rows.items():
                base = unused[home]
                total = sums.setdefault(home, np.zeros((len(base), len(base)), np.int64))
                for at in range(0, len(mine), 1024):
                    p = np.tile(base, (len(mine[at : at + 1024]), 1))
                    for i, row in enumerate(mine[at : at + 1024]):
                        p[i, places[row]] = shares[row]
                    for source in range(len(base)):
                        total[source] += np.abs(p - p[:, source : source + 1]).sum(0)
        for home, total in sums.items():
            for at, row in enumerate(total):
                columns = [np.full(len(row), home), np.full(len(row), at), np.arange(len(row)), row]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["home", "at", "other", "value"])

    return run


def source_divergence(docs: DataFrame, least_documents: int = 30, top: int = 50, bits: int = 64) -> DataFrame:
    """(lang, source, part, item, value, rank): how far each source of a language is from the others.

    Null texts, langs and sources count as ''. Terms are runs of letters A-Z, in lower case, and of
    characters beyond ASCII; those in at least `least_documents` rows of a language are kept, repeated
    rows each counting. Part `pair` ranks the other sources of the language by the summed difference
    of their terms' shares, 0 where no term is kept. Part `term` ranks the terms that the source uses
    more than its language does, as far as rank `top`. Ties go to the smaller item. Sources without
    any term take part; an empty table gives no rows. Other columns are ignored.

    Digests have `bits` bits. The driver and each task hold one number for each source of a language,
    and a task one for each pair of them, as the result does.
    """
    rows = docs.select(*[whole_text(c).alias(c) for c in ("lang", "source", "text")])
    found = saved(rows.mapInArrow(term_counts(bits), COUNTED), "task-terms")
    groups = saved(rows.select("lang", "source").distinct().withColumn("id", F.monotonically_increasing_id()), "groups")
    lang = Window.partitionBy("lang")
    at = (F.row_number().over(lang.orderBy("source")) - 1).alias("at")
    groups = saved(groups.select("lang", "source", F.min("id").over(lang).alias("home"), at), "numbered-groups")
    counts, texts = kept_terms(found.join(groups, ["lang", "source"]).drop("lang", "source"), least_documents)

    whole = counts.groupBy("home").agg(F.sum("n").alias("all_n"), F.count_distinct("digest", "part").alias("terms"))
    own = counts.groupBy("home", "at").agg(F.sum("n").alias("own_n"))
    groups = groups.join(own, ["home", "at"], "left").join(whole, "home", "left").na.fill(0)
    groups = saved(groups, "group-totals")
    shares = counts.withColumn("all_count", F.sum("n").over(Window.partitionBy(*TERM))).join(groups, ["home", "at"])
    p = smoothed(F.col("n"), F.col("own_n"), F.col("terms"))
    q = smoothed(F.col("all_count"), F.col("all_n"), F.col("terms"))
    shares = saved(shares.select(*TERM, "at", p.alias("p"), q.alias("q")), "shares")

    by_value = Window.partitionBy("home", "at").orderBy(F.desc("value"))
    first = shares.where("p > q").select(*TERM, "at", (F.col("p") - F.col("q")).alias("value"))
    first = first.withColumn("rank", F.rank().over(by_value)).where(F.col("rank") <= top).drop("rank")
    named = first.join(texts, TERM).select("home", "at", F.lit("term").alias("part"), F.col("term").alias("item"), "value")

    unused = groups.where("terms > 0").select("home", "at", smoothed(F.lit(0), F.col("own_n"), F.col("terms")).alias("p"))
    bases = defaultdict(list)
    for home, _, share in sorted(unused.collect()):
        bases[home].append(share)
    bases = {home: np.array(values, np.int64) for home, values in bases.items()}
    lists = shares.groupBy(*TERM).agg(F.collect_list("at").alias("places"), F.collect_list("p").alias("p"))
    sums = lists.select("home", "places", "p").mapInArrow(differences(bases), "home long, at long, other long, value long")
    sums = sums.groupBy("home", "at", "other").agg(F.sum("value").alias("value"))
    others = groups.select("home", F.col("at").alias("other"), F.col("source").alias("item"))
    pairs = groups.select("home", "at").join(others, "home").where(F.col("at") != F.col("other"))
    pairs = pairs.join(sums, ["home", "at", "other"], "left").select(
        "home", "at", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).cast("long").alias("value")
    )

    order = Window.partitionBy("home", "at", "part").orderBy(F.desc("value"), "item")
    ranked = pairs.unionByName(named).withColumn("rank", F.row_number().over(order))
    ranked = ranked.where((F.col("part") == "pair") | (F.col("rank") <= top))
    return ranked.join(groups.select("home", "at", "lang", "source"), ["home", "at"]).select(
        "lang", "source", "part", "item", "value", "rank"
    )


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sources of each language differ in their words."""
    return source_divergence(spark.read.parquet(f"{data_dir}/documents.parquet"))
