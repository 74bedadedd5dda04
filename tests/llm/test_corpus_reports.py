"""Joins and reports over whole corpora against brute-force versions, on made-up documents with
nulls, empty and long texts, ties, repeated rows and columns named like the operators' own."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from transitscope.llm import alignment, shingle_join, source_divergence

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
ODD = [None, "", " ", "\n\n", "a", "  two  spaces \n", "▁ mark", "日本語 😀\r\n\x1c\x85 x", "<s> <|endoftext|> <0x41>", "====" * 40, "à la Carte, à LA carte"]


@pytest.fixture(scope="module")
def texts():
    """Prose in near copies: some all resemble one text but not each other."""
    rng = np.random.default_rng(5)
    vocabulary = ["".join(rng.choice(list("abcdeéß"), rng.integers(1, 7))) for _ in range(300)]
    prose = [list(rng.choice(vocabulary, rng.integers(2, 90))) for _ in range(40)]
    near = []
    for source in (list(rng.choice(vocabulary, size)) for size in (200, 150)):
        for _ in range(15):
            copy = list(source)
            for _ in range(rng.integers(1, 5)):
                copy[rng.integers(len(copy))] = str(rng.integers(1_000_000))
            near.append(copy)
        near.append(source)
    footer = list(rng.choice(vocabulary, 30))
    mixed = [p + footer for p in prose[:20]]
    return [*ODD, *(" ".join(p) for p in [*prose, *near, *mixed]), " ".join(prose[3]).upper(), " ".join(prose[3]), "", "long " * 20_000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i * 3, t, [None, "en", "de"][i % 3 if i % 7 else 1], [None, "web", "books"][i % 11 % 3], 7) for i, t in enumerate(texts)]
    rows += [rows[15], (999, "1 2 3", "xx", "numbers", 0), (1002, None, "xx", "none", 0), (1005, "only once", "yy", "alone", 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, code int").repartition(3).cache()


def lower(text):
    return re.sub("[A-Z]", lambda c: c[0].lower(), text or "")


@pytest.mark.parametrize(("counters", "comparison"), [(1 << 16, 16), (8, 16), (1 << 16, 100_000)])
def test_similar_documents(docs, monkeypatch, counters, comparison):
    monkeypatch.setattr(shingle_join, "COUNTERS", counters)
    monkeypatch.setattr(shingle_join, "COMPARISON", comparison)
    rows = [(r.doc_id, re.findall(r"[^\x20\x09-\x0D]+", lower(r.text))) for r in docs.collect()]
    sets = [{tuple(w[i : i + 4]) for i in range(max(len(w) - 3, 1))} if w else set() for _, w in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    smallest = defaultdict(lambda: 10**9)
    for (doc_id, _), g in zip(rows, group, strict=True):
        smallest[g] = min(smallest[g], doc_id)
    want = sorted((doc_id, len(s), smallest[g]) for (doc_id, _), s, g in zip(rows, sets, group, strict=True))
    assert sorted(map(tuple, shingle_join.similar_documents(docs).collect())) == want
    assert len({w[2] for w in want}) < len(want) - 20


def test_no_similar_documents(docs):
    assert shingle_join.similar_documents(docs.where("doc_id < 0")).count() == 0


def test_prefixes_grow_where_shingles_are_frequent():
    found = np.arange(100)
    few, first = shingle_join.prefix(found, found[95:], np.full(5, 1000))
    assert len(first) == 15 + few and not set(range(95, 100)) & set(first.tolist())
    many, first = shingle_join.prefix(found, found[10:], (1 + np.arange(90)) ** 3)
    assert len(first) == 15 + many and set(range(10)) <= set(first.tolist())
    assert shingle_join.prefix(found[:3], found[:0], found[:0])[0] <= 3


def first_parts(found):
    """Sections of a set with the parts that a partner must share."""
    none = np.zeros(0, np.int64)
    return {s.number: (s, *shingle_join.prefix(s.parts, none, none, s.shared)) for s in shingle_join.divided(found)}


@pytest.mark.parametrize("size", [1, 2, 7, 13, 60, 127, 128, 500, 1100, 5000])
def test_linked_sets_meet_and_chance_meetings_are_rare(size):
    rng = np.random.default_rng(size)

    def numbers(count):
        return rng.integers(-(2**63), 2**63 - 1, count)

    for _ in range(20):
        found = np.unique(numbers(size))
        left_out = rng.integers(0, size * 15 // 100 + 1)
        added = (100 * (size - left_out) - 85 * size) // 85
        near = np.unique(np.concatenate((found[left_out:], numbers(added))))
        one, other = first_parts(found), first_parts(near)
        assert any(
            len(np.intersect1d(a[2], b[2])) >= min(a[1], b[1])
            and np.unpackbits((a[0].sketch ^ b[0].sketch).view(np.uint8)).sum() * a[0].sections <= left_out + added
            for a, b in ((one[n], other[n]) for n in one.keys() & other.keys())
        )
        if size >= 60:
            apart = first_parts(np.unique(np.concatenate((rng.permutation(found)[: size // 20], numbers(size - size // 20)))))
            common = [len(np.intersect1d(one[n][2], apart[n][2])) for n in one.keys() & apart.keys()]
            assert sum(common) <= size // 1000


def divergence(rows, least, top):
    """The report in plain Python."""
    documents, counts = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)
        found = [lower(t) for t in found]
        documents[lang].update(set(found))
        counts[lang, source].update(found)
    out = []
    for lang in documents:
        kept = {t for t, n in documents[lang].items() if n >= least}
        own = {s: {t: n for t, n in c.items() if t in kept} for (where, s), c in counts.items() if where == lang}
        whole = sum((Counter(c) for c in own.values()), Counter())

        def share(c, kept=kept):
            total = sum(c.values())
            return {t: 1 + 10**9 * (c.get(t, 0) + 5) // (total + 5 * len(kept)) for t in kept}

        p, q = {s: share(c) for s, c in own.items()}, share(whole)
        for s in own:
            pair = [(-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode(), o) for o in own if o != s]
            term = [(q[t] - p[s][t], t.encode(), t) for t in own[s] if p[s][t] > q[t]]
            for part, ranked in (("pair", sorted(pair)), ("term", sorted(term)[:top])):
                out += [(lang, s, part, item, -value, i + 1) for i, (value, _, item) in enumerate(ranked)]
    return sorted(out)


@pytest.mark.parametrize("bits", [64, 5])
def test_source_divergence(docs, monkeypatch, bits):
    """With five bits nearly all terms share their digest with others."""
    monkeypatch.setattr(source_divergence, "HELD_TERMS", 100)
    rows = [(r.text or "", r.lang or "", r.source or "") for r in docs.collect()]
    got = source_divergence.source_divergence(docs, least_documents=3, top=20, bits=bits).collect()
    assert sorted(map(tuple, got)) == divergence(rows, 3, 20)
    assert {(r.source, r.value) for r in got if r.lang == "xx"} == {("numbers", 0), ("none", 0)}


def test_no_sources(docs):
    assert source_divergence.source_divergence(docs.where("doc_id < 0")).count() == 0


def test_shares_of_huge_counts_are_exact(spark):
    n = 10**15
    row = spark.range(1).select(source_divergence.smoothed(*[source_divergence.F.lit(x) for x in (n, 3 * n, 7)]).alias("p"))
    assert row.first().p == 1 + 10**9 * (n + 5) // (3 * n + 35)


def tokens(text):
    """Ids and bytes of both tokenizers' tokens for one text, by the libraries."""
    import sentencepiece
    from tokenizers import Tokenizer

    a = Tokenizer.from_file(f"{TOKENIZERS}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=f"{TOKENIZERS}/piece_bpe_32k.model")
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(x): x for x in visible} | {chr(256 + i): x for i, x in enumerate(sorted(set(range(256)) - set(visible)))}

    def both(text):
        left = a.encode(" " + text, add_special_tokens=False).ids
        right = b.encode(text)
        pieces = [b.id_to_piece(i) for i in right]
        spelled = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(right, pieces, strict=True)]
        return left, [bytes(byte_of[c] for c in a.id_to_token(i)) for i in left], right, spelled

    return both


def test_alignment(docs):
    both, want, texts = tokens(""), {}, {}
    pairs = Counter()
    rows = docs.collect()
    for r in rows:
        if r.text in texts:
            pairs.update(texts[r.text][1].keys())
            continue
        left, left_bytes, right, right_bytes = both(r.text or "")
        whole = (" " + (r.text or "")).encode()
        if not r.text or b"".join(left_bytes) != whole or b"".join(right_bytes) != whole:
            texts[r.text] = [], Counter()
            continue
        ends = [set(np.cumsum([len(t) for t in side]).tolist()) for side in (left_bytes, right_bytes)]
        cuts = sorted(ends[0] & ends[1])
        groups = [([], []) for _ in cuts]
        for side, (ids, spelled) in enumerate(((left, left_bytes), (right, right_bytes))):
            for i, end in zip(ids, np.cumsum([len(t) for t in spelled]), strict=True):
                groups[int(np.searchsorted(cuts, end))][side].append(i)
        texts[r.text] = groups, Counter((x, y) for g in groups for x in g[0] for y in g[1])
        pairs.update(texts[r.text][1].keys())
    highest = defaultdict(int)
    for (a, _), n in pairs.items():
        highest[a] = max(highest[a], n)
    want = []
    for r in rows:
        groups, links = texts[r.text]
        spelled = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        want.append((
            r.doc_id, sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), links.total(),
            sum(n for p, n in links.items() if pairs[p] == highest[p[0]]), sum(n * pairs[p] for p, n in links.items()),
            hashlib.sha256(spelled.encode()).hexdigest() if groups else "",
        ))
    files = f"{TOKENIZERS}/byte_bpe_50k.json", f"{TOKENIZERS}/piece_bpe_32k.model"
    for most in (1 << 20, 50):
        assert sorted(map(tuple, alignment.align_tokenizers(docs, *files, most_pairs=most).collect())) == sorted(want)
    assert alignment.align_tokenizers(docs.where("doc_id < 0"), *files).count() == 0


def test_links_are_spelled_out_in_blocks(monkeypatch):
    rng = np.random.default_rng(1)
    a, b = (np.sort(rng.integers(0, 5, 60)) for _ in range(2))
    a_ids, b_ids = rng.integers(0, 9, 60), rng.integers(0, 9, 60)
    want = Counter((g, x << 32 | y) for g, x in zip(a, a_ids, strict=True) for h, y in zip(b, b_ids, strict=True) if g == h)
    monkeypatch.setattr(alignment, "PAIR_BLOCK", 10)
    got = Counter()
    for group, pair, n in alignment.linked_pairs(a, a_ids, b, b_ids):
        got.update({(g, p): k for g, p, k in zip(group.tolist(), pair.tolist(), n.tolist(), strict=True)})
    assert got == want
