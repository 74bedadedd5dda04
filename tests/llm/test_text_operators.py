"""Each operator against a brute-force version, an exact round trip or held-out accuracy, on small
made-up documents that include nulls, empty and long texts, ties, repeated rows and extra columns."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from transitscope.llm import (
    components,
    elias_fano,
    exact_dedup,
    language_model,
    line_dedup,
    order_minhash,
    packing,
    pieces,
    quality,
    simhash,
    substring_dedup,
    token_counts,
)
from transitscope.llm.elias_fano import EliasFano

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
SHARED = "Every page of this site ends with the same line"


def _texts() -> list:
    rng = np.random.default_rng(3)
    words = ["".join(rng.choice(list("abcdeéß"), rng.integers(1, 7))) for _ in range(300)]
    prose = [" ".join(rng.choice(words, rng.integers(3, 120))) + "." for _ in range(60)]
    odd = [None, "", " ", "\n\n", "a", "  two  spaces \n", "▁ mark", "日本語 😀\r\n\x1c\x85 x", "<s> <|endoftext|>"]
    lines = [f"{t}\n  {SHARED.upper()}\t\nlast {i % 3}" for i, t in enumerate(prose[:14])]
    return [*prose, *odd, *lines, prose[0], prose[0], prose[1], "long " * 20_000]


@pytest.fixture(scope="module")
def docs(spark):
    """Columns named like the operators' own, and one row that stands twice."""
    rows = [(i * 3, text, "x", 7) for i, text in enumerate(_texts())]
    rows.append(rows[5])
    return spark.createDataFrame(rows, "doc_id long, text string, hits string, code int").repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("doc_id < 0")


def _rows(docs):
    return [(r.doc_id, r.text or "") for r in docs.select("doc_id", "text").collect()]


def test_exact_duplicates(docs, nothing):
    groups = defaultdict(list)
    for doc_id, text in _rows(docs):
        groups[text].append(doc_id)
    for counters in (2, 4096):
        found = exact_dedup.exact_duplicates(docs, counters).collect()
        want = [(i, max(ids), len(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids]
        assert sorted((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == sorted(want)
        assert sum(r.kept for r in found) == len(groups)
        assert all(r.doc_id == r.keep_id for r in found if r.kept)
    assert exact_dedup.exact_duplicates(nothing).count() == 0


def test_common_lines_leave_every_document(docs, nothing):
    def key(line):
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\x0c\r"))

    rows = _rows(docs)
    counts = Counter(k for _, text in rows for k in {key(line) for line in text.split("\n")})
    want = []
    for doc_id, text in rows:
        lines = text.split("\n")
        kept = [line for line in lines if not key(line) or counts[key(line)] < 5]
        want.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    found = line_dedup.drop_common_lines(docs, min_documents=5)
    got = [(r.doc.doc_id, r.n_lines, r.n_dropped, r.kept) for r in found.collect()]
    assert sorted(got) == sorted(want)
    assert any(n for _, _, n, _ in got)
    assert found.schema["doc"].dataType.fieldNames() == docs.columns
    assert line_dedup.drop_common_lines(nothing).count() == 0


def test_simhash_groups(docs, nothing):
    rows = _rows(docs)

    def code(text):
        found = text.encode().lower().split()
        spans = [b" ".join(found[i : i + 3]) for i in range(max(1, len(found) - 2))] if found else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in spans]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    codes = {row: code(row[1]) for row in rows}
    group = {row: row[0] for row in rows}
    for _ in rows:
        new = {a: min(group[b] for b in rows if (codes[a] ^ codes[b]).bit_count() <= 3) for a in rows}
        if new == group:
            break
        group = new
    got = simhash.near_duplicates(docs).collect()
    assert sorted((r.doc_id, r.code % 2**64, r.component_id) for r in got) == sorted((r[0], codes[r], group[r]) for r in rows)
    assert simhash.near_duplicates(nothing).count() == 0


def test_crowded_buckets_keep_every_link(spark, monkeypatch):
    rng = np.random.default_rng(5)
    flips = np.uint64(1) << rng.integers(0, 64, (400, 4)).astype(np.uint64)
    codes = np.unique(np.bitwise_xor.reduce(flips, axis=1) ^ np.uint64(0x1234567890ABCDEF))
    monkeypatch.setattr(simhash, "TREE_SIZE", 16)
    table = spark.createDataFrame([(int(c),) for c in codes.view(np.int64)], "code long")
    got = {r.node: r.component for r in components.connected(simhash.near_codes(table, 3)).collect()}
    near = np.bitwise_count(codes[:, None] ^ codes[None]) <= 3
    label = np.arange(len(codes))
    for _ in codes:
        label = np.array([label[row].min() for row in near])
    want = defaultdict(set)
    for c, i in zip(codes.view(np.int64).tolist(), label.tolist(), strict=True):
        want[i].add(c)
    want = {c: min(group) for group in want.values() if len(group) > 1 for c in group}
    assert got == want


def test_components_of_a_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90)], "node long, other long")
    got = {r.node: r.component for r in components.connected(chain).collect()}
    assert got == {**dict.fromkeys(range(41), 0), 90: 90, 100: 90}


def test_pieces_equal_the_library(docs, nothing):
    import sentencepiece

    model = f"{TOKENIZERS}/piece_bpe_32k.model"
    processor = sentencepiece.SentencePieceProcessor(model_file=model)
    want = []
    for doc_id, text in _rows(docs):
        ids = processor.encode(text, add_bos=True, add_eos=True)
        want.append((doc_id, ids, processor.decode(ids)))
    got = pieces.encode_documents(docs, model).collect()
    assert sorted((r.doc_id, np.frombuffer(r.ids, "<u4").tolist(), r.decoded) for r in got) == sorted(want)
    assert pieces.encode_documents(nothing, model).count() == 0


def test_counts_equal_the_library(docs):
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2

    file = f"{TOKENIZERS}/piece_bpe_32k.model"
    scores, _ = token_counts.unigram_scores(file)
    with open(file, "rb") as f:
        model = sentencepiece_model_pb2.ModelProto.FromString(f.read())
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    for piece in model.pieces:
        piece.score = scores.get(piece.piece, piece.score)
    processor = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
    got = docs.select("doc_id", token_counts.count_pieces(F.col("text"), file).alias("c")).collect()
    want = [(doc_id, len(processor.encode(text))) for doc_id, text in _rows(docs)]
    assert sorted((r.doc_id, r.c.n_tokens) for r in got) == sorted(want)


def test_packing_keeps_every_token_in_its_place(docs, nothing):
    from tokenizers import Tokenizer

    file = f"{TOKENIZERS}/byte_bpe_50k.json"
    tokenizer = Tokenizer.from_file(file)
    marked = [" a <|endoftext|>  b<|endoftext|><|endoftext|> \n", "<|endoftext|>", "<|endoftext| >"]
    assert [packing.spaced_words(file).encode_marked(t) for t in marked] == [
        np.array(tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in marked
    ]
    want = Counter((i, *tokenizer.encode(t, add_special_tokens=False).ids, 2) for i, t in _rows(docs))
    got = packing.pack_documents(docs.coalesce(1), file, capacity=256, most_open=8).collect()
    sequences, texts = defaultdict(list), defaultdict(list)
    for r in got:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length <= 256 and (r.length == 256 or r.piece == 0)
        sequences[r.sequence_id].append((r.offset, r.length))
        texts[r.doc_id].append((r.piece, r.start, ids))
    for places in sequences.values():
        places.sort()
        assert [at for at, _ in places] == np.cumsum([0, *(n for _, n in places)])[:-1].tolist()
        assert sum(n for _, n in places) <= 256
    twice = {key[0] for key, n in want.items() if n > 1}
    for key in want:
        if key[0] not in twice:
            assert [x for _, _, ids in sorted(texts[key[0]]) for x in ids] == list(key[1:])
    assert len(sequences) <= 1.05 * sum(r.length for r in got) / 256 + 2
    assert packing.pack_documents(nothing, file).count() == 0


def test_fingerprints_follow_edits(docs, nothing):
    rows = sorted(_rows(docs))
    got = sorted(order_minhash.fingerprint_edits(docs).collect(), key=lambda r: r.doc_id)
    assert len(got) == len(rows)
    by_text = {}
    for (doc_id, text), (_, following), r in zip(rows, rows[1:] + rows[:1], got, strict=True):
        cut = len(text) // 4
        edited = text[: len(text) - cut] + following[:cut]
        assert (r.doc_id, r.n_chars, r.edited_sha256) == (doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert by_text.setdefault(text, r.fingerprint) == r.fingerprint
        if len(text) > 200 and text != following and len(set(text)) > 6:
            assert r.near_edited > 0.4 > r.near_next
    one = docs.where("doc_id = 0").collect()
    assert order_minhash.fingerprint_edits(docs.where("doc_id = 0")).first().near_next == 1 and one
    assert order_minhash.fingerprint_edits(nothing).count() == 0


def test_fingerprints_see_order():
    words = [f"word{i}" for i in range(400)]
    text, swapped = " ".join(words), " ".join(words[200:] + words[:200])
    longer = text + " and some more words behind it that make it longer than before" * 3
    prints = [order_minhash.fingerprint(t) for t in (text, swapped, longer)]
    assert order_minhash.likeness(prints[0], prints[2]) > 0.85 > order_minhash.likeness(prints[0], prints[1])


def test_repeated_passages_stay_once(spark, nothing):
    passage = "The old mill stands by the river. Its wheel has not turned since the flood. Nobody goes there now at night."
    texts = [f"First story here. {passage} It ends well.", f"Quite another start! {passage}\nAnd its own end.", passage, "Short. Text.", None]
    table = spark.createDataFrame([(i, t, "e") for i, t in enumerate(texts)], "doc_id long, text string, starts string")
    got = {r.doc.doc_id: r.kept for r in substring_dedup.drop_repeats(table).collect()}
    assert got == {0: texts[0], 1: "Quite another start! And its own end.", 2: "", 3: "Short. Text.", 4: ""}
    assert substring_dedup.drop_repeats(nothing).count() == 0


@pytest.mark.parametrize(
    "passage",
    [
        "Go. Run now! Where to? Up. Over the hill! Then down. Stop. Rest here! Not long. ",
        "eggs\nmilk\nbread\nsalt\nblack tea\nrice\ntwo lemons\nflour\nhoney\noats\n",
        "老磨坊在河边。它的轮子早就不转了。晚上没有人去那里。",
    ],
)
def test_passages_of_short_sentences_stay_once(spark, passage):
    texts = [f"A first story begins here. {passage}", f"Quite another start of a text! {passage}"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc.doc_id: r.kept for r in substring_dedup.drop_repeats(table).collect()}
    assert got == {0: texts[0], 1: "Quite another start of a text! "}


def test_passages_inside_long_sentences_are_found_at_any_place(spark):
    rng = np.random.default_rng(8)
    table, want = [], {}
    for i in range(0, 80, 2):
        passage, *around = (["".join(rng.choice(list("abcdefgh"), 6)) for _ in range(n)] for n in (50, 40, 40, i, 40))
        before, after, other, last = around
        table += [(i, " ".join(before + passage + after)), (i + 1, " ".join(other + passage + last))]
        want[i], want[i + 1] = (before + passage + after, []), (other + last, passage)
    got = substring_dedup.drop_repeats(spark.createDataFrame(table, "doc_id long, text string")).collect()
    for r in got:
        stay, go = want[r.doc.doc_id]
        kept = set(r.kept.split())
        assert kept >= set(stay) and len(kept & set(go)) <= 30


def test_first_of_overlapping_repeats_stays(spark):
    table = spark.createDataFrame([(1, "Never! " * 40), (2, "Never! " * 25)], "doc_id long, text string")
    got = {r.doc.doc_id: r.kept for r in substring_dedup.drop_repeats(table).collect()}
    assert got == {1: "Never! " * 10, 2: ""}


def test_sentences_join_to_the_text():
    for text in [t or "" for t in _texts()]:
        assert "".join(substring_dedup.sentences(text)) == text


def test_elias_fano_finds_what_it_holds():
    rng = np.random.default_rng(1)
    for n, top in ((0, 1), (1, 5), (1000, 3000), (5000, 10**6), (20_000, 10**10)):
        values = np.unique(rng.integers(0, top, n))
        sequence = EliasFano(EliasFano.arrays(values, "x"), "x")
        if n:
            assert np.array_equal(sequence[np.arange(len(values))], values)
        asked = np.concatenate([values, rng.integers(0, 2 * top, 2000)])
        place = {int(v): i for i, v in enumerate(values)}
        assert sequence.find(asked).tolist() == [place.get(int(x), -1) for x in asked]


def test_language_model(docs, nothing):
    held_out = F.col("doc_id") % 4 == 0
    got = language_model.score_documents(docs, held_out).collect()
    rows = [(i, [*t.encode().lower().split(), None]) for i, t in _rows(docs)]
    counts = Counter(w for i, tokens in rows if i % 4 for w in tokens)
    total, distinct = sum(counts.values()), len(counts)
    want = {}
    for i, tokens in rows:
        base = sum(np.log10((counts[w] + 1) / (total + distinct + 1)) for w in tokens)
        want[i] = len(tokens), sum(w in counts for w in tokens), total, pytest.approx(base)
    for r in got:
        assert (r.n_tokens, r.n_known, r.train_tokens, r.base_score) == want[r.doc_id]
        assert r.held_out == (r.doc_id % 4 == 0) and r.score < 0
    assert sum(r.score for r in got if r.held_out) > sum(r.base_score for r in got if r.held_out)
    assert language_model.score_documents(nothing, held_out).count() == 0


def test_trie_files_are_mapped_not_copied(tmp_path):
    arrays = {"a": np.arange(1_000_000), "none": np.zeros(0, np.uint8), "b": np.arange(3, dtype=np.uint8)}
    elias_fano.write_arrays(f"file://{tmp_path}/level/0", arrays)
    before = pa.total_allocated_bytes()
    found = elias_fano.open_arrays(f"file://{tmp_path}/level/0")
    assert pa.total_allocated_bytes() - before < 100_000
    assert all(found[name].dtype == a.dtype and (found[name] == a).all() and len(found[name]) == len(a) for name, a in arrays.items())


def test_ngram_counts_merge_in_steps(monkeypatch):
    monkeypatch.setattr(language_model, "MERGED_ROWS", 50)
    rng, want, rows = np.random.default_rng(5), Counter(), []
    for _ in range(30):
        ngrams = np.unique(rng.integers(0, 400, 40))
        n = rng.integers(1, 9, len(ngrams))
        want.update(dict(zip(ngrams.tolist(), n.tolist(), strict=True)))
        rows.append((0, *language_model.packed(ngrams // 20, ngrams % 20, n, ngrams % 251)))
    rows = [dict(zip(language_model.PACKED.names, row, strict=True)) for row in rows]
    batches = iter(pa.Table.from_pylist(rows, language_model.PACKED).to_batches(max_chunksize=7))
    ngrams, n, lower = language_model.merged(batches, 20)
    assert list(zip(ngrams.tolist(), n.tolist(), strict=True)) == sorted(want.items())
    assert (lower == ngrams % 251).all()


def test_language_model_files_grow_before_their_number(spark, monkeypatch):
    assert 1.4e9 / language_model.tokens_per_file(1_400_000_000) <= 256
    assert language_model.tokens_per_file(10**12) == language_model.MOST_FILE_TOKENS
    monkeypatch.setattr(language_model, "FILE_TOKENS", 10)
    monkeypatch.setattr(language_model, "FILES", 4)
    texts = spark.createDataFrame([(f"w{i} w{i + 1} w{i * 7 % 90}",) for i in range(100)], "text string")
    model = language_model.fit_words(texts)
    model = language_model.fit_levels(language_model.numbered(texts, model), model, order=3)
    assert all(len(level.first) - 1 <= 4 for level in model.levels)


def test_language_model_probabilities_sum_to_one(docs):
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"))
    model = language_model.fit_words(texts, file_tokens=500)
    table = language_model.WordIds(model)
    model = language_model.fit_levels(language_model.numbered(texts, model), model, order=3, file_tokens=500)
    known = sorted({w for _, t in _rows(docs) for w in t.encode().lower().split()})
    for context in ([known[3], known[40]], [language_model.END, known[7]], [b"never", b"seen"]):
        ids = np.concatenate([table.of([*context, w]) for w in [*known, language_model.END, b"unheard"]])
        parent, child, shorter, _ = language_model.nodes(model, 3, ids)
        number, _, found, backoff = model.search(3, parent, child)
        scores = np.where(number >= 0, found, shorter + backoff)[2::3]
        assert 0.85 < (10**scores).sum() < 1.15


def test_quality_classifier(spark, data_root):
    folder = f"{data_root}/sf0.01"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = quality.quality_scores(spark, folder).join(labels, "doc_id").where("held_out").collect()
    right = np.mean([r.predicted == r.quality for r in scored])
    assert right > 0.9 and all(0 <= r.score <= 1 for r in scored)


def test_quality_without_labels(docs, nothing):
    labels = docs.select("doc_id", F.lit(1).alias("quality"))
    assert quality.learned(docs, labels) is None
    assert docs.select(quality.quality_score(F.col("text"), None).alias("s")).where("s < 1").count() == 0


def test_word_tables_stay_small():
    """Made-up text without spaces, and ever new words."""
    table = packing.spaced_words(f"{TOKENIZERS}/byte_bpe_50k.json")
    table.clear()
    table.encode(" ".join("語" * 2000 + str(i) for i in range(50)))
    assert len(table) == 0
    encoder = pieces.piece_table(f"{TOKENIZERS}/piece_bpe_32k.model")
    for at in range(0, 300_000, 50_000):
        encoder.encode([" ".join(map(str, range(at, at + 50_000))) + " " + "語" * 2000])
        assert len(encoder) <= pieces.TABLE_WORDS and max(map(len, encoder), default=0) <= pieces.LONGEST_WORD
    encoder.clear()
