"""Operators over documents against brute force on small rows."""

import hashlib
import math
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from civicflow.llm.decontamination import benchmark_hits, compile_patterns, search
from civicflow.llm.language import fit_model, language_of, subwords, train_languages
from civicflow.llm.lines import SHARED_LINES_SQL, drop_shared_lines, shared_line_removal
from civicflow.llm.near_duplicates import _outsiders, drop_near_duplicates, near_duplicate_groups
from civicflow.llm.ngram_lm import score_texts
from civicflow.llm.packing import WordIds, best_fit_plan, pack_documents
from civicflow.llm.shards import balanced_shards
from tests.llm.rows import LOWER, ODD, TEXT, odd_documents, words
from tests.oracle import compare


def test_shards_are_contiguous_and_gapless(spark):
    rows = ODD + [(100 + i, f"text {i} " * (i % 7)) for i in range(300)]
    found = balanced_shards(odd_documents(spark, rows), 4).collect()
    assert len(found) == len(rows)
    slots = defaultdict(list)
    for r in found:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(v) == list(range(len(v))) for v in slots.values())
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in found) == Counter(
        (i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in rows)
    even = balanced_shards(spark.createDataFrame([(i, f"{i:05}") for i in range(4000)], "doc_id long, text string"), 8)
    sizes = [r["s"] for r in even.groupBy("shard").agg(F.sum("size").alias("s")).collect()]
    assert len(sizes) == 8 and max(sizes) - min(sizes) <= 12
    assert balanced_shards(odd_documents(spark, [])).count() == 0


def test_shared_lines(spark, sf001):
    ok, message = compare(shared_line_removal(spark, sf001), sf001, SHARED_LINES_SQL)
    assert ok, message


def test_shared_lines_of_odd_rows(spark):
    rows = ODD + [(20 + i, f"own {i}\n Common LINE \ncommon line\n\nend") for i in range(3)]
    out = drop_shared_lines(odd_documents(spark, rows), min_documents=3)
    kept = {r["row"]["doc_id"]: (r["n_lines"], r["n_dropped"], r["kept"]) for r in out.collect()}
    assert kept[20] == (5, 3, "own 0\n") and kept[4] == (1, 0, "") and kept[6] == (3, 0, " \n\t\n ")
    first = drop_shared_lines(odd_documents(spark, rows), min_documents=3, keep_first=True)
    kept = {r["row"]["doc_id"]: r["kept"] for r in first.collect()}
    assert kept[20] == "own 0\n Common LINE \n\nend" and kept[21] == "own 1\n"
    assert drop_shared_lines(odd_documents(spark, [])).count() == 0


def _components(rows, size):
    sets = []
    for _, text in rows:
        w = words(text)
        n = min(size, len(w))
        sets.append({tuple(w[k:k + n]) for k in range(len(w) - n + 1)} if n else set())
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 80 * len(sets[i] | sets[j]) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    least = defaultdict(list)
    for (i, _), g in zip(rows, group):
        least[g].append(i)
    return [(i, len(s), min((x for x in least[g] if x is not None), default=None))
            for (i, _), s, g in zip(rows, sets, group)]


def test_near_duplicates_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    rows = list(ODD)
    for base in range(12):
        text = rng.integers(0, 5000, 120).astype(str)
        for copy in range(6):
            changed = text.copy()
            changed[rng.integers(0, 120, copy)] = "new"
            rows.append((1000 + 10 * base + copy, " ".join(changed)))
    found = near_duplicate_groups(odd_documents(spark, rows), words=4)
    key = lambda x: tuple((v is None, v) for v in x)
    assert sorted(((r["id"], r["n_shingles"], r["component_id"]) for r in found.collect()), key=key) == \
        sorted(_components(rows, 4), key=key)
    assert near_duplicate_groups(odd_documents(spark, []), words=4).count() == 0


def test_a_group_in_many_nodes_meets_those_outside_it_once(spark, monkeypatch):
    monkeypatch.setattr("civicflow.llm.near_duplicates.NODE", 16)
    nodes = spark.createDataFrame([(node, c, 41) for node in range(7) for c in range(100, 141)], "node long, class long, members long")
    components = spark.createDataFrame([(c, 100) for c in range(100, 140)], "member long, component long")
    rows = _outsiders(nodes, components).collect()
    places = defaultdict(set)
    for r in rows:
        places[r["class"]].add((r.node, r.part, r.other))
    assert all(len(places[c]) == 1 and places[c] <= places[140] for c in range(100, 140))
    assert len(rows) == 40 + len(places[140]) and len(places[140]) == 6


def test_large_groups_are_cut_and_rejoined(spark, monkeypatch):
    monkeypatch.setattr("civicflow.llm.near_duplicates.NODE", 16)
    rng = np.random.default_rng(2)
    text = rng.integers(0, 5000, 300).astype(str)
    rows = []
    for copy in range(120):
        changed = text.copy()
        changed[rng.integers(0, 300, 3)] = f"c{copy}"
        rows.append((copy, " ".join(changed)))
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), words=4).collect()
    assert {(r["id"], r["component_id"]) for r in found} == {(i, c) for i, _, c in _components(rows, 4)}


def test_copies_outside_the_main_group_are_linked(spark, monkeypatch):
    monkeypatch.setattr("civicflow.llm.near_duplicates.NODE", 16)
    rng = np.random.default_rng(5)
    text = rng.integers(0, 5000, 300).astype(str)
    rows = []
    for copy in range(90):  # the last thirty differ from the others by more than the threshold
        changed = text.copy()
        if copy >= 60:
            changed[:12 * 4:4] = "other"
        changed[rng.integers(60, 300, 2)] = f"c{copy}"
        rows.append((copy, " ".join(changed)))
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), words=4).collect()
    assert {(r["id"], r["component_id"]) for r in found} == {(i, c) for i, _, c in _components(rows, 4)}
    assert len({r["component_id"] for r in found}) == 2


def test_one_document_of_each_group_stays(spark):
    docs = odd_documents(spark)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0) for r in kept.collect()) == [0, 1, 2, 4, 5, 6, 7, 9, 10, 11]


def test_language_model_base_and_held_out_gain(spark):
    rng = np.random.default_rng(3)
    phrases = [" ".join(rng.integers(0, 400, 6).astype(str)) for _ in range(40)]
    rows = ODD + [(100 + i, " ".join(rng.choice(phrases, 12))) for i in range(200)]
    held = F.coalesce(F.col("doc_id") % 10, F.lit(0)) == 0
    found = score_texts(odd_documents(spark, rows), held).collect()
    tokens = [(i, words(t) + [None]) for i, t in rows]
    count = Counter(w for i, t in tokens if (i or 0) % 10 for w in t)
    n, v = sum(count.values()), len(count)
    expected = sorted(((i or 0), len(t), sum(count[w] > 0 for w in t),
                       round(sum(math.log10((count[w] + 0.1) / (n + 0.1 * (v + 1))) for w in t), 3)) for i, t in tokens)
    assert sorted(((r["id"] or 0), r["n_tokens"], r["n_known"], round(r["base_score"], 3)) for r in found) == expected
    assert {r["train_tokens"] for r in found} == {n}
    new = [r for r in found if r["held_out"] and (r["id"] or 0) > 100]
    assert sum(r["score"] for r in new) > 0.8 * sum(r["base_score"] for r in new)
    assert score_texts(odd_documents(spark, []), held).count() == 0


def test_packing_round_trip(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, length = Tokenizer.from_file(path), 64
    found = pack_documents(odd_documents(spark), path, length).collect()
    expected = Counter()
    for doc, text in ODD:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        for piece, at in enumerate(range(0, len(ids), length)):
            part = ids[at:at + length]
            expected[doc, piece, at, len(part), zlib.crc32(part.tobytes())] += 1
    assert Counter((r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in found) == expected
    places = defaultdict(list)
    for r in found:
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    for parts in places.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= length
    assert pack_documents(odd_documents(spark, []), path).count() == 0


def test_word_ids_equal_those_of_whole_texts():
    ids = WordIds(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rng = np.random.default_rng(3)
    # Letters that lower-case or compose in unusual ways, marks, stops and special tokens, made up for the test.
    parts = [*"aAÀéßΣİσ .,\n'sST0\u0301\u030cJ\x01<|>&ǅ\t\u3000", "<|endoftext|>", "<|ENDOFTEXT|>", "word. "]
    texts = [None, "", " ", *("".join(rng.choice(parts, rng.integers(1, 30))) for _ in range(3000))]
    for text, found in zip(texts, ids.encode(pa.array(texts, pa.string())), strict=True):
        assert found.tolist() == ids.tokenizer.encode(text or "", add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("seed", range(5))
def test_best_fit_plan_places_every_piece_once(seed):
    counts = Counter(np.random.default_rng(seed).integers(1, 101, 500 * seed + 1).tolist())
    filled, placed = defaultdict(int), Counter()
    for size, low, high, first, offset in sorted(best_fit_plan(counts, 100), key=lambda r: r[4]):
        placed[size] += high - low
        for sequence in range(first, first + high - low):
            assert filled[sequence] == offset
            filled[sequence] += size
    assert placed == counts and max(filled.values()) <= 100
    assert len(filled) <= 1.1 * sum(s * n for s, n in counts.items()) / 100 + 1


def test_benchmark_passages(spark, monkeypatch):
    items = spark.createDataFrame([(1, "  ".join(TEXT.split()[:12])), (2, "Short"), (3, None), (4, "..."), (1, "ünïcode words")],
                                  "item_id long, text string")
    docs = odd_documents(spark, ODD + [(50, "zero " + ", ".join(TEXT.split()[1:11]) + " end"), (51, " ".join(TEXT.split()[:9]))])
    for size in (16_000_000, 20):  # one block of items, or several
        monkeypatch.setattr("civicflow.llm.decontamination.BLOCK_BYTES", size)
        found = docs.select("doc_id", benchmark_hits(docs["text"], items).alias("f")).select("doc_id", "f.*").collect()
        got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in found}
        assert got[1] == (16, 12, ["1"]) and got[50] == (12, 10, ["1"]) and got[51] == (9, 0, [])
        assert got[7] == (1, 1, ["2"]) and got[4] == (0, 0, []) and got[10] == (30000, 0, [])


def test_search_equals_brute_force():
    rng = np.random.default_rng(4)
    for _ in range(50):
        items = [(str(i), " ".join(rng.choice(list("abc"), rng.integers(1, 9))).encode()) for i in range(4)]
        text = rng.choice(list("abcd"), 60).tolist()
        hit, names = np.zeros(60, dtype=bool), set()
        for name, data in items:
            item = data.decode().split()
            n = min(4, len(item))
            for i in range(len(item) - n + 1):
                for at in range(60 - n + 1):
                    if text[at:at + n] == item[i:i + n]:
                        hit[at:at + n] = True
                        names.add(name)
        found, which = search(compile_patterns(items, 4), " ".join(text).encode())
        assert (found == hit).all() and which == names


def test_language_accuracy_on_held_out_texts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    held = F.col("doc_id") % 4 == 0
    model = train_languages(docs.where(~held))
    found = docs.where(held).select("lang", language_of(F.col("text"), model, spark).alias("f")).collect()
    assert np.mean([r["lang"] == r["f"]["lang"] for r in found]) > 0.97
    odd = odd_documents(spark, ODD + [(60, "123 !?")])
    for r in odd.select("doc_id", "text", language_of(odd["text"], model, spark).alias("f")).collect():
        letters = any(c.isalpha() for c in r["text"] or "")
        assert (r["f"]["lang"] == "und") == (not letters) and 0 <= r["f"]["score"] <= 1
        assert letters or not r["f"]["accepted"]
    assert fit_model([]).predict("text") == ("und", 0.0)
    assert sum(len(b) for b in subwords("a")) == 3
