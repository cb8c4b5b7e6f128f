"""Byte-pair encoding, token alignment and row proofs, over tables of odd rows."""

import os
import random
import zlib
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from civicflow.llm import byte_pairs, merkle, token_alignment
from tests.llm.rows import LOWER, ODD, odd_documents

FOLDER = os.environ["TOKENIZER_DIR"]
# Special token strings, a space sign of the vocabulary, control characters and long runs, made up for the test.
MORE = [(30, "<|endoftext|> <s> <0x41> </s>"), (31, "a ▁ sign"), (32, "it's 12,345 \n\n  two\tspaces  "), (33, "\x00\x1c\x85 　"),
        (34, " " * 5000), (35, "\n" * 5000), (36, "ababababa" * 2000), (37, "Ünïcödé ßß 日本語 \U0001F600")]


def _hex(text):
    return sha256(text.encode() if isinstance(text, str) else text).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A folder of tables whose documents are odd rows, one source holding most of them."""
    path = str(tmp_path_factory.mktemp("tables"))
    source = F.when(F.col("doc_id") % 5 == 1, None).when(F.col("doc_id") % 5 == 2, F.lit("")).otherwise(F.lit("é"))
    docs = odd_documents(spark, ODD + MORE + [(1000 + i, f"Row {i % 50}") for i in range(300)])
    docs.withColumns({"source": source, "lang": F.lit(None).cast("string"), "n_chars": F.length("text")}) \
        .write.parquet(f"{path}/documents.parquet")
    return path


def _texts(spark, folder):
    return [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]


def _tiktoken(pairs):
    import tiktoken
    return tiktoken.Encoding("test", pat_str=byte_pairs.SPLIT, mergeable_ranks=pairs.ranks, special_tokens={})


@pytest.mark.parametrize("name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def test_encoding_equals_the_merges(name):
    pairs, rng = byte_pairs.load(os.path.join(FOLDER, name)), random.Random(7)
    merges = _tiktoken(pairs)
    for letters in ("ab", "aeioust", "the qu'sre ", " \n\tab1", "éßñ日本a\U0001F600", "abcdefgHIJ 0123.,!?-"):
        for _ in range(1500):
            text = "".join(rng.choices(letters, k=rng.randint(0, 30)))
            assert pairs.encode(text).tolist() == merges.encode_ordinary(text), repr(text)


def test_texts_are_split_in_stretches(monkeypatch):
    pairs = byte_pairs.load(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"))
    text = "It's  a\n\n text,  cut \t anywhere. " * 20
    monkeypatch.setattr(byte_pairs, "STRETCH", 3)
    assert "".join(byte_pairs.stretches(text)) == text and len(list(byte_pairs.stretches(text))) > 50
    assert pairs.encode(text).tolist() == _tiktoken(pairs).encode_ordinary(text)


def test_documents_encode_and_decode(spark, folder):
    merges = _tiktoken(byte_pairs.load(os.path.join(FOLDER, "byte_bpe_50k.tiktoken")))
    expected = Counter()
    for i, text in _texts(spark, folder):
        ids = merges.encode_ordinary(text or "")
        expected[i, len(ids), _hex(" ".join(map(str, ids))), _hex(text or "")] += 1
    assert Counter(map(tuple, byte_pairs.document_tokens(spark, folder).collect())) == expected


def _groups(text, first, second, tokens):
    """Groups of ids between common ends, one token at a time."""
    if not text:
        return []
    a = first.encode(" " + text, add_special_tokens=False).ids
    b = second.encode(text)
    if not b"".join(tokens[0][i] for i in a) == b"".join(tokens[1][i] for i in b) == (" " + text).encode():
        return []
    out, left, right, rest = [], 0, 0, iter(b)
    group = [], []
    for i in a:
        group[0].append(i)
        left += len(tokens[0][i])
        while right < left:
            group[1].append(next(rest))
            right += len(tokens[1][group[1][-1]])
        if left == right:
            out.append(group)
            group = [], []
    return out


@pytest.mark.parametrize("shared", [1 << 20, 40, 0])
def test_alignment_equals_brute_force(spark, folder, monkeypatch, shared):
    from tokenizers import Tokenizer
    monkeypatch.setattr(token_alignment, "SHARED_PAIRS", shared)
    monkeypatch.setattr(token_alignment, "TOGETHER", 500)
    names = [os.path.join(FOLDER, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    kinds = [token_alignment.load(name) for name in names]
    tokens = [kind.tokens.to_pylist() for kind in kinds]
    first = Tokenizer.from_file(names[0])
    first.encode_special_tokens = True
    texts = [(i, _groups(text, first, kinds[1].model, tokens)) for i, text in _texts(spark, folder)]
    count = Counter(pair for _, groups in texts for pair in {(x, y) for a, b in groups for x in a for y in b})
    best = {}
    for (x, _), n in count.items():
        best[x] = max(n, best.get(x, 0))
    expected = Counter()
    for i, groups in texts:
        links = [(x, y) for a, b in groups for x in a for y in b]
        written = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        expected[i, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links),
                 sum(count[pair] == best[pair[0]] for pair in links), sum(count[pair] for pair in links),
                 _hex(written) if groups else ""] += 1
    found = token_alignment.document_alignment(spark, folder)
    assert Counter(map(tuple, found.collect())) == expected
    assert expected[31, 0, 0, 0, 0, 0, 0, ""] == 1


def _parents(nodes):
    return [_hex("".join(nodes[i:i + 16])) for i in range(0, len(nodes), 16)]


def test_proofs_equal_whole_trees(spark, folder, monkeypatch):
    monkeypatch.setattr(merkle, "BLOCK", 7)
    rows = [r.asDict() for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    value = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda r, text: _hex("".join(value(r[c]) for c in ("doc_id", "source", "lang", "n_chars")) + value(text))
    sources = {}
    for r in rows:
        sources.setdefault(r["source"], []).append((r["doc_id"] is not None, r["doc_id"] or 0, leaf(r, r["text"]), r))
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {source: [[x[2] for x in sorted(sources[source], key=lambda x: x[:3])]] for source in order}
    for levels in trees.values():
        while len(levels[-1]) > 1:
            levels.append(_parents(levels[-1]))
    top = [[trees[source][-1][0] for source in order]]
    while len(top[-1]) > 1:
        top.append(_parents(top[-1]))
    expected = Counter()
    for k, source in enumerate(order):
        for place, (_, _, own, r) in enumerate(sorted(sources[source], key=lambda x: x[:3])):
            brothers, changed = "", r["text"] and zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0 and r["doc_id"] is not None
            node = leaf(r, r["text"].translate(LOWER)) if changed else own
            for levels, at in ((trees[source], place), (top, k)):
                for nodes in levels[:-1]:
                    run = nodes[at - at % 16:at - at % 16 + 16]
                    before, after = "".join(run[:at % 16]), "".join(run[at % 16 + 1:])
                    brothers, node, at = brothers + before + after, _hex(before + node + after), at // 16
            expected[r["doc_id"], own, trees[source][-1][0], top[-1][0], _hex(brothers), node, node == top[-1][0]] += 1
    assert Counter(map(tuple, merkle.document_proofs(spark, folder).collect())) == expected
    assert len({key[-1] for key in expected}) == 2


def test_empty_tables(spark, tmp_path):
    docs = odd_documents(spark, []).withColumns({c: F.lit(None).cast("string") for c in ("source", "lang", "n_chars")})
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for job in (byte_pairs.document_tokens, token_alignment.document_alignment, merkle.document_proofs):
        assert job(spark, str(tmp_path)).collect() == []


def test_a_single_row_is_the_root(spark):
    found = merkle.prove_rows(odd_documents(spark, [(1, "x")]), F.lit("s"), F.col("doc_id"), merkle.leaf_hash(F.col("text"))).collect()
    assert [(r["leaf"], r["subroot"], r["root"], r["proof"]) for r in found] == [(_hex("1:x"),) * 3 + ([],)]
