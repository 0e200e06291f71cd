"""Piece tokens against the library, runs and tries against brute force, on small made-up texts."""

import hashlib
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from parcelflow.llm import periodic_runs, piece_tokens, prefix_trie, queries

NOTHING = hashlib.sha256().hexdigest()
ODD_PARTS = [" ", "   ", "▁", "a", "th", "the ", "ing", "é", "é", "ﬁ", "　", "\x00", "\n", "\t", "<s>", "</s>",
             "<0x0A>", "<unk>", " ⁇ ", "日本", "𝕏", "😀", "\r", "\xa0", "�", "23", "....", "===="]


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def test_pieces_match_the_library(model):
    rng, vocabulary, library = random.Random(5), piece_tokens.MergeVocabulary(model), SentencePieceProcessor(model_proto=model)
    texts = ["".join(rng.choices(ODD_PARTS, k=rng.randint(0, 15))) for _ in range(5000)]
    texts += ["".join(rng.choices("abcdefgh", k=30_000)), " " * 5000, "a" * 5000]
    for text, ids in zip(texts, vocabulary.encode(texts)):
        assert ids.tolist() == library.encode(text)
        assert vocabulary.decode(ids.tolist()) == library.decode(ids.tolist())
    for _ in range(5000):
        ids = rng.choices([0, 1, 2, 35, 200, 259, 260, 28705, rng.randrange(len(library))], k=rng.randint(0, 6))
        assert vocabulary.decode(ids) == library.decode(ids)


def test_token_columns_of_odd_rows(spark, model):
    rows = [(1, None), (2, ""), (3, "to be"), (3, "to be"), (None, "to be")]
    out = (spark.createDataFrame(rows, "ids long, decoded string")
           .select("ids", piece_tokens.tokens(F.col("decoded"), model).alias("t")).select("ids", "t.*").collect())
    expected = SentencePieceProcessor(model_proto=model).encode("to be")
    assert [(r[0], r[1], r[2]) for r in out] == [(1, [], ""), (2, [], ""), (3, expected, "to be"), (3, expected, "to be"),
                                                 (None, expected, "to be")]
    assert spark.createDataFrame([], "text string").select(piece_tokens.tokens(F.col("text"), model)).collect() == []


def runs_by_brute_force(words, min_length=24, min_periods=3):
    found = {}
    for period in range(1, len(words) // min_periods + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(min_length, min_periods * period):
                found.setdefault((start, end + period), period)
            start = max(start, end) + 1
    return sorted(((s, e - s, q) for (s, e), q in found.items()), key=lambda r: (r[0], r[2]))


def repetitive_text(rng):
    words = [rng.choice("abcdefghij"[:rng.choice([1, 2, 3, 10])]) for _ in range(rng.randint(0, 150))]
    for _ in range(rng.randint(0, 3)):
        start, period = rng.randint(0, len(words)), rng.randint(1, 40)
        for i in range(start + period, min(len(words), start + rng.randint(3, 6) * period)):
            words[i] = words[i - period]
    return words


def test_runs_match_brute_force(spark):
    rng = random.Random(8)
    texts = {i: repetitive_text(rng) for i in range(400)}
    texts |= {400: ["é"] * 3000, 401: [str(i % 997) for i in range(20_000)], 402: []}
    table = spark.createDataFrame([(i, rng.choice([" ", "\n \t"]).join(w)) for i, w in texts.items()], "runs long, text string")
    out = table.repartition(3).select("runs", periodic_runs.collapse_runs(F.col("text")).alias("f")).select("runs", "f.*")
    for number, runs, collapsed in out.collect():
        words = texts[number]
        expected = (runs_by_brute_force(words) if number < 400 else
                    {400: [(0, 3000, 1)], 401: [(0, 20_000, 997)], 402: []}[number])
        assert [tuple(r) for r in runs] == expected
        dropped = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_run_report(spark):
    # The first text has two runs of equal strength, the others have none.
    text = " ".join(["a b"] * 12 + ["x"] + ["c d"] * 12)
    table = spark.createDataFrame([(1, text), (2, None), (None, ""), (2, None)], "doc_id long, text string")
    report = {r["doc_id"]: tuple(r)[1:] for r in queries.periodic_passages(table).collect()}
    lines = hashlib.sha256(b"0,24,2\n25,24,2\n").hexdigest()
    assert report[1] == (2, 0, 24, 2, 12_000, lines, hashlib.sha256(b"a b x c d").hexdigest())
    assert report[2] == report[None] == (0, None, None, None, None, NOTHING, NOTHING)
    assert queries.periodic_passages(table.limit(0)).collect() == []


def trie_by_brute_force(conversations):
    members, longer = defaultdict(list), defaultdict(list)
    for number, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(number)
    leaves, saving, out = {}, {}, []
    for start in members:
        if start:
            longer[start[:-1]].append(start)
    for start in sorted(members, key=len, reverse=True):
        size = len(start[-1][1].encode()) if start else 0
        leaves[start] = sum(leaves[s] for s in longer[start]) or 1
        saving[start] = (len(members[start]) - 1) * size + sum(saving[s] for s in longer[start])
        ends = ",".join(map(str, sorted(n for n in members[start] if len(conversations[n]) == len(start))))
        out.append((min(members[start]), len(start), min(members[start[:-1]]) if start else None, len(members[start]),
                    len(longer[start]), leaves[start], saving[start], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("rows_in_range", [1, 7, 50_000])
def test_trie_matches_brute_force(spark, monkeypatch, rows_in_range):
    monkeypatch.setattr(prefix_trie, "RANGE_ROWS", rows_in_range)
    monkeypatch.setattr(prefix_trie, "ID_BLOCK", 8)
    rng = random.Random(rows_in_range)
    # Invented turns: few different ones, so that many conversations begin alike; a third are the same.
    said = [("user", "hello"), ("user", "hé"), ("assistant", "hello"), ("", "userhello"), ("user", "")]
    conversations = {i: rng.choices(said[:3], k=rng.choice([0, 1, 2, 3, 4, 9])) for i in range(-9, 60)}
    conversations |= {i: said[:4] for i in range(60, 100)} | {100: said * 40, 101: said * 40 + said[:1], 102: said[3:]}
    turns = [(i, at if at else None, role or None, text or None, "x") for i, v in conversations.items()
             for at, (role, text) in enumerate(v)]
    rng.shuffle(turns)
    table = spark.createDataFrame([*turns, (None, 1, "user", "hello", "x")],
                                  "conv_id long, turn long, role string, text string, part string")
    ids = spark.createDataFrame([(i,) for i in [*conversations, 7, None]], "conv_id long")
    out = prefix_trie.prefix_trie(table, ids)
    assert out.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                           "ends_sha256"]
    assert sorted((tuple(r) for r in out.collect()), key=str) == trie_by_brute_force(conversations)


def test_trie_without_turns_or_conversations(spark):
    table = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie.prefix_trie(table, table).collect() == []
    ids = spark.createDataFrame([(4,), (3,)], "conv_id long")
    assert [tuple(r) for r in prefix_trie.prefix_trie(table, ids).collect()] == [
        (3, 0, None, 2, 0, 1, 0, hashlib.sha256(b"3,4").hexdigest())]
