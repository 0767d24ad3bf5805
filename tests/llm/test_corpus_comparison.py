"""Token alignment, benchmark passages and source divergence against plain computations, on rows made up for the tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import duckdb
import pytest
import sentencepiece
from tokenizers import Tokenizer

from candlewick.llm.phrase_search import find_passages
from candlewick.llm.sentencepiece_codec import read_model
from candlewick.llm.source_divergence import SOURCE_DIVERGENCE_SQL, source_divergence
from candlewick.llm.token_alignment import align_texts, pair_counts, piece_bytes, read_byte_tokenizer, with_link_counts

ODD = [None, "", "   ", "\n\t", "a▁b", "Straße, naïve \U0001f600 \x00 end", "<|endoftext|> </s>", "x" + " " * 5000 + "y", "it's 12345  o'clock"]


def sentences(seed: int, n: int, size: int = 40) -> list[str]:
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 4))) for _ in range(40)]
    return [" ".join(rng.choices(words, k=rng.randint(1, size))) for _ in range(n)]


def plain_links(a: list[bytes], b: list[bytes]) -> list[tuple[int, int]]:
    """Positions of all overlapping tokens, from their byte ranges."""
    def ranges(tokens):
        at = 0
        for t in tokens:
            yield at, at + len(t)
            at += len(t)
    others = list(ranges(b))
    return [(i, j) for i, (s, e) in enumerate(ranges(a)) for j, (u, v) in enumerate(others) if s < v and u < e]


def test_alignment_equals_byte_ranges(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    texts = ODD[:7] + ODD[8:] + ["a long text " * 30] + sentences(1, 20)
    rows = [(i if i else None, t, 7) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_a int").repartition(3)
    model = read_model()
    sp, tk = sentencepiece.SentencePieceProcessor(model_proto=model), Tokenizer.from_str(read_byte_tokenizer())
    tk.encode_special_tokens = True
    pieces, signs = piece_bytes(model), tk.get_vocab_size()
    want, total = {}, Counter()
    for i, t in enumerate(texts):
        a = tk.encode(" " + (t or ""), add_special_tokens=False) if t else None
        b = sp.encode(t) if t else []
        spaced = (" " + (t or "")).encode()
        if not t or b"".join(pieces[x] for x in b) != spaced:
            want[i or None] = (0, 0, 0, [])
            continue
        ends = [spaced.decode()[:e].encode() for _, e in a.offsets]
        lengths = [len(e) for e in ends]
        if lengths[-1] != len(spaced) or len(set(lengths)) != len(lengths):
            continue  # offsets in characters can't tell tokens within one character apart
        tokens = [b"x" * (e - s) for s, e in zip([0, *lengths], lengths)]
        links = [(a.ids[x], b[y]) for x, y in plain_links(tokens, [pieces[x] for x in b])]
        marks = {sum(map(len, [pieces[x] for x in b][:k + 1])) for k in range(len(b))}
        want[i or None] = (len(a.ids), len(b), len(marks & set(lengths)), links)
    aligned = align_texts(docs, read_byte_tokenizer(), model).cache()
    counts = pair_counts(aligned, len(pieces))
    for r in aligned.collect():
        total.update({divmod(p, len(pieces)): n for p, n in zip(r.pairs, r.times)})
        if r.doc_id in want:
            n_a, n_b, n_groups, links = want[r.doc_id]
            assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (n_a, n_b, n_groups, len(links))
            assert Counter(divmod(p, len(pieces)) for p, n in zip(r.pairs, r.times) for _ in range(n)) == Counter(links)
            if r.n_links:
                sides = [g.split("|") for g in r.groups.split(";")]
                assert [int(x) for _, b in sides for x in b.split(",")] == sp.encode(texts[r.doc_id or 0])
    best = Counter()
    for (_, b), n in total.items():
        best[b] = max(best[b], n)
    whole = {r.doc_id: r for r in with_link_counts(aligned, counts).collect()}
    parts = {r.doc_id: r for r in with_link_counts(aligned, counts, at_once=50).collect()}
    assert whole == parts and len(whole) == len(texts) and signs > 50_000
    for i, (_, _, _, links) in want.items():
        assert whole[i].count_sum == sum(total[x] for x in links)
        assert whole[i].n_best == sum(total[x] == best[x[1]] for x in links)
    assert align_texts(docs.limit(0), read_byte_tokenizer(), model).collect() == []


def words_of(text: str | None) -> list[str]:
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


@pytest.mark.parametrize("at_once", [1_000_000, 60])
def test_passages_equal_a_plain_scan(spark, at_once):
    items = [(i, t) for i, t in enumerate(sentences(2, 12, 9) + [None, "", "Zebra!", "é"])] + [(3, "again the same id"), (None, "no id here")]
    texts = ODD + sentences(2, 60) + [f"x {items[k][1]} y {items[k][1]}" for k in range(12)] + ["ZEBRA", "no ID, here", "the same id again the same id"]
    want = []
    for text in texts:
        found, hit, held = words_of(text), set(), set()
        for name, item in items:
            w = words_of(item)
            for s in range(max(1, len(w) - 3) if w else 0):
                window = w[s:s + 4]
                for p in range(len(found) - len(window) + 1):
                    if found[p:p + len(window)] == window:
                        hit.update(range(p, p + len(window)))
                        held.add("" if name is None else str(name))
        want.append((text, len(found), sorted(hit), sorted(held)))
    docs = spark.createDataFrame([(1, t, t, 0) for t in texts], "doc_id long, text string, own string, items int").repartition(3)
    bench = spark.createDataFrame(items, "item_id long, text string")
    rows = find_passages(docs, bench, words=4, at_once=at_once).collect()
    got = [(r.own, r.n_words, [i for s, e in zip(r.hit_from, r.hit_to) for i in range(s, e)], r["items"]) for r in rows]
    assert sorted(map(str, got)) == sorted(map(str, want))
    assert all(r.n_words and not r["items"] for r in find_passages(docs.filter("own = 'ZEBRA'"), bench.limit(0)).collect())


def test_proximity_allows_words_to_move(spark):
    docs = spark.createDataFrame([(1, "one extra two three"), (2, "one a b c two three"), (3, "three two one"), (4, "two three")], "doc_id long, text string")
    bench = spark.createDataFrame([(9, "one two three")], "item_id long, text string")
    assert {r.doc_id for r in find_passages(docs, bench, slop=1).collect() if r["items"]} == {1}
    assert {r.doc_id for r in find_passages(docs, bench, slop=0).collect() if r["items"]} == set()


@pytest.mark.parametrize("digest_bits", [64, 4])
def test_divergence_equals_sql_even_when_digests_collide(spark, digest_bits):
    rng = random.Random(5)
    texts = ODD + sentences(4, 150)
    rows = [(t, rng.choice(["en", "de", None]), rng.choice(["a", "b", "B", "é", None]), "x") for t in texts] + [("", "fr", "a", "x"), ("only here", "it", "z", "x")]
    docs = spark.createDataFrame(rows, "text string, lang string, source string, term string")
    con = duckdb.connect()
    con.register("documents", docs.toArrow())
    want = con.sql(SOURCE_DIVERGENCE_SQL).fetchall()
    got = [tuple(r) for r in source_divergence(docs, digest_bits=digest_bits).collect()]
    assert sorted(got) == sorted(want) and len(got) > 50
    assert source_divergence(docs.limit(0)).collect() == []


def test_divergence_is_the_same_when_frequent_digests_are_shuffled(spark, monkeypatch):
    docs = spark.createDataFrame([(t, "en", "ab"[i % 2]) for i, t in enumerate(sentences(7, 60))], "text string, lang string, source string")
    sent = sorted(source_divergence(docs).collect())
    monkeypatch.setattr("candlewick.llm.source_divergence.BROADCAST_DIGESTS", 0)
    assert sorted(source_divergence(docs).collect()) == sent != []
