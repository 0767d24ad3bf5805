"""Text operators against brute force, exact round trips and held-out labels, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import xxhash

from candlewick.llm.binary_search import top_k
from candlewick.llm.components import connected_components
from candlewick.llm.language_model import Shape, _Learner, _Scorer, score_texts, train_language_model
from candlewick.llm.main_text import _labels, chosen_text, extract_main_text, extract_texts, fit_main_text_model
from candlewick.llm.mixing import mix_sources, source_targets
from candlewick.llm.page_samples import sample_pages
from candlewick.llm.page_tree import parse_page
from candlewick.llm.pseudonyms import permute, pseudonymise, pseudonymise_documents
from candlewick.llm.quality import fit_quality_model, score_quality
from candlewick.llm.quotations import build_conversations, latest_sayings
from candlewick.llm.sentencepiece_codec import decode_ids, encode_texts, read_model
from candlewick.llm.simhash_dedup import fingerprint, near_duplicate_groups, near_pairs
from candlewick.llm.text_fingerprints import compare_edited, near_fingerprints

DOCUMENT = "doc_id long, text string"


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def odd_texts() -> list[str | None]:
    """Null, empty, blank, one word, repeats, a very long text and unusual characters."""
    rng = random.Random(3)
    base = words(rng, 300)
    return [
        None, "", " \n\t ", "one", base, base, base.replace(" ", "  ", 5), words(rng, 40_000), "▁a ▁", "a b ퟿\U0001f600 \x00",
        base + " more", "ÀÉ Straße ß", *(words(rng, rng.randint(1, 60)) for _ in range(20)),
    ]


@pytest.fixture(scope="module")
def documents(spark, odd_texts):
    return spark.createDataFrame(list(enumerate(odd_texts)), DOCUMENT).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCUMENT)


def test_sentencepiece_equals_the_library(documents, odd_texts, nothing):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    model = read_model()
    sp = sentencepiece.SentencePieceProcessor(model_proto=model)
    rows = decode_ids(encode_texts(documents, model), model).collect()
    assert len(rows) == len(odd_texts)
    for r in rows:
        want = sp.encode(odd_texts[r.doc_id] or "")
        assert r.ids == want and r.decoded == sp.decode(want)
    assert encode_texts(nothing, model).collect() == []


def brute_fingerprint(text: str) -> int:
    found = text.encode().lower().split()
    shingles = [b" ".join(found[i:i + 3]) for i in range(max(1, len(found) - 2))] if found else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))


def test_fingerprints_are_majorities(odd_texts):
    for text in odd_texts:
        if len(text or "") < 5000:
            assert fingerprint(text or "") == brute_fingerprint(text or "")


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4])
def test_bit_planes_find_all_near_pairs(radius):
    rng = np.random.default_rng(radius)
    left = rng.integers(0, 2**63, 130, dtype=np.uint64)
    right = np.concatenate([left ^ (np.uint64(1) << rng.integers(0, 64, 130).astype(np.uint64)) for _ in range(2)] + [left])
    right[::3] ^= np.uint64(0b101)
    want = np.bitwise_count(left[:, None] ^ right[None, :]) <= radius
    got = np.zeros_like(want)
    got[near_pairs(left, right, radius)] = True
    assert (got == want).all()


def test_near_duplicate_groups_match_brute_force(documents, odd_texts, nothing):
    prints = [fingerprint(t or "") for t in odd_texts]
    group = list(range(len(prints)))
    for _ in group:
        for i, a in enumerate(prints):
            group[i] = min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 2)
    got = {r.doc_id: r.component_id for r in near_duplicate_groups(documents).collect()}
    assert got == dict(enumerate(group)) and got[5] == 4 and got[1] == got[0] == got[2] == 0
    assert near_duplicate_groups(nothing).collect() == []


def test_components_of_long_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(5, 5)]
    random.Random(1).shuffle(edges)
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(100, 161), 100), **dict.fromkeys([7, *range(200, 260)], 7)}


def test_edited_texts_and_likeness(documents, odd_texts, nothing):
    rows = {r.doc_id: r for r in compare_edited(documents).collect()}
    assert len(rows) == len(odd_texts)
    for i, text in enumerate(odd_texts):
        text, after = text or "", odd_texts[i - 1] or ""  # descending ids; the first follows the last
        third = len(text) // 3
        edited = text[:len(text) - third] + after[:third]
        assert rows[i].n_chars == len(text) and rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert rows[4].fingerprint == rows[5].fingerprint and rows[5].near_next == 1.0
    assert rows[7].near_edited > 0.5 > rows[7].near_next
    assert compare_edited(nothing).collect() == []


def test_near_fingerprint_search_is_complete(spark):
    rng = random.Random(5)
    values = [rng.getrandbits(128) for _ in range(60)]
    values += [v ^ sum(1 << b for b in rng.sample(range(128), rng.randint(0, 5))) for v in values]
    table = spark.createDataFrame([(i, f"{v:032x}") for i, v in enumerate(values)], "doc_id long, fingerprint string")
    got = {r.query: r.near for r in near_fingerprints(table, table, radius=3).collect()}
    assert got == {i: sum((v ^ w).bit_count() <= 3 for w in values) - 1 for i, v in enumerate(values)}


def test_targets_match_stepwise_sharing(spark):
    rng = random.Random(2)
    for case in range(4):
        sizes = {(f"s{i:02d}" if i else None): rng.choice([0, 10, 300, 5000]) + i for i in range(rng.randint(1, 9))}
        order = sorted(sizes, key=lambda s: (s is None, s or ""))
        weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
        capped: set = set()
        while True:  # cap whoever is above, share the rest again
            left = 1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in capped)
            open_weight = sum(weight[s] for s in order if s not in capped)
            want = {s: 2 * sizes[s] if s in capped else left * weight[s] / open_weight for s in order}
            above = {s for s in order if s not in capped and want[s] > 2 * sizes[s]}
            if not above:
                break
            capped |= above
        table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
        got = {r.source: r.target for r in source_targets(table, (5, 2, 1), 1.5, 2).collect()}
        assert got == pytest.approx(want), case


def test_mix_comes_near_its_targets(spark, nothing):
    rng = random.Random(4)
    rows = [(i, rng.choice(["a", "b", "c", None]), " ".join(["w"] * int(rng.lognormvariate(4, 1)))) for i in range(1500)]
    rows += [(i, "b", "the same words") for i in range(1500, 3000)] + [(3000, "d", None), (3001, "d", "")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    mix = mix_sources(docs)
    found = mix.collect()
    assert len(found) == len(rows) and sorted(found) == sorted(mix_sources(docs.repartition(5)).collect())
    for source in ("a", "b", "c", None, "d"):
        part = [r for r in found if r.source == source]
        taken = sum(r.size * r.copies for r in part)
        assert abs(taken - part[0].target) <= max(r.size for r in part) and all(0 <= r.copies <= 2 for r in part)
    assert mix_sources(spark.createDataFrame([], "doc_id long, source string, text string")).collect() == []


def test_quality_is_learnt_from_labels(spark, documents, nothing):
    rng = random.Random(6)
    texts = [words(rng, 60) if i % 2 else " ".join(w + "###" for w in words(rng, 60).split()) for i in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCUMENT)
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)] + [(300, None)], "doc_id long, quality int")
    model = fit_quality_model(docs, labels)
    held = [r for r in score_quality(docs, model).collect() if r.doc_id > 300]
    assert all((r.score >= 0.5) == bool(r.doc_id % 2) for r in held)
    odd = [r.score for r in score_quality(documents, model).collect()]
    assert all(0 <= s <= 1 for s in odd)
    assert score_quality(nothing, model).collect() == []
    unlabelled = fit_quality_model(docs, labels.limit(0))
    assert {r.score for r in score_quality(docs, unlabelled).collect()} == {0.5}


def test_language_model_scores(documents, odd_texts, nothing):
    model, counts = train_language_model(documents)
    rows = {r.doc_id: r for r in score_texts(documents, model, counts).collect()}
    tokens = {i: [*(t or "").encode().lower().split(), b"\n"] for i, t in enumerate(odd_texts)}
    c = Counter(w for ws in tokens.values() for w in ws)
    total = math.log10(sum(c.values()) + len(c) + 1)
    for i, ws in tokens.items():
        assert rows[i].n_tokens == rows[i].n_known == len(ws)
        assert rows[i].base_score == pytest.approx(sum(math.log10(c[w] + 1) - total for w in ws))
        assert rows[i].score < 0
    empty_model, empty_counts = train_language_model(nothing)
    unseen = score_texts(documents, empty_model, empty_counts).collect()
    assert len(unseen) == len(odd_texts) and all(r.n_known == 0 and math.isfinite(r.score) for r in unseen)


def test_every_word_trains_the_language_model(spark, monkeypatch):
    # made-up texts: many short ones and a long one
    rng = random.Random(6)
    texts = [words(rng, n) for n in (*[3] * 40, 1, 0, 700, 256)]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCUMENT)
    start = train_language_model(docs, Shape(passes=0))[0]
    learner, steps = _Learner(start, 1), []
    monkeypatch.setattr(learner, "step", lambda row, at: steps.append(row[at].tolist()))
    left, before, units = np.empty(0, np.int64), np.full(start.shape.context, -1), []
    for text in texts:
        units.append(np.array([len(w) for w in text.split()] + [0], np.int64))
        left = learner.learn(np.concatenate([left, before, units[-1]]))
    if len(left):
        learner.learn(left, end=True)
    assert sum(steps, []) == np.concatenate(units).tolist() and {len(x) for x in steps[:-1]} == {start.shape.batch}
    short = docs.filter("doc_id < 40")
    for i in (0, 7, 39):  # even one short text moves the parameters
        one = short.filter(f"doc_id = {i}")
        still = train_language_model(one, Shape(passes=0))[0].parameters
        assert np.abs(train_language_model(one)[0].parameters - still).max() > 0.01


def test_language_model_tells_many_words_apart(spark):
    # made-up texts: 150 pairs of equally frequent words, all with the same ending
    rng = random.Random(8)
    pairs = [(f"a{i}ing", f"b{i}ing") for i in range(150)]
    texts = [" ".join(w for pair in rng.choices(pairs, k=40) for w in pair) for _ in range(800)]
    model, counts = train_language_model(spark.createDataFrame(list(enumerate(texts)), DOCUMENT))
    right = " ".join(w for pair in pairs for w in pair)
    wrong = " ".join(w for (a, _), (_, b) in zip(pairs, pairs[1:] + pairs[:1]) for w in (a, b))
    scores = score_texts(spark.createDataFrame([(0, right), (1, wrong)], DOCUMENT), model, counts)
    score = {r.doc_id: r.score for r in scores.collect()}
    assert score[0] > score[1] + 50
    before = np.concatenate([np.full(model.shape.context, -1), [5, 200, 70]])
    units = np.arange(len(model.mass))
    assert len(units) > 300
    last = [_Scorer(model).score(np.append(before, u))[-1] for u in units]
    assert np.exp(last).sum() == pytest.approx(1, abs=1e-4)


def test_permutation_and_pseudonyms(spark, documents):
    key = b"key for tests"
    for size in (1, 2, 10, 97, 1000):
        assert sorted(permute(i, size, key, "x") for i in range(size)) == list(range(size))
    # invented values in the formats of real ones
    text = "Card 4111 1111 1111 1111, mail Ann.01@mail.example.com, 2024-02-29, 10.0.0.1, +1 (434) 555-2368; token = \"0123456789abcdef\""
    new, kinds = pseudonymise(text, key)
    assert kinds == ["card", "email", "date", "address", "phone", "secret"]
    assert not set(text.split()) & {w for w in new.split() if any(c.isdigit() for c in w)} - {"+1"}
    assert pseudonymise("x 4111111111111111", key)[0][2:] == new[5:24].replace(" ", "")  # equal values stay linked
    for clean in ("4111 1111 1111 1112", "2023-02-29", "300.1.1.1", "Version 2.0, page 17"):
        assert pseudonymise(clean, key) == (clean, [])
    rows = pseudonymise_documents(documents, key).collect()
    assert [r.text for r in rows if r.doc_id == 0] == [None] and all(r.found == [] for r in rows)


def test_secrets_are_replaced_whole():
    key, rng = b"key for tests", random.Random(5)
    # made-up secrets: padded base64, dotted parts, base64 signs, a passphrase, an escaped quote, and very long ones
    secrets = ["YWJjZGVm==", "eyJhbGci.eyJzdWIi.c2lnbmF0", "ab/cd+ef/gh", "".join(rng.choices("abcXYZ019._/+-", k=1000)), "q7" * 20_000]
    layouts = [(s, t) for s in secrets for t in ('token = "{}" end', "token: '{}' end", "token={} end", '<a href="?token={}">end</a>')]
    layouts += [("correct horse 7 battery", 'password="{}" end'), ('abcdef\\"ghijkl', 'password="{}" end'), ("unclosed.value", 'pwd="{} end')]
    for secret, layout in layouts:
        before, after = layout.split("{}")
        new, kinds = pseudonymise(layout.format(secret), key)
        value = new[len(before):-len(after)]
        assert kinds == ["secret"] and new == before + value + after
        runs = "".join(c if c.isalnum() else " " for c in secret).split()
        assert len(value) == len(secret) and value[-12:] != secret[-12:] and not {r for r in runs if len(r) > 4} & set(value.split())
        assert [c for c in value if not c.isalnum()] == [c for c in secret if not c.isalnum()]
    assert len({pseudonymise(f"token={s}", key)[0] for s in ("a" * 2000, "a" * 1999 + "b", "b" + "a" * 1999)}) == 3
    assert pseudonymise("secret: ------", key) == ("secret: ------", [])


def test_main_text(spark):
    model = fit_main_text_model(800)
    held = sample_pages(150, seed=77)
    want = [chosen_text(page, _labels(page) == 1) for page in map(parse_page, held)]
    assert sum(a == b for a, b in zip(want, extract_texts(held, model))) >= 0.9 * len(held)
    html = "<body><nav><ul><li><a href=/>Home</a></li></ul></nav><article><h1>A&amp;B</h1><p>One\n two.<p>Three</article><footer>(c) us</footer>"
    pages = spark.createDataFrame([(1, html), (2, None), (3, ""), (4, "<"), (5, "<p" * 5000)], "page_id long, html string")
    got = {r.page_id: r.text for r in extract_main_text(pages, model).collect()}
    assert got[1] == "A&B\nOne two.\nThree" and got[2] == got[3] == "" and len(got) == 5


def test_top_k_is_exact(spark):
    rng = random.Random(8)
    codes = [rng.getrandbits(64) for _ in range(150)]
    codes += [c ^ 1 << rng.randrange(64) for c in codes[:60]] + [codes[0]] * 40
    signed = [c - (1 << 64) if c >> 63 else c for c in codes]
    table = spark.createDataFrame(list(enumerate(signed)), "vec_id long, code long")
    got: dict[int, list] = {}
    for r in top_k(table, table.filter("vec_id % 20 = 0"), k=5).orderBy("query", "rank").collect():
        got.setdefault(r.query, []).append((r.distance, r.neighbour))
    for q in range(0, len(codes), 20):
        assert got[q] == sorted(((codes[q] ^ c).bit_count(), i) for i, c in enumerate(codes) if i != q)[:5]
    few = table.filter("vec_id < 3")
    assert top_k(few, few, k=5).count() == 6 and top_k(few.limit(0), few.limit(0)).count() == 0


def test_conversations_follow_their_quotations(spark):
    # made-up mail: a question, two answers, an answer to the first, and unrelated messages
    rows = [
        (1, "user", "Where is the\nkey?"), (2, "assistant", "B wrote:\n> Where  is the key?\nUnder the mat."), (3, "user", "> Where is the\n> key?\nIn the car."),
        (4, "user", "> Under the mat.\n>> Where is the\n>> key?\nThanks!"), (5, None, None), (6, "user", "> never said\nHello"), (6, "user", "> never said\nHello"),
    ]
    got = {r.message_id: r for r in build_conversations(spark.createDataFrame(rows, "message_id long, role string, text string")).collect()}
    assert {i: (r.conversation_id, r.depth, r.parent_id) for i, r in got.items()} == {
        1: (1, 0, None), 2: (1, 1, 1), 3: (1, 1, 1), 4: (1, 2, 2), 5: (5, 0, None), 6: (6, 0, None),
    }
    assert got[2].text == "Under the mat." and got[4].chat == "<|user|>\nThanks!"


def test_equal_openings_stay_apart(spark):
    # made-up mail: three conversations that open, and partly go on, with the same words
    rows = []
    for start, answer in ((10, "Yes."), (20, "Yes."), (30, "No.")):
        rows += [(start, "user", "Any news?"), (start + 1, "assistant", f"> Any news?\n{answer}"), (start + 2, "user", f"> {answer}\n>> Any news?\nThanks!")]
    got = build_conversations(spark.createDataFrame(rows, "message_id long, role string, text string").repartition(3)).collect()
    assert {r.message_id: (r.conversation_id, r.depth) for r in got} == {s + i: (s, i) for s in (10, 20, 30) for i in range(3)}


def test_latest_sayings_across_partitions(spark):
    rng = random.Random(4)
    said = {(rng.randrange(400), k) for k in "aaaaaaaabc" for _ in range(40)}
    quoted = {(rng.randrange(400), k) for k in "aaaaaaaabcd" for _ in range(40)}
    got = latest_sayings(
        spark.createDataFrame(sorted(said), "message_id long, key string"),
        spark.createDataFrame([(m, k, 1.0) for m, k in sorted(quoted)], "message_id long, key string, weight double"), partitions=9,
    ).collect()
    earlier = {(m, k): [i for i, other in said if other == k and i < m] for m, k in quoted}
    assert sorted((r.message_id, r.key, r.parent_id, r.said_by) for r in got) == sorted((m, k, max(e), len(e)) for (m, k), e in earlier.items() if e)
