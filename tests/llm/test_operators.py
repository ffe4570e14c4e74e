"""The training-data operators against brute force, exact round trips and held-out accuracy."""

from __future__ import annotations

import os
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from dimfold.llm import binary_codes, inner_products, language_id, mixing, near_duplicates, packing, personal_data, repeated_passages, secret_scan, toxicity
from dimfold.llm.components import connected_components
from dimfold.llm.queries import tokenizer_path

SCHEMA = "doc_id long, text string, lang string, source string, size string"


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Copies, near copies, a shared passage and odd texts (made up for the test)."""
    rng = random.Random(4)
    base, passage = words(rng, 90), " ".join(words(rng, 30))
    texts = [" ".join(base)] * 4
    for _ in range(25):
        near = list(base)
        for at in rng.sample(range(90), rng.randint(1, 4)):
            near[at] = "changed" + str(rng.randint(0, 99))
        texts.append(" ".join(near))
    texts += [" ".join(words(rng, 40)) + " " + passage + " " + " ".join(words(rng, 40)) for _ in range(12)]
    texts += [None, "", "   \n", "one", "ONE", "a b c", "A B\tC", "x" * 300, "x" * 299, "é ü " * 40, " ".join(words(rng, 9000))]
    out = [(i, t, "en", f"s{i % 4}" if i % 9 else None, "clash") for i, t in enumerate(texts)]
    return out + [out[0], out[30], (None, texts[0], None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text: str | None) -> set:
    found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(found[k:k + 5]) for k in range(max(1, len(found) - 4))} if found else set()


def test_near_duplicates_equal_all_pairs(docs, rows, empty):
    sets = {i: shingles(t) for i, t, *_ in rows if i is not None}
    least = {i: i for i in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    got = near_duplicates.near_duplicates(docs).collect()
    assert len(got) == len(rows)
    for r in got:
        if r.doc_id is None:
            assert r.component_id is None and r.kept
        else:
            assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), least[r.doc_id], least[r.doc_id] == r.doc_id)
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_blocks_find_the_same_groups(docs, monkeypatch):
    whole = {(r.doc_id, r.component_id) for r in near_duplicates.near_duplicates(docs).collect()}
    monkeypatch.setattr(near_duplicates, "BLOCK", 500)
    assert {(r.doc_id, r.component_id) for r in near_duplicates.near_duplicates(docs).collect()} == whole


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 102), (102, 101), (7, 7), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "s long, t long"), "s", "t").collect()}
    assert got == {i: 0 for i in range(41)} | {100: 100, 101: 100, 102: 100}


def test_long_texts_have_the_same_anchors_in_stretches(monkeypatch):
    data = np.random.default_rng(3).integers(97, 123, 5000).astype(np.uint8)
    at = np.array([0, 30, 30, 4000, 4200, 5000])

    def each(found):
        return {(t, s, h) for t, low, high, h in zip(*(c.tolist() for c in found)) for s in range(low, high + 1)}

    whole = each(repeated_passages.anchored(data, at))
    monkeypatch.setattr(repeated_passages, "STRETCH", 300)
    assert each(repeated_passages.anchored_texts(data, at)) == whole and len(whole) == 5000 - 30 - 3 * 49


def without_repeats(texts: list[tuple[int, bytes]]) -> dict[int, tuple[int, int, bytes]]:
    """Bytes, removed bytes and the rest of every text, by looking at each 50-byte string."""
    first: dict[bytes, int] = {}
    for i, b in sorted(texts):
        for k in range(len(b) - 49):
            first.setdefault(b[k:k + 50], i)
    want = {}
    for i, b in texts:
        gone = np.zeros(len(b), bool)
        for k in range(len(b) - 49):
            if first[b[k:k + 50]] < i:
                gone[k:k + 50] = True
        want[i] = (len(b), int(gone.sum()), bytes(np.frombuffer(b, np.uint8)[~gone]))
    return want


@pytest.mark.parametrize("common", [1 << 13, 8, 1])
def test_repeats_equal_brute_force(docs, rows, empty, common, monkeypatch):
    """With every anchor rare, with the passage of twelve documents common, and with all of them common."""
    monkeypatch.setattr(repeated_passages, "COMMON", common)
    monkeypatch.setattr(repeated_passages, "SAMPLE", 1)
    want = without_repeats(sorted({(i, (t or "").encode()) for i, t, *_ in rows if i is not None}))
    for r in repeated_passages.remove_repeats(docs).collect():
        if r.doc_id is not None:
            assert (r.n_bytes, r.n_removed, bytes(r.kept)) == want[r.doc_id]
        else:
            assert r.n_removed == 0
    assert repeated_passages.remove_repeats(empty).count() == 0


def test_a_common_passage_is_spread_over_the_parts(spark, monkeypatch):
    """A third of the documents share a passage: its anchors are found, and the result is exact."""
    rng = random.Random(6)
    passage = " ".join(words(rng, 60))
    texts = [" ".join(words(rng, 30)) + (passage if i % 3 == 0 else "") + " ".join(words(rng, 30)) for i in range(900)]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    for name, value in (("COMMON", 64), ("SAMPLE", 4), ("PART", 40_000)):
        monkeypatch.setattr(repeated_passages, name, value)
    keyed = made.withColumn("key", F.col("doc_id"))
    found = repeated_passages.common_anchors(keyed, 400_000)
    data = np.frombuffer(passage.encode(), np.uint8)
    inside = repeated_passages.anchored(data, np.array([0, len(data)]))[3]
    assert len(found) and np.isin(inside, found).mean() > 0.9
    got = {r.doc_id: (r.n_bytes, r.n_removed, bytes(r.kept)) for r in repeated_passages.remove_repeats(made).collect()}
    assert got == without_repeats([(i, t.encode()) for i, t in enumerate(texts)])
    assert min(got[i][1] for i in range(3, 900, 3)) >= len(passage)


def test_one_part_sends_a_common_passage_once():
    rng = random.Random(9)
    passage = " ".join(words(rng, 60)).encode()
    texts = [f"{i:04}".encode() + passage for i in range(200)]
    data, at = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])
    text, low, high, _ = repeated_passages.anchored_texts(data, at)
    _, _, _, _, start = repeated_passages.spread(data, text, low, high)
    sent = [data[k:k + 50].tobytes() for k in start]
    assert len(sent) == len(set(sent)) and len(sent) < len(passage) + 4 * len(texts)


@pytest.mark.parametrize("search, score", [
    (inner_products.top_inner_products, lambda m: np.floor(256 * m)),
    (binary_codes.nearest, lambda m: m / np.maximum(1e-300, np.linalg.norm(m, axis=1, keepdims=True))),
])
def test_vector_search(spark, search, score):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(600, 24))
    vectors[100:140] = vectors[3]  # ties
    table = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1050, [float("nan")] * 24), (1100, [1.0, None]), (None, [1.0] * 24), table[0]]
    scaled = score(vectors)
    want = set()
    for q in range(0, 600, 50):
        products = scaled @ scaled[q]
        order = [i for i in np.lexsort((np.arange(600), -products.round(12))) if i != q][:5]
        want |= {(q, rank + 1, int(i)) for rank, i in enumerate(order)}
    got = {(r.query_id, r.rank, r.vec_id) for r in search(spark.createDataFrame(table + odd, "vec_id long, embedding array<double>")).collect()}
    assert len(got) == len(want)
    assert len({(q, v) for q, _, v in got} & {(q, v) for q, _, v in want}) >= 0.9 * len(want)
    assert search(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0


def test_mix_meets_targets(spark, empty):
    rng = random.Random(8)
    made = [(i, "w " * rng.randint(1, 60), "en", "abcd"[min(3, i % 11)] if i % 13 else None, None) for i in range(4000)]
    out = mixing.mix_sources(spark.createDataFrame(made, SCHEMA).repartition(6))
    taken = out.groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"), F.first("target").alias("target"),
                                      F.sum("size").alias("own"), F.max("copies").alias("most")).collect()
    total = sum(r.own for r in taken)
    assert abs(sum(r.target for r in taken) - total) < 1
    for r in taken:
        assert abs(r.taken - r.target) <= 60 and r.target <= 3 * r.own + 1e-6 and r.most <= 3
    assert sorted(out.collect(), key=str) == sorted(mixing.mix_sources(spark.createDataFrame(made, SCHEMA)).collect(), key=str)
    assert mixing.mix_sources(empty).count() == 0


def test_packing_round_trip(spark, docs, rows, empty):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path())
    extra = ["It's  <|endoftext|> ŒUVRE İstanbul ΣΑΣ naïve² 12½ don't!?", "é ﬁ  x y 中文 привет", "ÀÉÎ õ×÷ ǅ 'tis we'll",
             "a<|endoftext|>b <|startoftext|x|> .'s a.b,c;d'e 12ab3 (x)[y]", "x\u0301 \u0301y \u00a0z\u3000w"]
    table = [(i, t) for i, (_, t, *_) in enumerate(rows)] + [(1000 + i, t) for i, t in enumerate(extra)]
    pieces = packing.pack(spark.createDataFrame(table, "doc_id long, text string"), tokenizer_path()).collect()
    assert len({p.sequence_id for p in pieces}) == len(pieces)
    whole: dict[int, bytes] = {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.length <= 2048 and p.length & (p.length - 1) == 0 and 4 * p.start == len(whole.get(p.doc_id, b""))
        whole[p.doc_id] = whole.get(p.doc_id, b"") + bytes(p.ids)
    by_partition: dict[int, list[int]] = {}
    for p in sorted(pieces, key=lambda p: p.sequence_id):
        by_partition.setdefault(p.sequence_id >> 33, []).append(p.length)
    assert all(lengths == sorted(lengths) for lengths in by_partition.values())
    for i, text in table:
        assert np.frombuffer(whole[i], "<u4").tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    assert packing.pack(empty, tokenizer_path()).count() == 0


def test_language_and_toxicity_on_held_out_texts(spark, empty):
    """Two invented languages; toxic texts hold forms of an invented stem, some never trained on."""
    rng = random.Random(6)
    made = []
    for i in range(2500):
        alphabet, lang = (("aeioulmn", "xa"), ("krtszyug", "xb"))[i % 2]
        text = ["".join(rng.choices(alphabet, k=5)) for _ in range(40)]
        if i % 3 == 0:
            text[5] = text[20] = "vorqu" + "".join(rng.choices(alphabet, k=3))
        made.append((i, " ".join(text), lang, int(i % 3 == 0)))
    table = spark.createDataFrame(made, "doc_id long, text string, lang string, label int")
    taught, rest = table.filter("doc_id < 2000"), table.filter("doc_id >= 2000").drop("label")
    predicted = language_id.languages(rest, language_id.fit(taught)).collect()
    assert np.mean([r.lang == r.lang_pred for r in predicted]) > 0.97 and all(0 <= r.score <= 1 for r in predicted)
    scored = toxicity.toxicity(rest, toxicity.fit(taught.select("doc_id", "text"), taught.select("doc_id", "label"))).collect()
    assert np.mean([(r.toxicity >= 0.3) == (r.doc_id % 3 == 0) for r in scored]) > 0.9
    none = language_id.fit(empty)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !!")], "doc_id long, text string")
    assert {r.lang_pred for r in language_id.languages(odd, none).collect()} == {"und"}
    assert all(0 <= r.toxicity <= 1 for r in toxicity.toxicity(odd, toxicity.fit(empty, taught.select("doc_id", "label").limit(0))).collect())


def test_fixed_formats_equal_plain_patterns():
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"}
    rng = random.Random(12)
    for _ in range(3000):
        text = "".join(rng.choices("a1.@-5 é", k=40))
        found = personal_data.fixed_formats(text)
        for kind, pattern in patterns.items():
            spans = [m.span() for m in re.finditer(pattern, text) if kind == "email" or all(int(p) <= 255 for p in m.group().split("."))]
            assert [(a, b) for k, a, b in found if k == kind] == spans
    made_up = "card 4111 1111-1111 1111, tel +1 (555) 010-9999."
    assert [k for k, *_ in personal_data.fixed_formats(made_up)] == ["card", "phone"]
    assert personal_data.fixed_formats("9" * 50_000 + "a" * 50_000) == []


def test_contexts_of_seeds_reveal_other_identifiers(spark, empty):
    """Invented identifiers after the words that also introduce addresses."""
    made = [(i, f"please write to {'x' * (i % 7 + 1)}{i}@mail.example or ring") for i in range(40)]
    made += [(100, "please write to AB-77-1234-X now"), (101, "room with number AB-77-1234-Y now"), (102, None)]
    got = {r.doc_id: [s.kind for s in r.spans] for r in personal_data.personal_data(spark.createDataFrame(made, "doc_id long, text string")).collect()}
    assert got[0] == ["email"] and got[100] == ["other"] and got[101] == [] and got[102] == []
    assert personal_data.personal_data(empty).count() == 0


def test_secrets_are_redacted_and_numbers_stay(spark, docs, rows, empty):
    """The credentials are random strings made up for the test."""
    rng = random.Random(1)
    key = lambda n, letters="abcdef0123456789": "".join(rng.choices(letters, k=n - 1)) + "7"
    secrets = [f'password={key(20)}' for _ in range(30)] + [f'token = "{key(40)}"' for _ in range(30)]
    plain = [f"order {key(16, '0123456789')}" for _ in range(60)]
    table = spark.createDataFrame([(i, f"some words before {s} and after") for i, s in enumerate(secrets + plain)], "doc_id long, text string")
    found = secret_scan.describe(secret_scan.candidates(table), secret_scan.dictionary(table)).cache()
    judged = secret_scan.confirm(found, secret_scan.fit(secret_scan.label_by_format(found)))
    clean = {r.doc_id: r.text for r in secret_scan.redact(table, judged.filter("score >= 0.5")).collect()}
    assert all(secret_scan.REPLACEMENT in clean[i] for i in range(60)) and all(plain[i - 60] in clean[i] for i in range(60, 120))
    nothing = secret_scan.describe(secret_scan.candidates(empty), secret_scan.dictionary(empty))
    assert secret_scan.fit(secret_scan.label_by_format(nothing)) is None
    assert secret_scan.redact(docs, secret_scan.confirm(nothing, None)).count() == len(rows)


def test_any_value_assigned_to_a_credential_is_judged(spark):
    """The credentials are made up for the test."""
    secrets = {'password = "hunter2secret"': "hunter2secret", "pwd=Tr0ub4dor&3": "Tr0ub4dor&3", "password: P@ssw0rd!2024#prod,": "P@ssw0rd!2024#prod",
               "secret=correcthorsebatterystaple.": "correcthorsebatterystaple", '{"password": "two words"}': "two words",
               "/v1/settings/of/password=x7!": "x7!", r"passwd: a\Eb$1": r"a\Eb$1"}
    harmless = ["password: required", "token = get_token()", "secret=${SECRET}", "order 1234567890123456", "Author: Somebody"]
    texts = [f"x7!y required {s} and after" for s in secrets] + [f"it is required {s} and after" for s in harmless * 6]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = secret_scan.describe(secret_scan.candidates(table), secret_scan.dictionary(table)).cache()
    assert {r.doc_id: r.value for r in found.collect() if r.doc_id < len(secrets)} == dict(enumerate(secrets.values()))
    judged = secret_scan.confirm(found, secret_scan.fit(secret_scan.label_by_format(found)))
    clean = {r.doc_id: r.text for r in secret_scan.redact(table, judged.filter("score >= 0.5")).collect()}
    for i, (written, value) in enumerate(secrets.items()):
        assert clean[i] == f"x7!y required {written.replace(value, secret_scan.REPLACEMENT)} and after"
    assert all(clean[i] == texts[i] for i in range(len(secrets), len(texts)))


def test_the_dictionary_holds_words_of_all_texts(spark):
    """Made-up texts; only one has a candidate, and none of its words stand beside it."""
    texts = ["a green river"] * 3 + ["the river"] * 1500 + ["once zyxwvut", "see green-river-green-river-2024 there", None]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    common = secret_scan.dictionary(table)
    assert {r.word for r in common.collect()} == {"green", "river", "the"}
    found = secret_scan.describe(secret_scan.candidates(table), common)
    assert [(r.value, r.label) for r in secret_scan.label_by_format(found).collect()] == [("green-river-green-river-2024", 0.0)]


def test_the_corpus_keeps_no_text_that_reports_call_toxic(spark, monkeypatch):
    table = spark.createDataFrame([(i, str(i / 10)) for i in range(10)], "doc_id long, text string")
    monkeypatch.setattr(corpus_pipeline.queries, "toxicity_model", lambda *_: None)
    monkeypatch.setattr(toxicity, "toxicity", lambda docs, _: docs.withColumn("toxicity", F.col("text").cast("double")))
    assert {r.doc_id for r in corpus_pipeline.remove_toxic(spark, table, "").collect()} == {0, 1, 2}


def test_texts_without_letters_have_no_language(spark):
    taught = spark.createDataFrame([(f"{w} some words {i}", lang) for i in range(20) for w, lang in (("the", "xa"), ("été", "xb"))], "text string, lang string")
    texts = ["😀😀😀 🎉🎉", "———— “”„“ ………", "١٢٣٤٥ ६७८९", "12 !!", "", None, "été"]
    rows = language_id.languages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), language_id.fit(taught)).collect()
    answers = {r.doc_id: (r.lang_pred, r.score) for r in rows}
    assert all(answers[i] == ("und", 0.0) for i in range(6)) and answers[6][0] in ("xa", "xb")


def test_inner_products_are_exact_for_large_components(spark):
    schema, rng = "vec_id long, embedding array<double>", np.random.default_rng(9)
    vectors = np.concatenate([rng.normal(size=(300, 8)), rng.normal(size=(10, 8)) * 1e6])
    vectors[20:30] = vectors[3]  # ties
    whole = np.floor(256 * vectors).astype(np.int64)
    want = []
    for q in range(0, len(vectors), 50):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(len(vectors)), -scores)) if i != q][:5]
        want += [(q, rank + 1, int(i), int(scores[i])) for rank, i in enumerate(order)]
    got = inner_products.top_inner_products(spark.createDataFrame([(i, v) for i, v in enumerate(vectors.tolist())], schema))
    assert sorted(map(tuple, got.collect())) == want
    with pytest.raises(Exception, match="64 bits"):
        inner_products.top_inner_products(spark.createDataFrame([(0, [1e12]), (1, [1.0])], schema)).count()


def best_products(whole: np.ndarray, ids: list[int], k: int = 5) -> list[tuple]:
    """By comparing all pairs: query_id, rank, vec_id and score."""
    found = []
    for q in (i for i, name in enumerate(ids) if name % 50 == 0):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((ids, -scores)) if i != q][:k]
        found += [(ids[q], rank + 1, ids[i], int(scores[i])) for rank, i in enumerate(order)]
    return sorted(found)


def test_few_products_of_equally_long_vectors_are_ranked():
    vectors = np.random.default_rng(5).normal(size=(600, 32))
    whole = np.floor(256 * vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.int64)
    scorer = inner_products._Products(np.eye(32), 5)
    loaded = scorer.load(pa.table({"vec_id": range(600), "vector": pa.array([w.astype("<i8").tobytes() for w in whole], pa.binary())}))
    q, v, scores = scorer.pairs(loaded, loaded, np.full(600, -np.inf))
    assert (scores == (whole[q] * whole[v]).sum(axis=1)).all()
    found = {(a, b) for a, b in zip(q.tolist(), v.tolist())}
    assert {(a, b) for a, _, b, _ in best_products(whole, list(range(600)))} <= found
    assert len(found) < 10 * 600


def test_inner_products_of_equally_long_vectors_with_copies(spark):
    vectors = np.random.default_rng(6).normal(size=(1500, 16))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[200:500] = vectors[50]  # many ties
    vectors[700:720] = 0
    vectors[800:810, 9:] = 0
    table = [(i, v[:9] if 800 <= i < 810 else v) for i, v in enumerate(vectors.tolist())]
    odd = [(None, table[0][1]), (1500, None), (1550, []), (1600, [1.0, None]), (1650, [float("inf")]), table[50], table[51], (52, [9.0] * 16)]
    smallest = min(table[52][1], [9.0] * 16)
    whole = np.floor(256 * np.vstack([vectors[:52], [smallest], vectors[53:], np.zeros((1, 16))])).astype(np.int64)
    got = inner_products.top_inner_products(spark.createDataFrame(table + odd, "vec_id long, embedding array<double>"))
    assert sorted(map(tuple, got.collect())) == best_products(whole, [*range(1500), 1550])
    few = inner_products.top_inner_products(spark.createDataFrame(table[:3], "vec_id long, embedding array<double>"))
    assert sorted(map(tuple, few.collect())) == best_products(whole[:3], [0, 1, 2])


def test_both_texts_of_a_repeated_id_keep_their_links(spark):
    rng = random.Random(7)
    one, two = (" ".join(words(rng, 60)) for _ in range(2))
    made = [(5, one), (5, two), (7, one + " more"), (8, two + " more"), (9, " ".join(words(rng, 60)))]
    got = near_duplicates.near_duplicates(spark.createDataFrame(made, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.component_id) for r in got) == [(5, 5), (5, 5), (7, 5), (8, 5), (9, 9)]


def test_a_language_of_copies_is_learned(spark):
    made = [(i, "krt zug yyk rst", "xb") for i in range(3000)] + [(5000 + i, "aeio lumn ola", "xa") for i in range(2500)]
    model = language_id.fit(spark.createDataFrame(made, "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([(1, "zug krt"), (2, "ola aeio")], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in language_id.languages(asked, model).collect()} == {1: "xb", 2: "xa"}


def test_longer_documents_are_likelier_in_the_mix(spark):
    rng = random.Random(3)
    made = [(i, "w " * rng.choice([5, 50]), "ab"[i % 2], i, i) for i in range(4000)]
    out = mixing.mix_sources(spark.createDataFrame(made, "doc_id long, text string, source string, begin int, cut int"))
    assert {"begin", "cut"} < set(out.columns)
    sampled = out.filter("target < source_size").groupBy("size").agg(F.avg("copies").alias("taken")).collect()
    taken = {r["size"]: r.taken for r in sampled}
    assert 0 < taken[5] < taken[50] < 1


def test_identifiers_after_varying_words_are_found(spark):
    """The addresses and customer numbers are made up for the test."""
    rng = random.Random(2)
    vary = lambda: " ".join(words(rng, 3))
    made = [(i, f"{vary()} customer c{i}@mail.example {vary()}") for i in range(30)]
    numbers = ["AB-123456", "123.456.789-09", "12/345/67890", "AB123456", "9" * 60]
    made += [(100 + i, f"{vary()} customer ({n}), {vary()}") for i, n in enumerate(numbers)] + [(200, f"{vary()} total 123456 {vary()}")]
    table = spark.createDataFrame(made, "doc_id long, text string")
    texts = dict(made)
    got = {r.doc_id: [texts[r.doc_id][s.start:s.end] for s in r.spans if s.kind == "other"] for r in personal_data.personal_data(table).collect()}
    assert [got[100 + i] for i in range(len(numbers))] == [[n] for n in numbers] and got[200] == []


def test_contexts_of_a_long_text_take_linear_time():
    text = " ".join(f"at 10.0.{i % 250}.7 or A-{i:06d}" for i in range(60_000))
    begun = time.process_time()
    assert sum(1 for *_, known in personal_data.contexts(text, personal_data.fixed_formats(text)) if not known) > 60_000
    assert time.process_time() - begun < 20
