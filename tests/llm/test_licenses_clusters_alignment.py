"""Licences, centroid clusters and token alignment against brute force on small tables."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from dimfold.llm import centroids, license_scan, queries, token_alignment

TEXTS = "doc_id long, text string, label string, words string, row string"


def write(spark, folder, name: str, rows: list, schema: str) -> str:
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up texts in several scripts, with odd white space, marks of both tokenizers and licences."""
    rng = random.Random(5)
    alphabet = ["a", "b ", " ", "  ", "\n", "\t", "é", "漢字", "🎉", "'s", "don't ", "x" * 9, "12", ".", ", ", " ", "　", "ſ", "the ", " İ", "́", "MIT ", "License", "K"]
    made = ["".join(rng.choices(alphabet, k=rng.randint(1, 60))) for _ in range(300)]
    made += ["the same words in two rows"] * 2
    made += [None, "", " ", "  ", "\n", "a ▁ b", "<s> <0x0A> <|endoftext|> x", "a\x00b", "aaaa " * 500, "=" * 3000, "no-spaces" * 400]
    made += ["Released under the MIT License.", "mit\nlicense MIT-LICENSE mit  license", "GNU General Public License, version 3; the Apache License",
             "general public", "mitlicense smit license", "1mit license", "MIT License", "License MIT", "mit license", "worK mit license",
             'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), '
             "to deal in the Software without limits",
             "Permission is hereby granted, free of any charge", "CC BY-NC 4.0"]
    return made


def test_license_labels_equal_brute_force(spark, texts, tmp_path_factory):
    root = write(spark, tmp_path_factory.mktemp("licenses"), "documents", [(i, t, "x", "y", "z") for i, t in enumerate(texts)], TEXTS)
    phrases = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}
    upper = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    got = {r.doc_id: r for r in queries.license_labels(spark, root).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(upper))
        places = [(k, label) for k in range(len(found)) for phrase, label in phrases.items() if tuple(found[k:k + len(phrase)]) == phrase]
        starts = [k for k, _ in places]
        r = got[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(found), len(places), min(starts, default=None), max(starts, default=None)), text
        assert r.base_labels == ",".join(sorted({label for _, label in places})) and set(r.base_labels.split(",")) - {""} <= set(r.labels.split(","))
        assert 0 <= r.score <= 1 and (r.score > 0) == bool(r.labels)
    assert [got[len(texts) - k].labels for k in (3, 2, 1)] == ["mit", "", "cc-by-nc"]
    assert 0.5 <= got[len(texts) - 3].score < 1  # its last word differs


def test_clusters_equal_brute_force(spark, tmp_path_factory):
    rng = np.random.default_rng(3)
    vectors = np.concatenate([rng.normal(size=(300, 64)) + 2 * rng.integers(0, 4, (300, 1)), np.repeat(rng.normal(size=(1, 64)), 40, axis=0)])
    odd = [(900, None), (901, [1.0] * 63), (902, [float("nan")] * 64), (903, [float("inf")] * 64), (904, [None] + [1.0] * 63), (0, vectors[0].tolist())]
    rows = [(i, v) for i, v in enumerate(vectors.tolist())] + odd
    root = write(spark, tmp_path_factory.mktemp("vectors"), "embeddings", rows, "vec_id long, embedding array<double>")
    kept = [(i, [int(np.floor(64 * x)) for x in v]) for i, v in rows if v and len(v) == 64 and None not in v and np.isfinite(v).all()]
    middle = [v for _, v in sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))[:16]]

    def assign():
        apart = [[sum((x - y) ** 2 for x, y in zip(v, c)) for c in middle] for _, v in kept]
        return [(d.index(min(d)), min(d)) for d in apart]

    for _ in range(3):
        members = defaultdict(list)
        for (_, v), (c, _) in zip(kept, assign()):
            members[c].append(v)
        middle = [[sum(x) // len(x) for x in zip(*members[c])] if members[c] else m for c, m in enumerate(middle)]
    final, inertia = assign(), Counter()
    for c, d in final:
        inertia[c] += d
    want = sorted((i, c, d, inertia[c], sum(inertia.values()), hashlib.sha256(",".join(map(str, middle[c])).encode()).hexdigest()) for (i, _), (c, d) in zip(kept, final))
    assert sorted(map(tuple, queries.vector_clusters(spark, root).collect())) == want


def test_clusters_of_few_no_and_too_large_vectors(spark):
    schema = "vec_id long, embedding array<double>"
    assert centroids.cluster(spark.createDataFrame([], schema)).assigned.count() == 0
    few = centroids.cluster(spark.createDataFrame([(i, [float(i)] * 64) for i in range(3)], schema))
    assert {r.distance for r in few.assigned.collect()} == {0} and len(few.centroids) == 3
    with pytest.raises(Exception, match="64 bits"):
        centroids.cluster(spark.createDataFrame([(1, [1e9] * 64)], schema)).assigned.count()


@pytest.mark.parametrize("work", [1, 2, 3, 7, 1000])
def test_pieces_of_a_merge_give_the_same_groups(work):
    rng = np.random.default_rng(work)
    for _ in range(100):
        n = int(rng.integers(1, 60))
        a, b = (np.append(np.flatnonzero(rng.random(n) < p), n) for p in rng.random(2))
        shared = np.intersect1d(a, b)
        of_a, of_b = token_alignment.groups(a, b, work)
        assert of_a.tolist() == np.searchsorted(shared, a).tolist() and of_b.tolist() == np.searchsorted(shared, b).tolist()


def test_aligned_tokens_equal_brute_force(spark, texts, tmp_path_factory, monkeypatch):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_alignment, "BLOCK", 4000)
    root = write(spark, tmp_path_factory.mktemp("tokens"), "documents", [(i, t, "x", "y", "z") for i, t in enumerate(texts)], TEXTS)
    a = Tokenizer.from_file(queries.tokenizer_path(queries.BYTE_LEVEL))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=queries.tokenizer_path(queries.PIECES))
    values, names = token_alignment.byte_values(), {i: t for t, i in a.get_vocab().items()}
    made, documents = [], Counter()
    for text in texts:
        ids_a = a.encode(" " + (text or ""), add_special_tokens=False).ids
        ids_b = b.encode(text or "")
        bytes_a = [bytes(values[c] for c in names[i]) for i in ids_a]
        bytes_b = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode() for p in map(b.id_to_piece, ids_b)]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            made.append(None)
            continue
        ends = [np.cumsum(list(map(len, x))).tolist() for x in (bytes_a, bytes_b)]
        shared = sorted(set(ends[0]) & set(ends[1]))
        groups = [([i for i, e in zip(ids_a, ends[0]) if low < e <= high], [i for i, e in zip(ids_b, ends[1]) if low < e <= high])
                  for low, high in zip([0, *shared], shared)]
        links = Counter((x, y) for left, right in groups for x in left for y in right)
        documents.update(links.keys())
        made.append((ids_a, ids_b, groups, links))
    best = defaultdict(int)
    for (x, _), n in documents.items():
        best[x] = max(best[x], n)
    got = {r.doc_id: tuple(r)[1:] for r in queries.aligned_tokens(spark, root).collect()}
    assert len(got) == len(texts) and sum(m is None for m in made) < 20
    for i, m in enumerate(made):
        if m is None:
            assert got[i] == (0, 0, 0, 0, 0, 0, ""), texts[i]
            continue
        ids_a, ids_b, groups, links = m
        written = ";".join(",".join(map(str, left)) + "|" + ",".join(map(str, right)) for left, right in groups)
        assert got[i] == (len(ids_a), len(ids_b), len(groups), sum(links.values()), sum(n for p, n in links.items() if documents[p] == best[p[0]]),
                          sum(n * documents[p] for p, n in links.items()), hashlib.sha256(written.encode()).hexdigest()), texts[i]


def test_empty_tables(spark, tmp_path_factory):
    root = write(spark, tmp_path_factory.mktemp("empty"), "documents", [], TEXTS)
    assert queries.license_labels(spark, root).count() == 0 and queries.aligned_tokens(spark, root).count() == 0
