"""Periodic runs, vector codes and benchmark passages against plain versions."""

import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardflow.llm.codes import decode_vectors, encode_vectors, fit_codebooks
from wardflow.llm.contamination import find_contamination
from wardflow.llm.repeats import find_runs, periodic_runs

ITEM_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _plain_runs(words, exponent, least):
    out = []
    for p in range(1, len(words) // exponent + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            stretch = words[i:j + p]
            smaller = any(stretch[q:] == stretch[:-q] for q in range(1, p))
            if j > i and len(stretch) >= max(least, exponent * p) and not smaller:
                out.append((i, j + p, p))
            i = max(j, i + 1)
    return sorted(out, key=lambda r: (r[0], r[2]))


def test_runs_equal_comparing_all_distances():
    random.seed(5)
    hashes = np.random.default_rng(2).integers(1, 2 ** 64, 9, np.uint64)
    for _ in range(600):
        texts = []
        for _ in range(random.randint(1, 4)):  # few different words, phrases repeated at random
            words = []
            while len(words) < random.randint(0, 80):
                words += [random.randrange(random.choice([1, 2, 3])) for _ in range(random.randint(1, 9))] * random.randint(1, 7)
            texts.append(words)
        exponent, least = random.choice([2, 3, 4]), random.choice([2, 6])
        bounds = np.concatenate([[0], np.cumsum([len(w) for w in texts])]).astype(int)
        found = find_runs(hashes[np.array(sum(texts, []), int)], bounds, exponent, least)
        assert [tuple(r) for r in found.tolist()] == [
            (a + at, b + at, p) for at, w in zip(bounds.tolist(), texts) for a, b, p in _plain_runs(w, exponent, least)]


def test_collapsed_texts_keep_the_first_period(spark):
    long = " ".join(f"w{i}" for i in range(300_000)) + " x y" * 200_000  # read in several pieces
    texts = ["so  it it it it it it\tgoes", "a b a b a b a b a", None, "", " \n ", "ü ü ü ü ü ü", long]
    rows = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, "a", 1), (None, "a", 1)],
                                 "doc_id int, text string, runs int")
    out = {r["doc_id"]: r for r in periodic_runs(rows).collect()}
    assert [out[i]["collapsed"] for i in range(6)] == ["so it goes", "a b", "", "", "", "ü"]
    assert out[6]["collapsed"] == long[:long.index(" x y") + 4]
    assert [tuple(r) for i in range(7) for r in out[i]["runs"]] == [(1, 6, 1), (0, 9, 2), (0, 6, 1), (300_000, 400_000, 2)]
    assert periodic_runs(rows).count() == 9 and periodic_runs(rows.limit(0)).count() == 0


@pytest.mark.parametrize("shortest", [1, 4, 12])
def test_passages_equal_comparing_all_windows(spark, odd, shortest):
    random.seed(shortest)
    some = lambda n: [random.choice("abcdefgh") for _ in range(n)]
    items = [some(random.randint(shortest, 30)) for _ in range(12)]
    items += [["Z", "9", "É"] * 6, items[0]]
    documents = []
    for _ in range(60):
        words = []
        for _ in range(random.randint(0, 5)):
            item = random.choice(items)
            at = random.randrange(len(item))
            words += some(random.randint(0, 12)) + item[at:at + random.randint(1, 30)]
        documents.append((" ," if random.random() < 0.5 else " ").join(words).upper().replace("É", random.choice("Éé")))
    low = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    read = lambda text: ITEM_WORD.findall((text or "").translate(low))
    known = {}
    for i, item in enumerate(items):
        words = read(" ".join(item))
        width = min(10, len(words))
        for at in range(len(words) - width + 1):
            known.setdefault(tuple(words[at:at + width]), set()).add(str(i))
    want = []
    for i, text in enumerate(documents):
        words, hit, of = read(text), set(), set()
        for width in {len(k) for k in known}:
            for at in range(len(words) - width + 1):
                if tuple(words[at:at + width]) in known:
                    hit |= set(range(at, at + width))
                    of |= known[tuple(words[at:at + width])]
        want.append((i, len(words), hit, sorted(of)))
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(99, None), (98, "")], "item_id int, text string")
    out = find_contamination(spark.createDataFrame(list(enumerate(documents)), "doc_id int, text string"), table).collect()
    assert sorted((r["doc_id"], r["n_words"], {w for s in r["spans"] for w in range(s["start"], s["end"])}, r["items"])
                  for r in out) == want
    assert all(a["end"] < b["start"] for r in out for a, b in zip(r["spans"], r["spans"][1:]))


def test_passages_of_odd_rows(spark, odd):
    item = "one two three four five six"
    items = spark.createDataFrame([(1, item), (1, item), (None, item), (2, None)], "item_id int, text string")
    out = find_contamination(odd, items).collect()
    assert len(out) == odd.count()
    assert sorted(r["doc_id"] for r in out if r["spans"]) == [1, 2] and all(r["items"] in ([], ["1"]) for r in out)
    assert not any(r["spans"] for r in find_contamination(odd, items.limit(0)).collect())
    assert find_contamination(odd.limit(0), items).count() == 0


@pytest.mark.parametrize("length", [32, 37, 160])
def test_codes_equal_plain_quantisation(spark, length):
    rng = np.random.default_rng(length)
    x = rng.normal(size=(400, length)).round(1)
    x[50:80] = x[0]  # ties and repeated vectors
    width = math.ceil(length / 8)
    whole = np.pad(np.floor(x * 256).astype(int), ((0, 0), (0, 8 * width - length))).reshape(400, 8, width)
    books = whole[:16].transpose(1, 0, 2).copy()
    nearest = lambda: ((whole[:, :, None] - books) ** 2).sum(axis=3)
    for _ in range(2):
        of = nearest().argmin(axis=2)
        for p in range(8):
            for k in range(16):
                if (of[:, p] == k).any():
                    books[p, k] = whole[of[:, p] == k, p].sum(axis=0) // (of[:, p] == k).sum()
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = fit_codebooks(rows.repartition(5), n_parts=8, n_entries=16)
    assert (found == books).all()
    out = sorted(decode_vectors(encode_vectors(rows, found), found).collect())
    of = nearest().argmin(axis=2)
    assert [r["code"] for r in out] == ["".join("%02x" % k for k in c) for c in of]
    assert [r["error"] for r in out] == nearest().min(axis=2).sum(axis=1).tolist()
    assert out[7]["vector"] == (books[np.arange(8), of[7]].ravel() / 256).tolist()


def test_codes_of_odd_vectors(spark):
    rows = [(1, [0.5, -0.5], "a"), (1, [0.5, -0.5], "a"), (None, [0.0, 0.25], None), (2, None, "b"), (3, [], "b"), (4, [1.0], "b"),
            (5, [None, 1.0], "b"), (6, [float("nan"), 1.0], "b"), (7, [1.0, float("-inf")], "b"), (8, [1e30, 0.0], "b")]
    table = spark.createDataFrame(rows, "vec_id int, embedding array<double>, code string")
    books = fit_codebooks(table, n_parts=2)
    out = encode_vectors(table, books).collect()
    assert sorted((r["vec_id"] or 0, r["error"]) for r in out) == [(0, 0), (1, 0), (1, 0)]
    empty = table.limit(0)
    assert encode_vectors(empty, fit_codebooks(empty)).count() == 0
