"""Runs of repeated words against a search of all periods."""

import random

import numpy as np

from tidewater.llm.periodic_runs import find_runs, periodic_runs, run_digests


def all_runs(words, min_words=6, min_repeats=4):
    n, out = len(words), []
    for p in range(1, n // 2 + 1):
        i = 0
        while i + p < n:
            start = i
            while i + p < n and words[i] == words[i + p]:
                i += 1
            length = i - start + p
            smallest = next((q for q in range(1, p) if all(words[start + x] == words[start + x + q] for x in range(length - q))), p)
            if i > start and length >= max(min_words, min_repeats * p) and smallest == p:
                out.append((start, length, p))
            i = max(i, start + 1) if i == start else i
    return sorted(out, key=lambda r: (r[0], r[2]))


def test_runs_equal_a_search_of_all_periods():
    r = random.Random(1)
    for _ in range(400):
        texts = []
        for _ in range(r.randrange(1, 6)):
            size, letters = r.randrange(80), r.choice([1, 2, 3, 5])
            text = [r.randrange(letters) for _ in range(size)]
            if size and r.random() < 0.5:
                at, period = r.randrange(size), r.randrange(1, 9)
                text = [text[at + (i - at) % min(period, size - at)] if i > at else text[i] for i in range(size)]
            texts.append(text)
        got = [tuple(map(int, x)) for x in find_runs([np.array(t, np.int64) for t in texts])]
        assert got == [(i, *x) for i, t in enumerate(texts) for x in all_runs(t)]


def test_texts_collapse_to_first_periods(spark):
    long = " ".join(f"w{i % 9}" for i in range(50_000))
    texts = ["x a b a b a b a b y", "go go go go go go", "No no no no no no", None, "", " \n ", long]
    rows = [(i, t, 3) for i, t in enumerate(texts)] + [(0, texts[0], 3), (None, "a a a a a a", 3)]
    df = spark.createDataFrame(rows, "doc_id long, text string, starts int")
    got = {r["doc_id"]: r for r in periodic_runs(df).collect()}
    assert [got[i]["collapsed"] for i in range(7)] == ["x a b y", "go", "No no no no no no", "", "", "", " ".join(f"w{i}" for i in range(9))]
    assert (got[0]["starts"], got[0]["lengths"], got[0]["periods"]) == ([1], [8], [2]) and got[None]["collapsed"] == "a"
    assert run_digests(df).count() == 9 and run_digests(df.limit(0)).count() == 0
    best = {r["doc_id"]: (r["n_runs"], r["start"], r["length"], r["period"], r["exponent_milli"]) for r in run_digests(df).collect()}
    assert best[0] == (1, 1, 8, 2, 4000) and best[3] == (0, None, None, None, None)
