"""Importance resampling against a plain Python version, on texts made up for these tests."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from cyclewise.llm.resampling import hashed_ngrams, resample

rng = random.Random(3)
WORDS = "river stone Quiet market übung seven BRIGHT carry é́ 字 window2 field".split()
TEXTS = [" ".join(rng.choices(WORDS, k=rng.choice([3, 19, 20, 60]))) for _ in range(80)]
TEXTS += [None, "", " ,;\x00\n", TEXTS[0], TEXTS[0], "river " * 50_000]
TARGET = ["seven bright rivers carry", "market, market!", None, ""]


def ngrams(text, longest):
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    runs = [" ".join(words[k : k + n]) for n in range(1, longest + 1) for k in range(len(words) - n + 1)]
    return [crc32(r.encode()) % 500 for r in runs], len(words)


def expected(docs, target, longest, percent):
    features = {i: ngrams(t, longest) for i, t in docs}
    corpus, wanted = Counter(b for f, _ in features.values() for b in f), Counter(b for t in target for b in ngrams(t, longest)[0])
    s, t = corpus.total() + 500, wanted.total() + 500
    rows = []
    for i, (buckets, words) in features.items():
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * s / ((corpus[b] + 1) * t))) for b in buckets)
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        rows.append((i, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), words))
    able = sorted((r for r in rows if r[4] >= 20), key=lambda r: (-r[3], r[0]))
    ranks = {r[0]: k + 1 for k, r in enumerate(able[: percent * len(able) // 100])}
    return {(*r[:4], ranks.get(r[0])) for r in rows}


@pytest.mark.parametrize("longest, percent", [(1, 10), (3, 45), (2, 100)])
def test_resampling_equals_plain_python(spark, longest, percent):
    rows = [(k, t, "x") for k, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, weight string").repartition(5)
    target = spark.createDataFrame([(t,) for t in TARGET], "text string")
    found = resample(docs, target, percent, longest, buckets=500)
    assert {tuple(r) for r in found.collect()} == expected([r[:2] for r in rows], TARGET, longest, percent)


def test_runs_of_words_stay_within_a_text():
    hashes, owners, words = hashed_ngrams(["a b", "", "c", "d e"], 2, 2**32)
    assert sorted(zip(owners.tolist(), hashes.tolist())) == sorted(
        (k, crc32(w)) for k, w in [(0, b"a"), (0, b"b"), (0, b"a b"), (2, b"c"), (3, b"d"), (3, b"e"), (3, b"d e")]
    )
    assert words.tolist() == [2, 0, 1, 2]


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    text = " ".join(WORDS * 3)
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (None, None)], "doc_id long, text string")
    found = resample(docs, docs.where("false"), percent=100).collect()
    assert sorted(r.rank for r in found if r.rank) == [1, 2, 3] and len(found) == 4
    assert resample(docs.where("false"), docs).count() == 0
