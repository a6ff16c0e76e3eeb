"""Text operators against plain Python versions, on rows made up for these tests."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cyclewise.llm import repeats
from cyclewise.llm.credentials import find_credentials, written_spans
from cyclewise.llm.jobs import pseudonym_key
from cyclewise.llm.packing import document_pieces, pack_pieces
from cyclewise.llm.pieces import PieceModel, decode_pieces, encode_pieces
from cyclewise.llm.planes import from_planes, read_token_ids, to_planes, write_token_ids
from cyclewise.llm.pseudonyms import permute, pseudonymise
from cyclewise.llm.quality import is_good, metadata_features, score_quality, train_quality
from cyclewise.llm.repeats import remove_repeats
from cyclewise.llm.simhash import simhash_groups

TOKENIZERS = os.environ["TOKENIZER_DIR"]
BPE = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
PIECES = os.path.join(TOKENIZERS, "piece_bpe_32k.model")

WORDS = "river stone quiet market under seven bright carry window field".split()
rng = random.Random(11)
LONG = " ".join(rng.choice(WORDS) + str(rng.randrange(50)) for _ in range(3000))
# Null and empty texts, repeated rows, ties, control characters, and one very long text.
TEXTS = [None, "", " ", "one", "one two", LONG, LONG, LONG[:5000] + " changed " + LONG[5000:], "é́ \U0001f600  x\n\ty ▁"]
ROWS = [(k, t, "x") for k, t in enumerate(TEXTS)] + [(3, "one", "x"), (None, "no id", None)]


@pytest.fixture(scope="module")
def docs(spark):
    # Other columns carry names that the operators use themselves.
    return spark.createDataFrame(ROWS, "doc_id long, text string, ids string").withColumn("fingerprint", F.lit(1))


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def test_simhash_groups_link_copies_and_near_copies(docs, empty):
    found = {(r.doc_id, r.fingerprint): r.component_id for r in simhash_groups(docs).collect()}
    groups = {i: c for (i, _), c in found.items()}
    assert groups[0] == groups[1] == groups[2] == 0  # no words: fingerprint zero
    assert groups[5] == groups[6] == 5
    assert groups[3] == 3 and groups[4] == 4
    assert simhash_groups(docs).count() == len(ROWS)
    assert simhash_groups(empty).count() == 0


def test_packing_covers_every_document_without_gaps(docs, empty):
    from tokenizers import Tokenizer

    pieces = pack_pieces(document_pieces(docs.where("doc_id is not null").dropDuplicates(["doc_id"]), BPE, 128), 128)
    rows = pieces.collect()
    ids = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(ids.setdefault(r.doc_id, [])) and r.length <= 128
        ids[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    library = Tokenizer.from_file(BPE)
    assert ids == {k: library.encode(t or "", add_special_tokens=False).ids + [2] for k, t in enumerate(TEXTS)}
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 128
    assert len(filled) <= sum(map(len, ids.values())) / 128 * 1.02 + 1
    assert pack_pieces(document_pieces(empty, BPE)).count() == 0


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_token_files_round_trip(spark, docs, tmp_path, plane_bits):
    ids = np.random.default_rng(1).integers(0, 2**32, 9000, np.uint32)
    assert (from_planes(to_planes(ids, plane_bits), len(ids), plane_bits) == ids).all()
    write_token_ids(docs, str(tmp_path / "ids"), BPE, plane_bits=plane_bits, chunk_ids=100)
    rows = sorted(read_token_ids(spark, str(tmp_path / "ids")).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, 0, 1, 2, 3, 3, 4, 5, 6, 7, 8]
    assert [r.start for r in rows] == [0, *np.cumsum([r.n_tokens for r in rows])[:-1]]
    assert all(len(r.ids) == 4 * r.n_tokens for r in rows)


def test_pieces_equal_the_library(spark, docs, empty):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=PIECES)
    noise = ["".join(rng.choice(" ▁ abcdeé日\U0001f600\n<0x41>") for _ in range(60)) for _ in range(300)]
    more = spark.createDataFrame(list(enumerate(noise, 100)), "doc_id long, text string")
    for table in (docs.select("doc_id", "text"), more):
        rows = decode_pieces(encode_pieces(table.withColumn("again", F.col("text")), PIECES), PIECES).collect()
        for r in rows:
            want = library.encode(r.again or "")
            assert (r.ids, r.decoded) == (want, library.decode(want))
    assert encode_pieces(empty, PIECES).count() == 0


def _without_repeats(texts, length=200):
    raw = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + length] for t in raw for i in range(len(t) - length + 1))
    for t in raw:
        covered = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                covered[i : i + length] = b"\1" * length
        yield bytes(c for c, hit in zip(t, covered) if not hit), len(re.findall(b"\1+", bytes(covered)))


def test_pieces_of_very_long_words_equal_the_library():
    model, library = PieceModel(PIECES), SentencePieceProcessor(model_file=PIECES)
    draw = random.Random(3)
    letters = "etaoinshrdlu"
    words = ["a" * 200_001, "ab" * 100_000, "=" * 99_999, "".join(draw.choices(letters, k=200_000)),
             "".join(draw.choices("the quick brown fox".split(), k=50_000)), "\u4e00\u4eba\u5927" * 60_000]
    words += ["".join(draw.choices(letters[:k], k=draw.randrange(1, 60))) for k in range(1, 12) for _ in range(300)]
    ids, counts = model.encode_words(["\u2581" + w for w in words])
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == library.encode(words)


def test_repeated_passages_equal_brute_force(spark, empty):
    base = LONG[:3000]
    texts = [None, "", "ab" * 300, base, base[100:299], base[100:300], "é" * 150 + base[400:900] + "!" + base[901:1200]]
    texts += ["|".join(base[j : j + rng.randint(150, 260)] for j in rng.sample(range(2700), 5)) for _ in range(60)]
    table = spark.createDataFrame(list(enumerate(texts)), "kept long, text string").withColumnRenamed("kept", "doc_id")
    rows = sorted(remove_repeats(table).collect(), key=lambda r: r.doc_id)
    assert [(bytes(r.kept), r.n_spans) for r in rows] == list(_without_repeats(texts))
    assert all(r.n_removed == r.n_bytes - len(r.kept) for r in rows)
    assert remove_repeats(empty).count() == 0


def test_a_passage_in_very_many_texts_is_dealt_over_several_lists(spark, monkeypatch):
    monkeypatch.setattr(repeats, "LISTED", 5)
    # Made-up members: one text occurs 200 times, another once in the same bucket, a third twice in its own.
    rows = [(k, 7, 1, 1, 201) for k in range(200)] + [(200, 7, 1, 2, 201), (201, 7, 2, 3, 2), (202, 7, 2, 3, 2)]
    lists = repeats._listed(spark.createDataFrame(rows, "key long, place long, bucket long, whole long, n long")).collect()
    members = {w: [[m.key for m in r.members] for r in lists if r.whole == w] for w in (1, 2, 3)}
    assert len(members[1]) > 20 and max(map(len, members[1])) < 20
    assert sorted(sum(members[1], [])) == list(range(200)) and members[2] == [[200]] and sorted(members[3][0]) == [201, 202]

    texts = [f"{k} " * (k % 7) + LONG[:400] + f" {k}" * 40 for k in range(60)] + [LONG[50:400] + "!" + LONG[700:900]]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = remove_repeats(table).orderBy("doc_id").collect()
    assert [(bytes(r.kept), r.n_spans) for r in kept] == list(_without_repeats(texts))


def test_pseudonyms_keep_format_and_links(spark, docs, empty):
    # Made-up personal data.
    texts = ["a card 4111 1111 1111 1111 b", "4111111111111111", "+1 (212) 555-0147", "212-555-0147", "on 1987-05-23", "x 2023-02-30", "jo.doe7@mail.example.com", '{"born":"1987-05-23T00:00:00"}']
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = [r.text for r in pseudonymise(table, "key").orderBy("doc_id").collect()]
    digits = [re.sub(r"\D", "", t) for t in out]
    assert digits[0] == digits[1] != "4111111111111111" and digits[2][1:] == digits[3]
    assert sum(int(c) if k % 2 == 0 else (2 * int(c) - 9 * (c > "4")) for k, c in enumerate(reversed(digits[0]))) % 10 == 0
    assert re.fullmatch(r"on \d{4}-\d\d-\d\d", out[4]) and out[4] != texts[4] and out[5] == texts[5]
    assert out[6].endswith("@mail.example.com") and out[6] != texts[6]
    assert out[7] == texts[7].replace("1987-05-23", out[4][3:])
    numbers = spark.range(1000).select(permute(F.format_string("%03d", "id"), "key").alias("p"))
    assert numbers.distinct().count() == 1000
    untouched = pseudonymise(docs.where("doc_id < 5"), "key").collect()
    assert sorted(str(r.text) for r in untouched) == sorted([*map(str, TEXTS[:5]), "one"])
    assert pseudonymise(empty, "key").count() == 0


def test_card_numbers_stay_linked_beside_other_numbers(spark):
    # Made-up orders with well-known test cards.
    card, long = "4111111111111111", "6212345678901233124"
    grouped = "4111 1111 1111 1111"
    around = ["{}", "{} 12/27", "{} 123", "2 {}", "{}-123", "{}-12/27", "2-{}", "{} 1227", "2024 {}", "{} {}"]
    texts = [a.replace("{}", c) for c in (card, grouped, grouped.replace(" ", "-")) for a in around]
    whole = [long, "6212 3456 7890 1233 124", "378282246310005", "3782 822463 10005", "3782-8224-6310-005"]
    table = spark.createDataFrame(list(enumerate(texts + whole)), "n int, text string")
    out = [r.text for r in pseudonymise(table, "key").orderBy("n").collect()]
    new = out[0]
    assert new != card and len(new) == 16
    spaced = " ".join(new[k : k + 4] for k in range(0, 16, 4))
    assert out[: len(texts)] == [a.replace("{}", c) for c in (new, spaced, spaced.replace(" ", "-")) for a in around]
    digits = [re.sub("[ -]", "", t) for t in out[len(texts) :]]
    assert digits[0] == digits[1] != long and digits[2] == digits[3] == digits[4] != whole[2]


def test_credentials_by_form_and_by_randomness(spark, docs, empty):
    # Made-up credentials.
    keys = ["".join(rng.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789") for _ in range(40)) for _ in range(50)]
    words = ["the " + "".join(rng.choice(["tion", "ing", "able", "str"]) for _ in range(9)) for _ in range(50)]
    known = "\U0001f600 Password = 'abcdef' token: short AKIA" + "A1" * 8 + " " + "0a" * 12
    table = spark.createDataFrame([(k, t) for k, t in enumerate([known, *keys, *words])], "doc_id long, text string")
    rows = {r.doc_id: r.s for r in find_credentials(table).select("doc_id", written_spans(F.col("spans")).alias("s")).collect()}
    assert rows[0] == "assign:2:20,access:35:55,hex:56:80"
    assert sum(rows[k].startswith("random:0:40") for k in range(1, 51)) >= 40
    assert not any(rows[k] for k in range(51, 101))
    assert find_credentials(docs).count() == len(ROWS) and find_credentials(empty).count() == 0


def test_quality_on_documents_it_has_not_seen(spark, empty):
    def text(good):
        words = [rng.choice(WORDS) for _ in range(60)]
        return " ".join(words) if good else "!! ".join(words).upper()

    rows = [(k, text(k % 4), f"s{k % 3}", k % 4 > 0) for k in range(900)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, good boolean")
    labels = table.where("doc_id < 300").select("doc_id", F.col("good").cast("int").alias("quality"))
    scored = score_quality(table, train_quality(table.drop("good"), labels, ["source"]), ["source"])
    assert scored.where("doc_id >= 300").where(is_good(F.col("quality")) == F.col("good")).count() >= 590
    assert train_quality(table, labels.where("false"), ["source"]) is None
    assert score_quality(table, None, ["source"]).where(is_good(F.col("quality"))).count() == 900
    assert score_quality(empty, None, ["ids"]).count() == 0


def test_quality_learns_from_rare_sources_in_a_large_corpus(spark):
    good, bad = " ".join(WORDS * 6), "!! ".join(WORDS * 6).upper()
    table = spark.range(9000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 4 > 0, good).otherwise(bad).alias("text"), F.lit("common").alias("source")
    )
    labels = table.where("doc_id < 300").select("doc_id", (F.col("doc_id") % 4 > 0).cast("int").alias("quality"))
    # The last ones in the order in which documents are drawn.
    rare = [r.doc_id for r in table.where("doc_id >= 300").orderBy(F.xxhash64("doc_id").desc()).limit(3).collect()]
    table = table.withColumn("source", F.when(F.col("doc_id").isin(rare), "rare").otherwise(F.col("source")))
    model = train_quality(table, labels, ["source"])
    assert model.metadata.weights[metadata_features(["rare"]).argmax()] != 0


def test_a_million_spaces_are_tokenised(spark):
    from tokenizers import Tokenizer

    texts = [" " * 1_000_000 + "a", "\n" * 1_000_000 + "a"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = document_pieces(docs, BPE).orderBy("doc_id", "piece").collect()
    library = Tokenizer.from_file(BPE)
    for k, text in enumerate(texts):
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in pieces if r.doc_id == k]).tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids + [2]


def test_only_numbers_that_pass_their_check_change(spark):
    # Made-up numbers and an address with very many labels.
    texts = ["at 1700000000000 ms", "order 4111111111111112", "x@a" + ".b" * 50_000]
    out = pseudonymise(spark.createDataFrame(list(enumerate(texts)), "n int, text string"), "key").orderBy("n").collect()
    assert [r.text for r in out[:2]] == texts[:2]
    assert out[2].text != texts[2] and out[2].text.endswith(texts[2][1:])


def test_without_a_key_every_run_has_its_own_pseudonyms(spark):
    assert pseudonym_key(spark) != pseudonym_key(spark)
