"""Jobs over a folder of tables: each applies one operator to its whole table."""

from __future__ import annotations

import secrets
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclewise.llm.credentials import KINDS, find_credentials, written_spans
from cyclewise.llm.packing import document_pieces, pack_pieces
from cyclewise.llm.pieces import decode_pieces, encode_pieces
from cyclewise.llm.planes import read_token_ids, write_token_ids
from cyclewise.llm.pseudonyms import pseudonymise
from cyclewise.llm.quality import is_good, score_quality, train_quality
from cyclewise.llm.repeats import remove_repeats
from cyclewise.llm.resampling import resample
from cyclewise.llm.simhash import simhash_groups
from cyclewise.llm.tokens import default_tokenizer
from cyclewise.llm.vectors import near_duplicate_vectors, top_products, usable
from cyclewise.llm.webpages import extract_main_text
from cyclewise.sinks.store import checkpoint_root

METADATA_COLUMNS = ["lang", "source", "n_chars"]
# The setting that holds the key of pseudonyms.
PSEUDONYM_KEY = "spark.cyclewise.pseudonym.key"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints are linked at two or fewer bits."""
    return simhash_groups(_table(spark, tables_dir, "documents"), shingle_words=3, max_bits=2)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1024 tokens."""
    docs = _table(spark, tables_dir, "documents")
    pieces = document_pieces(docs, default_tokenizer("byte_bpe_50k.json"), capacity=1024, end_id=2)
    return pack_pieces(
        pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), capacity=1024
    )


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' token ids as byte planes, read the files back, and sum them up."""
    path = f"{checkpoint_root(spark)}/token-ids-{uuid.uuid4().hex}"
    write_token_ids(_table(spark, tables_dir, "documents"), path, default_tokenizer("byte_bpe_50k.json"), end_id=2)
    return read_token_ids(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text they decode to."""
    model = default_tokenizer("piece_bpe_32k.model")
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    rows = decode_pieces(encode_pieces(docs, model), model)
    return rows.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document once passages of 200 bytes that recur anywhere are removed."""
    rest = remove_repeats(_table(spark, tables_dir, "documents").select("doc_id", "text"), length=200)
    return rest.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def pseudonym_key(spark: SparkSession) -> str:
    """The key in ``spark.cyclewise.pseudonym.key``, or a random one for this run alone.

    Keep a key of your own secret and unchanged for as long as pseudonyms must stay linked.
    """
    return spark.conf.get(PSEUDONYM_KEY, None) or secrets.token_hex(32)


def pseudonymised_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with personal data replaced by pseudonyms."""
    return pseudonymise(_table(spark, tables_dir, "documents"), pseudonym_key(spark))


def document_credentials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: counts by known form, and where all of them lie."""
    found = find_credentials(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    known = F.filter("spans", lambda s: s["kind"] != KINDS.index("random"))

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    counts = [number(kind) for kind in KINDS]
    return found.select(
        "doc_id", *counts[:3], F.sha2(written_spans(known), 256).alias("base_sha256"),
        written_spans(F.col("spans")).alias("spans"), counts[3],
    )


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings of the same label with a cosine of 0.98 or more."""
    return near_duplicate_vectors(_table(spark, tables_dir, "embeddings"), min_cosine=0.98)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten highest integer inner products of every hundredth embedding with all others."""
    rows = _table(spark, tables_dir, "embeddings").where(usable(F.col("embedding")))
    whole = rows.select(
        F.col("vec_id").cast("long").alias("id"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024)).alias("vector"),
    )
    return top_products(whole.where("id % 100 = 0"), whole, k=10).withColumnRenamed("id", "vec_id")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability of being good, and whether to keep it."""
    docs, labels = (_table(spark, tables_dir, name) for name in ("documents", "labels"))
    model = train_quality(docs, labels, METADATA_COLUMNS)
    scored = score_quality(docs, model, METADATA_COLUMNS)
    return scored.select("doc_id", "quality", is_good(F.col("quality")).alias("kept"))


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words resemble the benchmark's."""
    docs, target = (_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return resample(docs, target, percent=10)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(_table(spark, tables_dir, "pages"))
