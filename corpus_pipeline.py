"""Prepare a text corpus for training: filter, deduplicate, pseudonymise and pack it.

Each stage takes (spark, docs, tables_dir) and returns the documents it keeps, with the same
columns; the last returns the pieces of the packed sequences. Between stages the documents are
written to shared storage, so that a failure repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclewise.llm.jobs import METADATA_COLUMNS, pseudonym_key
from cyclewise.llm.packing import document_pieces, pack_pieces
from cyclewise.llm.pseudonyms import pseudonymise
from cyclewise.llm.quality import is_good, score_quality, train_quality
from cyclewise.llm.repeats import remove_repeats
from cyclewise.llm.scratch import materialise, use_small_batches
from cyclewise.llm.simhash import simhash_groups
from cyclewise.llm.tokens import default_tokenizer


def _with_text(docs: DataFrame, text, columns: list[str]) -> DataFrame:
    """Replace the text and the length that is stored beside it."""
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    use_small_batches(spark)
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = train_quality(docs, labels, METADATA_COLUMNS)
    scored = score_quality(docs, model, METADATA_COLUMNS, quality_col="_quality")
    return scored.where(is_good(F.col("_quality"))).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: the one with the smallest id.

    Ids may repeat or be null, so rows are told apart by a number of their own. It decides between
    equal ids, and a row without an id gives way to one that has an id.
    """
    use_small_batches(spark)
    # Written once, so that a row has the same number wherever the table is read.
    rows = materialise(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    groups = simhash_groups(rows, shingle_words=3, max_bits=2, id_col="_row").join(rows.select("_row", "doc_id"), "_row")
    rank = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row")
    firsts = groups.groupBy("component_id").agg(F.min(rank)["_row"].alias("_row"))
    return rows.join(firsts, "_row", "left_semi").select(docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 200 bytes that recur; documents of which nothing is left go."""
    use_small_batches(spark)
    rest = remove_repeats(docs, length=200)
    # A cut may fall inside a character; what remains of it reads as U+FFFD and is dropped.
    kept = F.col("kept").cast("string")
    whole = F.when(F.col("n_removed") == 0, kept).otherwise(F.replace(F.make_valid_utf8(kept), F.lit("\ufffd"), F.lit("")))
    return _with_text(rest.where("n_removed = 0 or n_removed < n_bytes"), whole, docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by pseudonyms."""
    changed = pseudonymise(docs, pseudonym_key(spark), count_col="_changed")
    return _with_text(changed, F.col("text"), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents' token ids into sequences of 1024."""
    use_small_batches(spark)
    return pack_pieces(document_pieces(docs, default_tokenizer("byte_bpe_50k.json"), capacity=1024), capacity=1024)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("SimHash near-dedup", drop_near_duplicates),
    ("suffix-array dedup", remove_repeated_passages),
    ("PII", replace_personal_data),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packed pieces."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
