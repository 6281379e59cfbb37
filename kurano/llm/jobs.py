"""The jobs: each reads whole tables of one folder and returns one row per
document, conversation piece or match, with digests of what its operator made.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kurano.llm import (
    decontamination,
    language_model,
    lexical,
    near_duplicates,
    packing,
    pii,
    quality,
    repeats,
    sharding,
    toxicity,
    vectors,
)
from kurano.llm.members import in_bitmaps
from kurano.session import work_area
from kurano.sources.tables import read_table

SHARDS = 8
SHUFFLE_KEY = 20240229
TOXIC_FROM = 0.3
DROP_TOXIC_FROM = 0.5
#: Set KURANO_PSEUDONYM_KEY to a secret of your own; this one is public.
PUBLIC_KEY = "not a secret: set your own"


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def pseudonym_key() -> bytes:
    return os.environ.get("KURANO_PSEUDONYM_KEY", PUBLIC_KEY).encode()


def small_batches(spark: SparkSession) -> None:
    """Python workers live on from stage to stage and keep the memory of their largest
    batch, so the stages of a corpus build take a thousand texts at a time."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


def _fold(parts: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % parts


def link_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are copies of one another, give or take a few words? Linked
    are documents that share 85 % of their four-word sequences."""
    return near_duplicates.near_duplicates(read_table(spark, tables_dir, "documents"), n=4, percent=85)


def score_language_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely is each document under a language model of the others? A seventh
    of the documents is held out, to compare models on text they have not seen."""
    scored = language_model.score_texts(read_table(spark, tables_dir, "documents"), _fold(7) == 2)
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def classify_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents read like the trusted ones of their language?"""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    return quality.classify_quality(docs, read_table(spark, tables_dir, "labels").where("quality = 1"))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely is each document toxic? A quarter of the documents teaches
    nothing, so that the scores can be measured on it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(_fold(4) == 2, F.lit(False))
    model = toxicity.train(docs.where(~held_out), read_table(spark, tables_dir, "labels"))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others, exactly."""
    table = vectors.quantise(read_table(spark, tables_dir, "embeddings"), "vec_id", "embedding", 64)
    return vectors.top_k(table, "vec_id % 20 = 0", 20)


def pseudonymise_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with personal numbers, dates and addresses replaced."""
    return pii.pseudonymise(read_table(spark, tables_dir, "documents"), pseudonym_key())


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold ten words in a row of a test item, and of which items?"""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontamination.find_passages(docs, read_table(spark, tables_dir, "benchmark"), window=10)
    ids = F.array_join(F.array_sort(F.transform("_found.items", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id", "_found.n_words", "_found.n_hit", F.size("_found.items").cast("long").alias("n_items"),
        F.sha2(ids, 256).alias("items_sha256"), (F.col("_found.n_hit") > 0).alias("contaminated"),
    )


def rank_documents_for_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which 20 documents match the words of each test item best?"""
    return lexical.rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is left without what an earlier one says in the same 50 bytes?"""
    found = repeats.remove_repeats(read_table(spark, tables_dir, "documents"), length=50)
    return found.select(
        "doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which shard and slot does each document take in the training shuffle?
    Shards hold equal numbers of rows, give or take one."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    order = [F.col(c).asc_nulls_first() for c in ("doc_id", "text_crc32", "size")]
    placed = sharding.shuffle_into_shards(rows, order, SHARDS, SHUFFLE_KEY)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def pack_training_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In which 1,024-token sequence does each piece of each document lie?"""
    pieces = packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
        "loss_tokens",
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic."""
    small_batches(spark)
    model = toxicity.train(docs, read_table(spark, tables_dir, "labels"))
    return docs.where(toxicity.toxicity(docs, model) < DROP_TOXIC_FROM)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first row of each group of near copies (five-word sequences, similarity
    0.8 or more), whatever its doc_id. Texts without words are no copies of each other."""
    small_batches(spark)
    # written once: another read may split the files otherwise and number the rows anew
    path = f"{work_area(spark, 'numbered')}/documents"
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    numbered = spark.read.parquet(path)
    groups = near_duplicates.near_duplicates(numbered.select(F.col("_row").alias("doc_id"), "text"), n=5, percent=80)
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("id"))
    return in_bitmaps(numbered, F.col("_row"), first).select(*docs.columns)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages of ten words or more that test items hold."""
    small_batches(spark)
    return decontamination.remove_passages(docs, read_table(spark, tables_dir, "benchmark"))


def pseudonymise_personal_values(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with personal numbers, dates and addresses replaced."""
    small_batches(spark)
    return pii.pseudonymise(docs, pseudonym_key())


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' token ids, packed into sequences of 1,024."""
    small_batches(spark)
    return packing.pack_documents(docs, tokenizer_file(), remember=False)
