"""Prepare a corpus for training: known languages, no near copies, no repeated passages, packed.

Every stage takes what the one before kept and is written to the shared folder, so a failed run can
be looked at stage by stage and a lost executor repeats only its own part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprintlens.llm.language import UNKNOWN, identify_languages, learn_languages
from sprintlens.llm.packing import pack_documents, word_tokenizer
from sprintlens.llm.passages import remove_repeated_passages
from sprintlens.llm.similar_texts import link_similar_documents
from sprintlens.session import new_run_folder, temporary_folders

# Near copies share this percentage of their distinct runs of so many words.
COPY_WORDS, COPY_SIMILARITY = 5, 80
COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language; those without a language label get the predicted one."""
    found = identify_languages(docs.select(*COLUMNS), learn_languages(docs)).where(F.col("lang_pred") != UNKNOWN)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*COLUMNS)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of every group of near copies: that with the smallest id, null ids last.

    Rows are told apart by a hash of id and text, as ids may be null or repeated.
    """
    keyed = docs.select(*COLUMNS, F.xxhash64("doc_id", "text").alias("_key"))
    folder = new_run_folder(spark, "kept-documents")
    with temporary_folders(spark):
        linked = link_similar_documents(keyed.select(F.col("_key").alias("doc_id"), "text"), COPY_WORDS, COPY_SIMILARITY)
        groups = linked.groupBy(F.col("doc_id").alias("_key")).agg(F.min("component_id").alias("group"), F.count("*").alias("copies"))
        ids = keyed.groupBy("_key").agg(F.min("doc_id").alias("id"))
        first = F.min(F.struct(F.col("id").isNull(), "id", "_key", "copies")).alias("first")
        groups.join(ids, "_key").groupBy("group").agg(first).select("first._key", "first.copies").write.parquet(folder)
    kept = spark.read.parquet(folder)
    single = keyed.join(kept.where("copies = 1"), "_key", "left_semi").select(*COLUMNS)
    repeated = keyed.join(kept.where("copies > 1"), "_key", "left_semi")
    return single.union(repeated.groupBy("_key").agg(F.min(F.struct(*COLUMNS)).alias("row")).select("row.*"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; documents of which nothing is left go.

    Documents without an id come in the order of a hash of their text, nearly always after all others.
    """
    place = F.coalesce("doc_id", F.xxhash64("text").bitwiseAND((1 << 62) - 1).bitwiseOR(1 << 62))
    placed = docs.select(place.alias("doc_id"), "text", "lang", "source", F.col("doc_id").alias("id"))
    left = remove_repeated_passages(placed, layout=True, keep=("lang", "source", "id")).where("n_removed < n_words")
    return left.withColumns({"doc_id": F.col("id"), "n_chars": F.length("text").cast("long")}).select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens; one row for each piece."""
    return pack_documents(docs, word_tokenizer())


STAGES = [
    ("language identification", keep_known_languages),
    ("near copies", keep_one_of_similar),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in `sf_dir`."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
