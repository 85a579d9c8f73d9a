"""Corpus preparation: from raw documents to token ids, in five stages.

Each stage takes the documents that the one before it kept, as stored in the
shared folder, and returns those it keeps with the same columns; the last one
returns the token ids' digests. Run all of them with :func:`run`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retentia import session
from retentia.llm import contamination, near_duplicates, private_data, quality, queries
from retentia.llm.text import prepare
from retentia.sources.tables import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    judged = quality.judge_quality(docs.select(F.struct("*").alias("row"), "text"), quality.references(docs))
    return judged.where("kept").select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates; of rows that repeat it, one.

    Texts without words are like nothing else, so of them only whole rows that repeat are dropped.
    """
    kept = near_duplicates.near_duplicates(docs).where("kept").select(
        F.struct("doc_id", "text_key", "group_key").alias("kept")
    ).distinct()
    rows = docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("text_key"))
    same = rows.doc_id.eqNullSafe(F.col("kept.doc_id")) & (rows.text_key == F.col("kept.text_key"))
    alone = F.when(F.col("kept.group_key").isNull(), F.xxhash64("row"))
    copy = F.row_number().over(Window.partitionBy("kept.group_key", alone).orderBy("text_key"))
    return rows.join(kept, same).withColumn("copy", copy).where("copy = 1").select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth stands in the benchmark."""
    rows = docs.select(F.struct("*").alias("row"), "text")
    found = contamination.find_passages(rows, read_table(spark, sf_dir, "benchmark"))
    return contamination.judged(found).where("not contaminated").select("row.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    found = private_data.find_private(docs.select(F.struct(*docs.drop("text").columns).alias("row"), "text"), mask=True)
    return found.select("row.*", "text").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Number of SentencePiece ids of each document, with digests of the ids and of the decoded text."""
    return queries.piece_digests(docs)


STAGES = [
    ("quality rules", keep_good_text),
    ("near duplicates", keep_one_of_each),
    ("benchmark passages", drop_contaminated),
    ("personal data", mask_personal_data),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies the stages to the documents of a folder; each result is stored before the next stage reads it."""
    prepare(spark)
    docs, out = read_table(spark, sf_dir, "documents"), session.run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
