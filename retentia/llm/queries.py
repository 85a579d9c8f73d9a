"""Reports of the text operators over the tables of a folder: functions of (spark, folder).

Each applies one operator to a whole table and returns one row per document or
page, with digests in place of long results.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retentia import session
from retentia.llm import (
    contamination, filter_audit, id_files, language_id, manifest, mixing, near_duplicates, pieces, private_data, quality, repeats, token_counts, url_filter,
)
from retentia.llm.text import prepare
from retentia.sources.tables import read_table

LIMIT_TOKENS = 1024
END_ID = 2


def _digest(text: Column) -> Column:
    return F.sha2(F.encode(text, "UTF-8"), 256)


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every text, and whether they exceed a context of 1,024."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = token_counts.tokenizer_bytes("byte_bpe_50k.json")
    return token_counts.count_tokens(docs, model).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"), "n_tokens",
        (F.col("n_tokens") > LIMIT_TOKENS).alias("over_limit"),
    )


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of personal data in every text, with counts and a digest of those that fixed rules find."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("rule_spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return private_data.find_private(docs).select(
        "doc_id", *map(count, ("email", "ip", "card", "phone")), _digest(listed("rule_spans")).alias("base_sha256"), listed("spans").alias("spans")
    )


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of every document, named by its smallest document, which is kept."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return near_duplicates.near_duplicates(docs).drop("text_key", "group_key")


def filter_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to crawl every page's address, by rules and then by its look."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    model = url_filter.train_url_model(url_filter.labelled_urls(prepare(spark)))
    return url_filter.judge_urls(pages, model).select("page_id", "host", "path", "rule", "verdict", "block_score")


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in benchmark items, and in which."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = contamination.find_passages(docs, read_table(spark, folder, "benchmark"))
    return contamination.judged(found).select(
        "doc_id", "found.n_words", "n_hit", F.size("found.items").cast("bigint").alias("n_items"),
        _digest(F.array_join("found.items", ",")).alias("items_sha256"), "contaminated",
    )


def judge_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Signs of bad quality in every document, and whether to keep it."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    refs = quality.references(docs)
    return quality.judge_quality(docs.select("doc_id", "text"), refs).drop("text")


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that stand in an earlier one."""
    cut = repeats.remove_repeats(read_table(spark, folder, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return cut.select("doc_id", "n_words", removed.alias("n_removed"), _digest(F.col("kept_text")).alias("kept_sha256"))


def piece_digests(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Number and digest of each document's SentencePiece ids, and digest of the text that they decode to."""
    coded = pieces.encode_pieces(docs.select("doc_id", "text"), token_counts.tokenizer_bytes("piece_bpe_32k.model", folder))
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return coded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"), _digest(ids).alias("ids_sha256"),
        _digest(F.col("decoded")).alias("decoded_sha256"),
    )


def encode_document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document and their decoded text, as digests."""
    return piece_digests(read_table(prepare(spark), folder, "documents"))


def store_document_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the token ids of every document to compact files and reports each document as read back."""
    prepare(spark)
    out = session.run_folder(spark, "token_ids")
    docs = read_table(spark, folder, "documents")
    id_files.write_id_files(id_files.encode_ids(docs, token_counts.tokenizer_bytes("word_bpe_49k.json"), END_ID), out)
    return id_files.read_id_files(spark, out).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, from classifiers that never see a third of the labelled ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = language_id.train_language_model(docs.where(~held_out))
    return language_id.identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def mix_document_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix takes that has half as many again as the corpus, none more than twice."""
    docs = read_table(spark, folder, "documents")
    return mixing.mix_sources(docs, weights=(3, 1, 2), share=1.5, most_epochs=2).drop("source")


def audit_document_filters(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five filters removes from every language's documents, in every order of the filters."""
    docs = read_table(spark, folder, "documents")
    counts = filter_audit.failure_counts(docs, read_table(spark, folder, "labels"))
    return filter_audit.audit(filter_audit.coalition_removals(counts))


def verify_document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Builds a manifest of the documents, lower-cases a fifth of them, and checks each against it."""
    docs = read_table(spark, folder, "documents")
    small = F.translate("text", ascii_uppercase, ascii_lowercase)
    fields = {f: f for f in manifest.FIELDS}
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    leaves = docs.select(
        "doc_id", "source", manifest.row_digest(fields).alias("leaf"),
        F.when(changed, manifest.row_digest(fields | {"text": small})).alias("found"),
    )
    out = session.run_folder(spark, "manifest")
    manifest.build(leaves, out)
    checked = manifest.climb(manifest.read_leaves(spark, out), manifest.read_nodes(spark, out), "found")
    return checked.select("doc_id", "leaf", "subroot", "root", _digest(F.col("proof")).alias("proof_sha256"), "folded_root", "verified")
