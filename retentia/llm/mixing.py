"""Mixing a corpus from its sources to target weights, with a limit on repetition.

Targets come from capped water-filling: every source gets the words that its
weight asks for, sources that would be repeated too often are clamped at their
limit, and what they can't take goes to the others by weight, until no source
is above its limit. Weights and limits need one row for each source, not for
each document.

A target is met with whole repetitions of all documents of the source, and a
fractional one: documents in a seeded order, whole, until the words are used up;
the last of them is taken in part. So every source meets its target to the word.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentia.llm import text as T
from retentia.operators.ordered import global_rank, ordered_scan

WORD = r"[^\x20\x09-\x0D]+"
SMALL_TABLE = 100_000  # sources up to which their table is sent to every executor
STRETCH = 50_000  # documents of one source that one task puts in order, about


def water_fill(sources: DataFrame, total: float, most_epochs: float) -> DataFrame:
    """``sources`` (size, weight) with ``target``: shares of ``total`` by weight, at most ``most_epochs`` times the size.

    If the limits of all sources together are below ``total``, each source gets its limit.
    """
    limit = F.lit(float(most_epochs)) * F.col("size")
    level, clamped = 0.0, None
    while True:
        # Words for each unit of weight; it only rises, so a clamped source stays clamped.
        open_ = F.col("weight") * F.lit(level) <= limit
        row = sources.agg(
            F.sum(F.when(open_, F.col("weight")).otherwise(0)), F.sum(F.when(open_, 0.0).otherwise(limit)), F.count_if(~open_)
        ).first()
        if row[2] == clamped or not row[0]:
            break
        clamped, level = row[2], (total - row[1]) / row[0]
    share = F.col("weight") * F.lit(level)
    return sources.withColumn("target", F.least(share, limit) if row[0] else limit)


def mix_sources(
    docs: DataFrame, weights: Sequence[int] = (1,), share: float = 1.0, most_epochs: float = 2.0, seed: int = 0,
    doc_id: str = "doc_id", text: str = "text", source: str = "source",
) -> DataFrame:
    """Per document: doc_id, source, size, source_size, target and taken, all in words.

    Sources in order of their names, those without a name last, have the
    ``weights`` in turn, over and over. The mix has ``share`` times the words of
    the corpus. ``taken`` counts repeated words too. The choice depends on the
    seed and the doc_ids alone; rows that repeat an id are chosen one after
    another. A null or empty text has no words and takes none. No documents give
    no rows.
    """
    T.prepare(docs.sparkSession)
    sizes = T.stored(docs.select(
        F.col(doc_id).alias("doc_id"), F.col(source).alias("source"),
        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
    ))
    sources = sizes.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("docs"))
    ranked = global_rank(sources.withColumn("unnamed", F.isnull("source")), ["unnamed", "source"])
    turn = F.array(*map(F.lit, weights))[(F.col("rank") - 1) % len(weights)]
    ranked = T.stored(ranked.withColumn("weight", turn))
    n, words, most_docs = ranked.agg(F.count("*"), F.sum("size"), F.max("docs")).first()
    targets = water_fill(ranked, share * (words or 0), most_epochs).select(
        F.col("source").alias("name"), "rank", F.col("size").alias("source_size"), "target"
    )
    if n <= SMALL_TABLE:
        targets = F.broadcast(targets)
    rows = sizes.join(targets, F.col("source").eqNullSafe(F.col("name"))).withColumn(
        "turn", F.xxhash64(F.lit(seed), F.col("doc_id"))
    )
    # Equal ranges of the seeded order, so that no task has a whole source.
    stretch = F.shiftright("turn", 63 - min(40, ((most_docs or 0) // STRETCH).bit_length()))
    placed = ordered_scan(rows, ["rank"], ["turn", "doc_id", "size"], stretch, sums={"upto": F.col("size")})
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    left = F.round(F.col("target") - whole * F.col("source_size")) - (F.col("upto") - F.col("size"))
    part = F.greatest(F.lit(0), F.least(F.col("size"), left))
    return placed.select(
        "doc_id", "source", "size", "source_size", "target", (whole * F.col("size") + part).cast("bigint").alias("taken")
    )


def mixed_texts(docs: DataFrame, mix: DataFrame, text: str = "text") -> DataFrame:
    """The documents of a mix, each as often as it takes them, with their number in ``copy`` (from 0).

    ``docs`` has a unique doc_id. A copy taken in part has the first words of the
    text, with one space between them. Documents of which nothing is taken are left
    out. A column ``copy`` of ``docs`` is replaced.
    """
    taken = mix.where("taken > 0").select(F.col("doc_id").alias("__id"), F.col("size").alias("__size"), F.col("taken").alias("__taken"))
    last = F.floor((F.col("__taken") - 1) / F.col("__size"))
    rows = docs.join(taken, F.col("doc_id") == F.col("__id")).withColumn("copy", F.explode(F.sequence(F.lit(0).cast("bigint"), last)))
    left = F.col("__taken") - F.col("copy") * F.col("__size")
    words = F.regexp_extract_all(text, F.lit(f"({WORD})"), F.lit(1))
    cut = F.array_join(F.slice(words, F.lit(1), left.cast("int")), " ")
    return rows.withColumn(text, F.when(left < F.col("__size"), cut).otherwise(F.col(text))).select(
        *(c for c in docs.columns if c != "copy"), "copy"
    )
