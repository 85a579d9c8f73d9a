"""A Merkle manifest of a dataset: one digest for all of it, and a short proof for every row.

Each row is a leaf. The leaves of a source, in order of doc_id, are hashed in
runs of 16, those hashes in runs of 16 again, up to one subroot a source, and the
subroots likewise up to the root. A digest is a SHA-256 in hexadecimal; that of
a run is the digest of its members' digests, joined.

The built levels are stored as rows that name their parent (:func:`build`). To
check rows against the manifest, a recursive query climbs from every leaf to the
root (:func:`climb`): at each parent it appends the siblings to the leaf's proof
and hashes the leaf's current digest in its place among them. The leaves of one
run have all siblings above them in common, so they climb together, in one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retentia.llm import text as T
from retentia.operators.ordered import global_rank, ordered_scan

RUN = 16
HEX = 64  # characters of a digest
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
SMALL_TABLE = 100_000  # sources up to which their table is sent to every executor
TOP = -1  # the tree of the subroots; those of the sources count from 0
NODES = (
    "id string, tree bigint, level int, place bigint, nodes bigint, children string, digest string, subroot boolean, "
    "parent string, slot int"
)


def row_digest(fields: dict[str, Column | str]) -> Column:
    """Digest of a row: for each of its fields, the number of bytes, a colon and the value; ``-`` for a null."""

    def coded(value: Column | str) -> Column:
        value = (F.col(value) if isinstance(value, str) else value).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return _sha(F.concat(*(coded(fields[f]) for f in FIELDS)))


def _sha(text: Column) -> Column:
    return F.sha2(F.encode(text, "UTF-8"), 256)


def _id(tree: Column, level: Column, place: Column) -> Column:
    return F.concat_ws("/", tree, level, place)


def _linked(rows: DataFrame, sources: int) -> DataFrame:
    """Nodes with their ``id``, ``parent`` and ``slot`` among its children, from tree, level, place and the ``nodes`` of their level."""
    tree, place, top = F.col("tree"), F.col("place"), F.col("tree") == TOP
    subroot = (F.col("nodes") == 1) & ~top
    parent = F.when(F.col("nodes") > 1, _id(tree, F.col("level") + 1, F.floor(place / RUN)))
    if sources > 1:
        parent = F.when(subroot, _id(F.lit(TOP), F.lit(1), F.floor(tree / RUN))).otherwise(parent)
    return rows.withColumns({
        "id": _id(tree, F.col("level"), place), "subroot": subroot, "parent": parent,
        "slot": F.pmod(F.when(subroot, tree).otherwise(place), F.lit(RUN)).cast("int"),
    })


def _placed(leaves: DataFrame) -> tuple[DataFrame, int, int]:
    """Leaves with the number of their source (``tree``), their place in it and its size (``nodes``); sources; largest size."""
    order = ["source", "doc_id", "leaf"]
    ranges = T.stored(leaves.repartitionByRange(*order).withColumn("range", F.spark_partition_id()))
    rows = T.stored(ordered_scan(ranges, [], order, F.col("range"), sums={"at": F.lit(1).cast("bigint")}).drop("range"))
    sources = rows.groupBy("source").agg(F.min("at").alias("first"), F.count("*").alias("nodes"))
    sources = T.stored(global_rank(sources, ["first"]))
    n, most = sources.agg(F.count("*"), F.max("nodes")).first()
    sources = sources.select(F.col("source").alias("name"), "first", "nodes", (F.col("rank") - 1).cast("bigint").alias("tree"))
    if n <= SMALL_TABLE:
        sources = F.broadcast(sources)
    rows = rows.join(sources, F.col("source").eqNullSafe(F.col("name")))
    return rows.withColumn("place", F.col("at") - F.col("first")).drop("name", "first", "at"), n, most or 0


def build(leaves: DataFrame, folder: str) -> None:
    """Writes the manifest of ``leaves`` (doc_id, source, leaf) to a new folder: its tables ``leaves`` and ``nodes``.

    A column ``found`` is stored with the leaves if there is one, others are not.
    Rows without a source are one source, which comes first, as do rows without a
    doc_id in their source. Rows that repeat a doc_id are leaves of their own, in
    order of their digests. No rows give an empty manifest.
    """
    spark = T.prepare(leaves.sparkSession)
    rows, sources, most = _placed(leaves.select([c for c in ("doc_id", "source", "leaf", "found") if c in leaves.columns]))
    rows = _linked(rows.withColumn("level", F.lit(0)), sources)
    rows.write.parquet(f"{folder}/leaves")
    leaves = spark.read.parquet(f"{folder}/leaves")
    empty = spark.createDataFrame([], NODES)
    empty.write.parquet(f"{folder}/nodes")

    def rise(below: DataFrame, size: int, top: bool) -> None:
        """Stores the levels above ``below``, whose largest tree has ``size`` nodes."""
        level = 0
        while size > 1:
            level, size = level + 1, -(-size // RUN)
            members = F.array_sort(F.collect_list(F.struct("slot", "digest")))  # at most 16
            runs = below.where("nodes > 1").groupBy(
                "tree", F.floor(F.col("place") / RUN).alias("place"), F.ceil(F.col("nodes") / RUN).alias("nodes")
            ).agg(F.array_join(F.transform(members, lambda m: m["digest"]), "").alias("children"))
            runs = _linked(runs.withColumns({"level": F.lit(level), "digest": _sha(F.col("children"))}), sources)
            runs.select(empty.columns).write.mode("append").parquet(f"{folder}/nodes")
            below = read_nodes(spark, folder).where((F.col("level") == level) & ((F.col("tree") == TOP) == top))

    leaves = leaves.withColumn("digest", F.col("leaf"))
    rise(leaves, most, top=False)
    subroot = [F.lit(TOP).cast("bigint").alias("tree"), F.col("tree").alias("place"), F.lit(sources).alias("nodes"), "slot", "digest"]
    tops = [rows.where("subroot").select(*subroot) for rows in (leaves, read_nodes(spark, folder))]
    rise(tops[0].union(tops[1]), sources, top=True)


def read_leaves(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/leaves")


def read_nodes(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(NODES).parquet(f"{folder}/nodes")


CLIMB = """
WITH RECURSIVE climb AS (
  SELECT parent, slot, members, folded, siblings, subroot FROM {runs}
  UNION ALL
  SELECT n.parent, n.slot, c.members,
    transform(c.folded, d -> sha2(concat(left(n.children, 64 * c.slot), d, substr(n.children, 64 * c.slot + 65)), 256)),
    concat(c.siblings, left(n.children, 64 * c.slot), substr(n.children, 64 * c.slot + 65)),
    coalesce(c.subroot, if(n.subroot, n.digest, NULL))
  FROM climb c JOIN {nodes} n ON n.id = c.parent
)
SELECT members, folded, siblings, subroot FROM climb WHERE parent IS NULL
"""


def climb(leaves: DataFrame, nodes: DataFrame, found: str = "leaf") -> DataFrame:
    """Per leaf: doc_id, leaf, subroot, root, proof, folded_root and verified.

    ``found`` names the column of ``leaves`` with the digest of each row as it is
    now (null: unchanged). ``proof`` joins the digests of the leaf's siblings, level
    by level up to the root. ``folded_root`` is the root that the current digest
    gives with them; the row is verified if that is the root of the manifest.
    """
    spark = leaves.sparkSession
    # Rows of all levels count towards this limit, which would make it one on the size of the dataset.
    spark.conf.set("spark.sql.cteRecursionRowLimit", "-1")
    member = F.struct("slot", "doc_id", "leaf", F.coalesce(found, "leaf").alias("found"))
    runs = leaves.where("nodes > 1").groupBy(F.col("parent").alias("run")).agg(F.array_sort(F.collect_list(member)).alias("members"))

    def around(m: Column) -> tuple[Column, Column]:
        return F.left("children", m["slot"] * HEX), F.substr("children", m["slot"] * HEX + HEX + 1)

    def fold(m: Column) -> Column:
        before, behind = around(m)
        return _sha(F.concat(before, m["found"], behind))

    none = F.lit("").alias("siblings")
    runs = runs.join(nodes, F.col("run") == F.col("id")).select(
        "parent", nodes.slot, "members", F.transform("members", fold).alias("folded"), none, F.when(F.col("subroot"), F.col("digest")).alias("subroot")
    )
    alone = leaves.where("nodes = 1").select(
        "parent", "slot", F.array(member).alias("members"), F.array(F.coalesce(found, "leaf")).alias("folded"), none, F.col("leaf").alias("subroot")
    )
    at_root = spark.sql(CLIMB, runs=runs.union(alone), nodes=nodes)
    top = nodes.where("parent is null").select("digest").union(leaves.where("parent is null").select("leaf")).first()

    # The members of a run without one of them; a leaf that is its source's only one has no run.
    own = F.array_join(F.transform(F.filter("members", lambda m: m["slot"] != F.col("m.slot")), lambda m: m["leaf"]), "")
    rows = at_root.select("*", F.posexplode("members").alias("k", "m"))
    folded, root = F.col("folded")[F.col("k")], F.lit(top and top[0])
    return rows.select(
        "m.doc_id", "m.leaf", "subroot", root.alias("root"), F.concat(own, "siblings").alias("proof"), folded.alias("folded_root"),
        (folded == root).alias("verified"),
    )
