"""A Merkle tree over a dataset, with an inclusion proof for every row.

Each source has a tree over its rows in id order, and a top tree joins the sources' roots in
order.  ``FAN`` consecutive nodes become their parent.  Spark builds the trees level by level.

Proofs are made in blocks of rows that follow each other.  The nodes that a block lacks for all
its proofs together are few: the brothers at both edges of its range on each level.  A block
names their places, fetches them in one join, derives all nodes between them itself and writes
out each row's proof from these shared nodes.

Defined cases: a null value counts as ``-``, so a null text differs from an empty one; null
sources and ids come first; rows with one id are ordered by their hash; a run of one node still
gets a parent; the only row of a source is that source's root, and a proof without brothers is
empty; an empty table gives no rows.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.operators.loads import assign_dense_ids
from civicflow.session import scratch_path
from civicflow.sources.tables import read_table

FAN = 16
BLOCK = FAN ** 3  # rows whose proofs are made together
TOP = -1          # number of the tree over the sources' roots

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

PROVED = "id long, leaf string, presented string, subroot string, proof array<struct<before string, after string>>"
_STEPS = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


def leaf_hash(*values: Column) -> Column:
    """SHA-256 of the values, each ``-`` if null or else its length in bytes, a colon and itself."""
    parts = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
             for v in (value.cast("string") for value in values)]
    return F.sha2(F.concat(*parts), 256)


def write_nodes(leaves: DataFrame, path: str) -> None:
    """Store every level of the trees with leaves ``(tree, place, size, hash)`` in a folder of its own.

    ``size`` is the number of nodes that the tree has on that level.
    """
    spark, level = leaves.sparkSession, 0
    leaves.select("tree", "place", "size", "hash").write.parquet(f"{path}/level=0")
    while True:
        below = spark.read.parquet(f"{path}/level={level}").where("size > 1")
        if below.isEmpty():
            return
        level += 1
        run = F.transform(F.array_sort(F.collect_list(F.struct("place", "hash"))), lambda node: node["hash"])
        below.groupBy("tree", F.floor(F.col("place") / FAN).alias("place"), F.ceil(F.col("size") / FAN).alias("size")) \
            .agg(F.sha2(F.array_join(run, ""), 256).alias("hash")).write.parquet(f"{path}/level={level}")


def missing_nodes(ranges: DataFrame) -> DataFrame:
    """``(block, tree, level, place)`` of the nodes that blocks lack to prove all their leaves.

    ``ranges`` has the leaves ``low`` to ``high`` that a block holds of a tree of ``size`` leaves.
    """
    on_level = ranges.select("*", F.explode(F.expr("sequence(0, 14)")).alias("level")) \
        .withColumn("width", F.pow(F.lit(FAN), "level").cast("long")).where("width < size") \
        .selectExpr("block", "tree", "level", "low div width AS low", "high div width AS high",
                    "(size - 1) div width AS last")
    runs = F.expr(f"sequence(low - low % {FAN}, least(high - high % {FAN} + {FAN - 1}, last))")
    return on_level.select("block", "tree", "level", F.explode(
        F.filter(runs, lambda i: (i < F.col("low")) | (i > F.col("high")))).alias("place"))


def _prover(sources: int):
    """A function from a block's rows and the nodes fetched for it to its rows with their proofs."""
    def prove(rows: pa.Table, fetched: pa.Table) -> pa.Table:
        known = dict(zip(zip(*(fetched[c].to_pylist() for c in ("tree", "level", "place"))), fetched["hash"].to_pylist()))
        paths: dict[tuple[int, int, int], list[tuple[str, str]]] = {}

        def brothers(tree: int, level: int, place: int, size: int) -> tuple[str, str]:
            first = place - place % FAN
            run = [known[tree, level, i] for i in range(first, min(first + FAN, size))]
            return "".join(run[:place - first]), "".join(run[place - first + 1:])

        def climb(tree: int, low: int, high: int, size: int) -> str:
            """Derive all nodes above the leaves ``low`` to ``high``; returns the root."""
            level = 0
            while size > 1:
                for parent in range(low // FAN, high // FAN + 1):
                    run = (known[tree, level, i] for i in range(parent * FAN, min(parent * FAN + FAN, size)))
                    known[tree, level + 1, parent] = sha256("".join(run).encode()).hexdigest()
                low, high, size, level = low // FAN, high // FAN, -(-size // FAN), level + 1
            return known[tree, level, 0]

        def path(tree: int, level: int, place: int, size: int) -> list[tuple[str, str]]:
            """The steps from a node to the top; nodes of one run share those of their parent."""
            if size == 1:
                return [] if tree == TOP else path(TOP, 0, tree, sources)
            parent = tree, level + 1, place // FAN
            if parent not in paths:
                paths[parent] = path(*parent, -(-size // FAN))
            return [brothers(tree, level, place, size), *paths[parent]]

        at = list(zip(*(rows[c].to_pylist() for c in ("tree", "place", "size"))))
        ranges: dict[int, tuple[int, int, int]] = {}
        for (tree, place, size), leaf in zip(at, rows["leaf"].to_pylist()):
            known[tree, 0, place] = leaf
            low, high, _ = ranges.get(tree, (place, place, size))
            ranges[tree] = min(low, place), max(high, place), size
        roots = {tree: climb(tree, *found) for tree, found in ranges.items()}
        known |= {(TOP, 0, tree): root for tree, root in roots.items()}
        climb(TOP, min(roots), max(roots), sources)
        proofs = [[{"before": b, "after": a} for b, a in path(tree, 0, place, size)] for tree, place, size in at]
        return pa.table({"id": rows["id"], "leaf": rows["leaf"], "presented": rows["presented"],
                         "subroot": pa.array([roots[tree] for tree, _, _ in at], pa.string()),
                         "proof": pa.array(proofs, _STEPS)})

    return prove


def prove_rows(docs: DataFrame, source: Column, row_id: Column, leaf: Column, presented: Column | None = None) -> DataFrame:
    """Build the tree over ``leaf`` hashes and prove every row (columns of ``PROVED`` and ``root``).

    A step of a proof holds the hashes before and after the node in its run.  ``presented`` is
    carried along: the hash of a row as it is found now, to be checked against the proof.
    """
    spark = docs.sparkSession
    leaves = docs.select(source.alias("source"), row_id.cast("long").alias("id"), leaf.alias("leaf"),
                         (leaf if presented is None else presented).alias("presented"))
    ranked = assign_dense_ids(spark, leaves.select(F.struct("source", "id", "leaf").alias("key"), "presented"),
                              "key", "rank", start_after=-1)
    trees = ranked.groupBy("key.source").agg(F.min("rank").alias("first"), F.count("*").alias("size"))
    trees = assign_dense_ids(spark, trees, "first", "tree", start_after=-1)
    sources = trees.count()
    if not sources:
        return spark.createDataFrame([], PROVED).withColumn("root", F.lit(None).cast("string"))
    stored = scratch_path(spark, "placed-rows")
    ranked.join(trees, F.col("key.source").eqNullSafe(trees["source"])).select(
        F.floor(F.col("rank") / BLOCK).alias("block"), "tree", (F.col("rank") - F.col("first")).alias("place"), "size",
        "key.id", "key.leaf", "presented").write.parquet(stored)
    rows = spark.read.parquet(stored)

    below, above = scratch_path(spark, "source-trees"), scratch_path(spark, "top-tree")
    write_nodes(rows.withColumnRenamed("leaf", "hash"), below)
    subroots = spark.read.parquet(below).where("size = 1")
    write_nodes(subroots.select(F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("place"),
                                F.lit(sources).cast("long").alias("size"), "hash"), above)
    root = spark.read.parquet(above).where("size = 1").first()["hash"]

    ranges = rows.groupBy("block", "tree").agg(F.min("place").alias("low"), F.max("place").alias("high"),
                                               F.first("size").alias("size"))
    ranges = ranges.unionByName(ranges.groupBy("block").agg(F.min("tree").alias("low"), F.max("tree").alias("high"))
                                .withColumns({"tree": F.lit(TOP).cast("long"), "size": F.lit(sources).cast("long")}))
    nodes = spark.read.parquet(below).unionByName(spark.read.parquet(above))
    fetched = missing_nodes(ranges).join(nodes.drop("size"), ["tree", "level", "place"])
    return spark.read.parquet(stored).groupBy("block").cogroup(fetched.groupBy("block")).applyInArrow(_prover(sources), PROVED) \
        .withColumn("root", F.lit(root))


def folded(proof: Column, leaf: Column) -> Column:
    """The root that ``leaf`` leads to by the steps of ``proof``."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def document_proofs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Prove every document, and check the proofs against texts of which a fifth lost their capitals."""
    docs = read_table(spark, sf_dir, "documents")
    fields = [docs[c] for c in ("doc_id", "source", "lang", "n_chars")]
    changed = F.coalesce(F.crc32(docs["doc_id"].cast("string")) % 5 == 0, F.lit(False))
    text = F.when(changed, F.translate(docs["text"], UPPER, LOWER)).otherwise(docs["text"])
    proved = prove_rows(docs, docs["source"], docs["doc_id"], leaf_hash(*fields, docs["text"]), leaf_hash(*fields, text))
    brothers = F.array_join(F.transform("proof", lambda step: F.concat(step["before"], step["after"])), "")
    return proved.select(
        F.col("id").alias("doc_id"), "leaf", "subroot", "root", F.sha2(brothers, 256).alias("proof_sha256"),
        folded(F.col("proof"), F.col("presented")).alias("folded_root")) \
        .withColumn("verified", F.col("folded_root") == F.col("root"))
