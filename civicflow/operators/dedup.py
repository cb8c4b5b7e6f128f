"""Duplicate detection over the request corpus: exact, near (vector) and fuzzy-id tiers.

Candidate pairs are only ever formed inside exact blocking keys taken from
the matching rule itself (address and day window for near copies; address,
date and one-deletion variants of the id for fuzzy ids), so no step builds
all pairs of a group.  Every join is an equi-join.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.functions.dates import ISO_DATE
from civicflow.functions.text import normalize_address, normalize_text
from civicflow.functions.vectors import with_norm
from civicflow.session import ship_to_workers

NEAR_MIN_COSINE = 0.98
NEAR_MAX_DAYS = 3
# Days of one address whose rows are compared together.
PERIOD_DAYS = 32
# Rows of one address and period above which they are cut into parts.
PART = 4096
# Later rows that a task compares at once.
COMPARED = 256


def corpus_keys(vectors: DataFrame) -> DataFrame:
    """emb_id, case_id, opened_date and normalised address from the metadata, content hash."""
    opened = F.get_json_object("meta", "$.opened_date")
    return vectors.select(
        "emb_id", "case_id", "embedding",
        F.when(opened.rlike(ISO_DATE), F.try_to_date(opened, "yyyy-MM-dd")).alias("opened_date"),
        normalize_address(F.get_json_object("meta", "$.address")).alias("address"),
        F.sha2(normalize_text("text"), 256).alias("content_hash"))


def exact_duplicates(keys: DataFrame) -> DataFrame:
    """(emb_id, content_hash, duplicate_of): each row points at the earliest row of its hash.

    Earliest is by (opened_date, NULLs last; emb_id).  The survivor per hash
    is found by aggregation (combined map-side) and joined back.
    """
    order = F.struct(F.col("opened_date").isNull().alias("k0"), F.col("opened_date").alias("k1"),
                     F.col("emb_id").alias("k2"))
    first = keys.groupBy("content_hash").agg(F.min_by("emb_id", order).alias("_first"))
    joined = keys.join(first, "content_hash")
    return joined.select("emb_id", "content_hash",
                         F.when(F.col("emb_id") != F.col("_first"), F.col("_first")).alias("duplicate_of"))


def _earlier_copies(min_cos: float, max_days: int):
    """applyInArrow function: each later row of a group with its earliest near-identical earlier row."""
    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("day", "ascending"), ("emb_id", "ascending")])
        ids, days = table["emb_id"].to_numpy(), table["day"].to_numpy()
        early, late = (np.flatnonzero(table[side].to_numpy()) for side in ("early", "late"))
        vectors = table["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        vectors = vectors.reshape(len(ids), -1) / table["norm"].to_numpy()[:, None]
        found = []
        for at in range(0, len(late), COMPARED):
            part = late[at:at + COMPARED]
            near = early[(days[early] >= days[part[0]] - max_days) & (early < part[-1])]
            if not len(near):
                continue
            cosines = vectors[part] @ vectors[near].T
            match = (cosines > min_cos) & (near < part[:, None]) & (days[near] >= days[part][:, None] - max_days)
            first = match.argmax(axis=1)  # rows are in order, so the first match is the earliest
            found += [(part[i], near[first[i]], cosines[i, first[i]]) for i in np.flatnonzero(match.any(axis=1))]
        b, a = (np.array([f[i] for f in found], dtype=np.int64) for i in (0, 1))
        return pa.table({"emb_id": ids[b], "duplicate_of": ids[a], "day": days[a].astype(np.int32),
                         "cosine": np.array([f[2] for f in found], dtype=np.float64)})
    return compare


def near_duplicates(candidates: DataFrame, min_cos: float = NEAR_MIN_COSINE,
                    max_days: int = NEAR_MAX_DAYS) -> DataFrame:
    """(emb_id, duplicate_of, cosine) for rows with a near-identical earlier row.

    Rows match when cosine > ``min_cos`` (strict), addresses are equal and the
    opened dates are at most ``max_days`` apart.  Rows of one address and
    period are compared where they lie together, so no pair is ever moved; a
    row near the end of a period is also an earlier row of the next one.  The
    rows of a busy address are cut into parts, each pair of which is compared
    by a task of its own.
    """
    ship_to_workers(candidates.sparkSession)
    usable = with_norm(candidates.where(F.col("address").isNotNull() & F.col("opened_date").isNotNull())
                       .select("emb_id", "address", "opened_date", "embedding"))
    day = F.unix_date("opened_date")
    period = F.floor(day / PERIOD_DAYS).cast("int")
    usable = usable.withColumn("day", day).withColumn("period", F.explode(F.array_distinct(F.array(
        period, F.floor((day + max_days) / PERIOD_DAYS).cast("int"))))) \
        .withColumn("late", F.col("period") == period)
    keys = ["address", "period"]
    sizes = usable.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.count_if("late").alias("n_late")).where("n > 1 AND n_late > 0")
    rows = usable.join(sizes, keys).withColumn("parts", F.ceil(F.col("n") / PART).cast("int")) \
        .withColumn("own", F.pmod(F.xxhash64("emb_id"), F.col("parts")).cast("int"))
    every = F.sequence(F.lit(0), F.col("parts") - 1)
    # A pair of parts (i, j) holds the later rows of part i and the earlier rows of part j.
    as_late = F.transform(every, lambda j: F.struct(F.col("own").alias("i"), j.alias("j"), F.col("late").alias("late"),
                                                    (j == F.col("own")).alias("early")))
    as_early = F.transform(F.filter(every, lambda i: i != F.col("own")), lambda i: F.struct(
        i.alias("i"), F.col("own").alias("j"), F.lit(False).alias("late"), F.lit(True).alias("early")))
    placed = rows.withColumn("p", F.explode(F.concat(as_late, as_early))).where("p.late OR p.early") \
        .select(*keys, "p.i", "p.j", "p.late", "p.early", "emb_id", "day", "embedding", "norm")
    found = placed.groupBy(*keys, "i", "j").applyInArrow(
        _earlier_copies(min_cos, max_days), "emb_id long, duplicate_of long, day int, cosine double")
    best = found.groupBy("emb_id").agg(F.min_by(F.struct("duplicate_of", "cosine"), F.struct("day", "duplicate_of")).alias("w"))
    return best.select("emb_id", "w.duplicate_of", "w.cosine")


def deletion_variants(column: str) -> F.Column:
    """The text itself and every text obtained by deleting one of its characters.

    Two texts are at most one edit apart exactly when their variant sets
    meet, which makes the variants an exact blocking key for edit distance 1
    (length + 1 keys per text instead of all pairs of a block).
    """
    return F.expr(
        f"array_distinct(concat(array(`{column}`), transform(sequence(1, greatest(length(`{column}`), 1)), "
        f"i -> concat(substring(`{column}`, 1, i - 1), substring(`{column}`, i + 1)))))")


def one_edit_pairs(rows: DataFrame, id_col: str, block_cols: list[str],
                   carry: list[str] | None = None) -> DataFrame:
    """Ordered pairs of rows whose ids differ and are exactly one edit apart and that
    share every ``block_cols`` value (all non-NULL).

    Returns ``id_a, id_b``, the block columns and ``a_<c>``/``b_<c>`` for each
    ``carry`` column.  Rows meet only through equal (block, deletion variant)
    keys, then the bounded Levenshtein distance confirms exactly one edit.
    """
    carry = carry or []
    base = rows.where(F.col(id_col).isNotNull())
    for b in block_cols:
        base = base.where(F.col(b).isNotNull())
    base = base.select(id_col, *block_cols, *carry).distinct()
    v = base.select(id_col, *block_cols, *carry, F.explode(deletion_variants(id_col)).alias("_variant"))
    a = v.select(F.col(id_col).alias("id_a"), *[F.col(b).alias(f"a_{b}") for b in block_cols],
                 *[F.col(c).alias(f"a_{c}") for c in carry], F.col("_variant").alias("va"))
    b_ = v.select(F.col(id_col).alias("id_b"), *[F.col(b).alias(f"b_{b}") for b in block_cols],
                  *[F.col(c).alias(f"b_{c}") for c in carry], F.col("_variant").alias("vb"))
    cond = F.col("va") == F.col("vb")
    for b in block_cols:
        cond = cond & (F.col(f"a_{b}") == F.col(f"b_{b}"))
    pairs = a.join(b_, cond).where(F.col("id_a") != F.col("id_b"))
    pairs = pairs.where(F.levenshtein("id_a", "id_b", 1) == 1)
    return pairs.select("id_a", "id_b", *[F.col(f"a_{b}").alias(b) for b in block_cols],
                        *[F.col(f"a_{c}") for c in carry], *[F.col(f"b_{c}") for c in carry]).distinct()


def glitch_id_pairs(staging: DataFrame) -> DataFrame:
    """Distinct request-id pairs (id_a < id_b) one edit apart sharing an address and opened date."""
    pairs = one_edit_pairs(staging, "service_request_id", ["address", "opened_date"])
    return pairs.where(F.col("id_a") < F.col("id_b")).select("id_a", "id_b").distinct()


def fuzzy_duplicates(keys: DataFrame) -> DataFrame:
    """(emb_id, duplicate_of): later rows whose case_id is one edit from an earlier row's,
    at the same normalised address and opened date; the earliest partner wins."""
    pairs = one_edit_pairs(keys, "case_id", ["address", "opened_date"], carry=["emb_id"])
    pairs = pairs.where(F.col("a_emb_id") < F.col("b_emb_id"))
    best = pairs.groupBy(F.col("b_emb_id").alias("emb_id")).agg(F.min("a_emb_id").alias("duplicate_of"))
    return best


def dedup_tiers(vectors: DataFrame) -> DataFrame:
    """Every corpus row with its tier ('exact', 'near', 'fuzzy' or NULL) and duplicate_of.

    Each tier runs on the survivors of the tiers before it; rows are flagged,
    never removed.
    """
    keys = corpus_keys(vectors)
    exact = exact_duplicates(keys)
    survivors = keys.join(exact.where(F.col("duplicate_of").isNotNull()).select("emb_id"), "emb_id", "left_anti")
    near = near_duplicates(survivors)
    rest = survivors.join(near.select("emb_id"), "emb_id", "left_anti")
    fuzzy = fuzzy_duplicates(rest)
    marks = (exact.where(F.col("duplicate_of").isNotNull())
             .select("emb_id", F.lit("exact").alias("tier"), "duplicate_of")
             .unionByName(near.select("emb_id", F.lit("near").alias("tier"), "duplicate_of"))
             .unionByName(fuzzy.select("emb_id", F.lit("fuzzy").alias("tier"), "duplicate_of")))
    return keys.select("emb_id").join(marks, "emb_id", "left")


def tier_metrics(vectors: DataFrame, include_fuzzy: bool = False) -> DataFrame:
    """Input rows, duplicates per tier and survivors, with shares of the input."""
    tiers = dedup_tiers(vectors) if include_fuzzy else None
    if tiers is None:
        keys = corpus_keys(vectors)
        exact = exact_duplicates(keys)
        survivors = keys.join(exact.where(F.col("duplicate_of").isNotNull()).select("emb_id"),
                              "emb_id", "left_anti")
        near = near_duplicates(survivors)
        tiers = keys.select("emb_id").join(
            exact.where(F.col("duplicate_of").isNotNull()).select("emb_id", F.lit("exact").alias("tier"))
            .unionByName(near.select("emb_id", F.lit("near").alias("tier"))), "emb_id", "left")
    names = ["exact", "near", "fuzzy"] if include_fuzzy else ["exact", "near"]
    counts = tiers.agg(F.count(F.lit(1)).alias("input"),
                       *[F.count_if(F.col("tier") == n).alias(n) for n in names])
    survivors = F.col("input") - sum((F.col(n) for n in names), F.lit(0))
    rows = F.array(F.struct(F.lit("input").alias("tier"), F.col("input").alias("rows")),
                   *[F.struct(F.lit(n).alias("tier"), F.col(n).alias("rows")) for n in names],
                   F.struct(F.lit("survivors").alias("tier"), survivors.alias("rows")))
    out = counts.select(F.col("input"), F.explode(rows).alias("r"))
    return out.select(F.col("r.tier").alias("tier"), F.col("r.rows").cast("long").alias("rows"),
                      (F.col("r.rows") / F.col("input")).cast("double").alias("share"))


def connected_components(spark, edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component): the least node of each connected component of an undirected graph.

    Min-label propagation over the edges with pointer jumping, one
    distributed join per step, checkpointed each round so lineage stays
    short; it stops when no label changes.
    """
    from civicflow.session import checkpoint_root
    checkpoint_root(spark)
    e = edges.select(F.col(src).alias("u"), F.col(dst).alias("v"))
    e = e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v"))).where("u != v").distinct()
    e = e.checkpoint(eager=True)
    labels = e.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("label")) \
        .withColumnRenamed("u", "node").checkpoint(eager=True)
    while True:
        pushed = e.join(labels.withColumnRenamed("node", "u"), "u").groupBy("v").agg(
            F.min("label").alias("pushed"))
        step = labels.join(pushed.withColumnRenamed("v", "node"), "node", "left") \
            .select("node", F.least("label", F.coalesce("pushed", "label")).alias("label"))
        jump = step.join(step.select(F.col("node").alias("label"), F.col("label").alias("label2")),
                         "label", "left") \
            .select("node", F.least("label", F.coalesce("label2", "label")).alias("label"))
        new_labels = jump.checkpoint(eager=True)
        changed = new_labels.join(labels.withColumnRenamed("label", "old"), "node") \
            .where(F.col("label") != F.col("old")).limit(1).count()
        labels = new_labels
        if changed == 0:
            return labels.select("node", F.col("label").alias("component"))


def duplicate_groups(spark, marks: DataFrame) -> DataFrame:
    """(emb_id, group_id, group_size) for every row on a duplicate edge."""
    edges = marks.where(F.col("duplicate_of").isNotNull()).select(
        F.col("emb_id").alias("src"), F.col("duplicate_of").alias("dst"))
    comp = connected_components(spark, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("emb_id"), F.col("component").alias("group_id"), "group_size")
