"""Near-duplicate groups by a chosen-path set similarity join over word shingles.

Texts with the same shingle set form a class and are handled once.  Each class has a
MinHash signature.  Independent trees branch the classes by minwise shingles: a node's
classes agree on the values that the path to it has chosen, and a node too large to compare
is branched again by two more coordinates.  Small nodes are compared exhaustively on their
signatures; classes that look alike are then compared on their full shingle sets, and links
at or above the similarity are kept, as many as it takes to connect them.

A large node whose classes are alike on the whole holds near copies of one text; branching
would only repeat them.  Such nodes, and those still large after ``DEPTH`` branchings, are cut
into chunks that share a few pivots.  Classes that then still lie outside their node's main
group are compared with every chunk of the node, so that no link is lost to the cutting.

A pair at the threshold misses one tree with probability of about 0.25 and all trees with
one in 16,000; likelier pairs miss far less.

Defined cases: texts without words, null ones included, are linked with nothing; a text with
fewer words than a shingle is one shingle; ties and repeated rows share a class; a null id
never names a group unless all its members have none; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm.text_hash import NOT_SPACE, as_bytes, chain, mix, text_words
from civicflow.session import scratch_path
from civicflow.sources.tables import read_table

COORDINATES = 128  # of a signature; their lowest bytes are kept
TREES = 7
DEPTH = 3          # branchings below the root's
BRANCHES = 2
NODE = 512         # classes compared exhaustively
PIVOTS = 8         # classes that all chunks of a large node share
SIGNS = 32         # coordinates whose lowest bits estimate how alike a node's classes are
MAP_ROWS = 4096    # of the bit map that names wanted texts; each has 4 KB, so it never exceeds 16 MB
SLACK = 0.17       # below the threshold, over four standard errors of a signature's estimate

_SEEDS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_set(data: bytes | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of runs of ``words`` words; of the whole if it has fewer."""
    hashes = text_words(data, NOT_SPACE)
    size = min(words, len(hashes))
    if not size:
        return hashes
    return np.unique(chain(*[hashes[i:len(hashes) - size + 1 + i] for i in range(size)]))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least value of each of ``COORDINATES`` hash functions over a set."""
    least = np.full(COORDINATES, 2**32 - 1, dtype=np.uint32)
    for at in range(0, len(shingles), 2048):
        part = shingles[at:at + 2048]
        np.minimum(least, ((part * _SEEDS[:, None]) >> np.uint64(32)).min(axis=1).astype(np.uint32), out=least)
    return least


def sketches(docs: DataFrame, words: int, id_col: str, text_col: str) -> DataFrame:
    """``id``, ``text_hash``, ``n_shingles``, ``class`` (hash of the set), ``signs``, ``roots`` and ``signature``.

    ``roots`` are the whole values of the trees' first coordinates, of which single bytes would
    agree too often by chance.
    """
    schema = pa.schema([("id", pa.int64()), ("text_hash", pa.int64()), ("n_shingles", pa.int64()), ("class", pa.int64()),
                        ("signs", pa.int64()), ("roots", pa.list_(pa.int64())), ("signature", pa.binary())])

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, classes, signs, roots, signatures = [], [], [], [], []
            for data in as_bytes(batch.column(2)):
                shingles = shingle_set(data, words)
                sizes.append(len(shingles))
                classes.append(int(mix(mix(shingles).sum(keepdims=True)).view(np.int64)[0]))
                least = signature(shingles)
                signs.append(int(np.packbits(least[:SIGNS] & 1).view(np.uint32)[0]))
                roots.append(least[:TREES].tolist())
                signatures.append(least.astype(np.uint8).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(classes, pa.int64()),
                 pa.array(signs, pa.int64()), pa.array(roots, pa.list_(pa.int64())), pa.array(signatures, pa.binary())],
                schema=schema)

    return docs.select(docs[id_col].cast("long").alias("id"), F.xxhash64(docs[text_col]).alias("text_hash"),
                       docs[text_col].alias("text")) \
        .mapInArrow(sketch, "id long, text_hash long, n_shingles long, class long, signs long, roots array<long>, "
                            "signature binary")


def _mean_similarity() -> F.Column:
    """How alike the classes of a group are on average.

    Two classes agree on a coordinate as often as they are alike, and else their signs cancel
    out, so the squared mean sign estimates the share of pairs that agree.
    """
    means = [2 * F.avg(F.getbit("signs", F.lit(i))) - 1 for i in range(SIGNS)]
    return sum((m * m for m in means), F.lit(0.0)) / SIGNS


def tree_nodes(classes: DataFrame, similarity: float) -> DataFrame:
    """``node``, ``class`` and ``members``: every node with two classes or more that isn't branched.

    Signatures are only read where a path is chosen, once for each tree: below a branched node they go
    along with its classes.  Elsewhere, what is shuffled by node is two numbers.
    """
    spark = classes.sparkSession
    rows = classes.select("class", "signs", F.posexplode("roots").alias("tree", "value")) \
        .select("class", "signs", F.xxhash64("tree", "value").alias("node"))
    out = None
    for depth in range(DEPTH + 1):
        sizes = rows.groupBy("node").agg(F.count("*").alias("members")).where("members > 1")
        path = scratch_path(spark, f"nodes-{depth}")
        rows.join(sizes, "node").write.parquet(path)
        level = spark.read.parquet(path)
        large = level.where(F.col("members") > NODE)
        if depth == DEPTH or large.isEmpty():
            level = level.select("node", "class", "members")
            return level if out is None else out.unionByName(level)
        alike = large.groupBy("node") \
            .agg((_mean_similarity() >= similarity - SLACK).alias("alike"))
        path = scratch_path(spark, f"large-nodes-{depth}")
        large.join(alike, "node").write.parquet(path)
        large = spark.read.parquet(path)
        done = level.where(F.col("members") <= NODE).select("node", "class", "members") \
            .unionByName(large.where("alike").select("node", "class", "members"))
        out = done if out is None else out.unionByName(done)
        large = large.where("NOT alike")
        coordinate = F.pmod(F.xxhash64("node", "branch"), F.lit(COORDINATES)).cast("int")
        if depth == 0:
            large = large.join(classes.select("class", "signature"), "class")
        rows = large.withColumn("branch", F.explode(F.sequence(F.lit(1), F.lit(BRANCHES)))) \
            .select("class", "signs", "signature", F.xxhash64("node", "branch", F.substring("signature", coordinate + 1, F.lit(1)))
                    .alias("node"))


def _chunked(nodes: DataFrame) -> DataFrame:
    """``node``, ``part``, ``class``: nodes up to ``NODE`` whole, larger ones in chunks with common pivots."""
    chunks = F.ceil(F.col("members") / (NODE // 2)).cast("int")
    large = nodes.where(F.col("members") > NODE).withColumn("draw", F.xxhash64("node", "class"))
    # Pivots are the lowest of the members' draws: an expected PIVOTS of each node.
    low = F.col("draw") / F.lit(2.0**64) + 0.5 < PIVOTS / F.col("members")
    parts = F.when(low, F.sequence(F.lit(0), chunks - 1)).otherwise(F.array(F.pmod("draw", chunks).cast("int")))
    return nodes.where(F.col("members") <= NODE).select("node", F.lit(0).alias("part"), "class") \
        .unionByName(large.select("node", F.explode(parts).alias("part"), "class"))


def _row_key() -> F.Column:
    """Names a text with its id; never null."""
    return F.xxhash64("text_hash", "id")


def _among(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """``texts`` without most rows whose ``key`` isn't wanted, so that few texts are shuffled.

    The bit map has a fixed size; the fuller it is, the more unwanted texts pass.
    """
    slot = F.pmod("key", F.lit(MAP_ROWS * 32768))
    bits = wanted.select(F.shiftright(slot, 15).alias("row"), (slot % 32768).alias("bit")) \
        .groupBy("row").agg(F.bitmap_construct_agg("bit").alias("bits"))
    byte = F.substring("bits", (F.shiftright(slot % 32768, 3) + 1).cast("int"), F.lit(1))
    found = F.getbit(F.conv(F.hex(byte), 16, 10).cast("long"), (slot % 8).cast("int")) == 1
    return texts.withColumn("row", F.shiftright(slot, 15)).join(F.broadcast(bits), "row").where(found) \
        .select(*texts.columns)


def spanning_forest(size: int, near: Callable[[int], np.ndarray]) -> Iterator[tuple[int, int, int]]:
    """``root``, ``from``, ``to`` of links that connect whatever is connected; ``near`` tells what a position is linked to."""
    rest = np.ones(size, dtype=bool)
    for root in range(size):
        if not rest[root]:
            continue
        rest[root] = False
        reached = [root]
        while reached and rest.any():
            at = reached.pop()
            found = np.flatnonzero(near(at) & rest)
            rest[found] = False
            for to in found.tolist():
                reached.append(to)
                yield root, at, to


def _look_alikes(parts: DataFrame, classes: DataFrame, similarity: float) -> DataFrame:
    """``group``, ``class``: the classes of each part that their signatures connect; equal groups once."""
    least = (similarity - SLACK) * COORDINATES

    def compare(table: pa.Table) -> pa.Table:
        names = table["class"].to_numpy()
        signatures = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint8).reshape(-1, COORDINATES)
        members: dict[int, list[int]] = {}
        for root, _, to in spanning_forest(len(names), lambda i: np.count_nonzero(signatures == signatures[i], axis=1) >= least):
            members.setdefault(root, [root]).append(to)
        groups, out = [], []
        for positions in members.values():
            found = names[positions]
            groups.append(np.repeat(mix(mix(found.view(np.uint64)).sum(keepdims=True)).view(np.int64), len(found)))
            out.append(found)
        none = [np.empty(0, np.int64)]
        return pa.table({"group": np.concatenate(groups or none), "class": np.concatenate(out or none)})

    return parts.join(classes.select("class", "signature"), "class").groupBy("node", "part") \
        .applyInArrow(compare, "group long, class long").distinct()


def overlaps(sets: list[np.ndarray]) -> Callable[[int], np.ndarray]:
    """A function that tells how many elements the set at a position shares with each of the non-empty ``sets``."""
    starts = np.cumsum([0] + [len(x) for x in sets])
    distinct, codes = np.unique(np.concatenate(sets), return_inverse=True)

    def shared(i: int) -> np.ndarray:
        held = np.zeros(len(distinct), dtype=np.int8)
        held[codes[starts[i]:starts[i + 1]]] = 1
        return np.add.reduceat(held[codes], starts[:-1], dtype=np.int64)

    return shared


def _confirm(groups: DataFrame, texts: DataFrame, words: int, similarity: float, keys: list[str]) -> DataFrame:
    """``src``, ``dst``: links between full shingle sets that connect whatever in a group is linked.

    Where ``groups`` has a ``known`` component, links are between components, and only classes outside
    the most common one are compared with the others.
    """
    percent = round(similarity * 100)
    tasks = int(groups.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by("class")  # so that groups that overlap find the same links
        names = table["class"].to_numpy()
        sets = [shingle_set(data, words) for data in as_bytes(table["text"])]
        sizes = np.array([len(x) for x in sets])
        shared = overlaps(sets)

        def near(i: int) -> np.ndarray:
            both = shared(i)
            return 100 * both >= percent * (sizes + sizes[i] - both)

        if "known" in table.column_names:
            names = table["known"].to_numpy()
            _, known, counts = np.unique(names, return_inverse=True, return_counts=True)
            pairs = []
            for i in np.flatnonzero(known != counts.argmax()).tolist():
                found = np.flatnonzero(near(i) & (known != known[i]))
                pairs += [(i, found[at]) for at in np.unique(known[found], return_index=True)[1]]
        else:
            pairs = [(i, j) for _, i, j in spanning_forest(len(names), near)]
        a, b = np.array(pairs, dtype=np.int64).reshape(-1, 2).T
        return pa.table({"src": names[a], "dst": names[b]})

    # A fixed number of tasks: small rows here can mean much work, which merging by size would not see.
    return groups.join(texts, "class").repartition(tasks, *keys).groupBy(*keys) \
        .applyInArrow(link, "src long, dst long").distinct()


def _outsiders(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """``node``, ``part``, ``other``, ``class``, ``known``: chunks of large nodes beside those outside the main group.

    Nodes with the same main group, which most trees have, are taken as one named by it, so that its
    classes are compared once.  Those outside are few as a rule and dealt into as few ``other`` chunks as hold them.
    """
    known = nodes.where(F.col("members") > NODE).join(components, F.col("class") == F.col("member"), "left") \
        .select("node", "class", F.coalesce("component", "class").alias("known"))
    counts = known.groupBy("node", "known").agg(F.count("*").alias("n"))
    main = counts.groupBy("node").agg(F.max_by("known", "n").alias("main"), F.count("*").alias("groups")).where("groups > 1")
    merged = known.join(main, "node").select(F.col("main").alias("node"), "class", "known").distinct()
    sizes = merged.groupBy("node").agg(F.count("*").alias("members"), F.count_if(F.col("known") != F.col("node")).alias("beside"))

    def at(count: str) -> tuple[F.Column, F.Column]:
        chunks = F.ceil(F.col(count) / (NODE // 2)).cast("int")
        return F.pmod(F.xxhash64("class"), chunks).cast("int"), F.explode(F.sequence(F.lit(0), chunks - 1))

    (part, parts), (other, others) = at("members"), at("beside")
    mixed = merged.join(sizes, "node")
    return mixed.select("node", part.alias("part"), others.alias("other"), "class", "known") \
        .unionByName(mixed.where("known != node").select("node", parts.alias("part"), other.alias("other"), "class", "known")) \
        .distinct()


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def linked_components(links: DataFrame) -> DataFrame:
    """``member``, ``component``: one member's name for all that ``src`` and ``dst`` of the links connect.

    Each round merges every node into its least neighbour and keeps the links between what is left.
    Names are hashes, so chains of ever smaller neighbours stay short and few rounds are needed.
    """
    labels = links.select(F.col("src").alias("member"), F.col("src").alias("component")).limit(0)
    first = True
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        merged = _stored(both.groupBy("src").agg(F.least("src", F.min("dst")).alias("into")), "merged")
        if first:
            labels, first = merged.select(F.col("src").alias("member"), F.col("into").alias("component")), False
        else:
            labels = labels.join(merged, F.col("component") == F.col("src"), "left") \
                .select("member", F.coalesce("into", "component").alias("component"))
        ends = merged.select(F.col("src").alias("dst"), F.col("into").alias("dst_into"))
        links = _stored(links.join(merged, "src").join(ends, "dst").where("into <> dst_into")
                        .select(F.col("into").alias("src"), F.col("dst_into").alias("dst")).distinct(), "links-left")
    return _stored(labels, "components")


def near_duplicate_groups(docs: DataFrame, words: int = 5, similarity: float = 0.8, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """``id``, ``text_hash``, ``n_shingles`` and ``component_id``, the least id of the row's group."""
    rows = _stored(sketches(docs, words, id_col, text_col), "sketches")
    classes = _stored(rows.where("n_shingles > 0").groupBy("class").agg(
        F.first("signs").alias("signs"), F.first("roots").alias("roots"), F.first("signature").alias("signature"),
        F.min(_row_key()).alias("key")), "classes")
    nodes = tree_nodes(classes, similarity)
    groups = _stored(_look_alikes(_chunked(nodes), classes, similarity), "groups")

    compared = groups.select("class").union(nodes.where(F.col("members") > NODE).select("class")).distinct()
    wanted = _stored(classes.select("class", "key").join(compared, "class"), "wanted")
    texts = docs.select(docs[id_col].cast("long").alias("id"), F.xxhash64(docs[text_col]).alias("text_hash"),
                        docs[text_col].alias("text")).select(_row_key().alias("key"), "text")
    texts = _stored(_among(texts, wanted).groupBy("key").agg(F.first("text").alias("text")).join(wanted, "key")
                   .select("class", "text"), "texts")
    links = _stored(_confirm(groups, texts, words, similarity, ["group"]), "links")
    components = linked_components(links)
    placed = rows.join(components, F.col("class") == F.col("member"), "left") \
        .select("id", "text_hash", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component", "class")).alias("group"))
    if not nodes.where(F.col("members") > NODE).isEmpty():
        more = linked_components(_stored(_confirm(_outsiders(nodes, components), texts, words, similarity,
                                                  ["node", "part", "other"]), "more-links"))
        placed = placed.join(more, F.col("group") == F.col("member"), "left") \
            .select("id", "text_hash", "n_shingles", F.coalesce("component", "group").alias("group"))
    least = placed.where("group IS NOT NULL").groupBy("group").agg(F.min("id").alias("least"))
    return placed.join(least, "group", "left").select(
        "id", "text_hash", "n_shingles", F.when(F.col("group").isNull(), F.col("id")).otherwise(F.col("least"))
        .alias("component_id"))


def drop_near_duplicates(docs: DataFrame, words: int = 5, similarity: float = 0.8, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group: that of the least id, once if it is repeated."""
    groups = near_duplicate_groups(docs, words, similarity, id_col, text_col)
    seen = groups.groupBy("id", "text_hash").agg(
        F.bool_or(F.col("id").eqNullSafe(F.col("component_id"))).alias("kept"), F.count("*").alias("copies"))
    keep = seen.where("kept").select(F.struct("id", "text_hash").alias("key"), "copies")
    key = F.struct(docs[id_col].cast("long").alias("id"), F.xxhash64(docs[text_col]).alias("text_hash"))
    rows = docs.select(key.alias("key"), F.struct(*[docs[c] for c in docs.columns]).alias("row")).join(keep, "key")
    single = rows.where("copies = 1").select("row.*")
    if keep.where("copies > 1").isEmpty():
        return single
    repeated = rows.where("copies > 1").groupBy("key").agg(F.first("row").alias("row"))
    return single.unionByName(repeated.select("row.*"))


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group all documents whose sets of four-word shingles are at least 80 % alike."""
    out = near_duplicate_groups(read_table(spark, sf_dir, "documents"), words=4)
    return out.select(F.col("id").alias("doc_id"), "n_shingles", "component_id",
                      F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
