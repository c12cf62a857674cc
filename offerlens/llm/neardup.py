"""Near-duplicate documents by a chosen-path similarity join.

Each text is the set of its word shingles. Equal sets form one class at once, however many copies there are, and the
join runs over classes. Every tree sends a class from node to node: at each level the class's smallest shingle under
that level's hash function picks the next node, so sets that overlap much tend to stay together. Nodes that are small
enough are compared exhaustively, first by sketch, then on the full sets of what may be similar; larger nodes branch
once more. Independent trees repeat this, and one meeting of a pair in any tree is enough to find its link.

With 16 trees, a pair at the threshold of 0.8 stays unseen with a probability below 1e-10 where the first level
is small enough, and about 3e-5 where three levels are needed. Nodes that are still large after the last level are
compared block by block, so none is skipped.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.llm.components import components
from offerlens.llm.storage import stored
from offerlens.llm.words import SPACED, shingle_hashes, text_groups, word_hashes

TREES, LEVELS = 16, 5
#: Classes that are compared exhaustively in one place.
NODE_SIZE = 1024
#: Sketches of sets at the threshold fall this many standard deviations below it at most.
SKETCH_MARGIN = 4.5

_FACTORS = np.random.default_rng(40_009).integers(1, 2**62, TREES * LEVELS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(column: pa.Array, length: int):
    """Yield (first row, sorted distinct shingles, number of each row's first one) for groups of texts."""
    for row, data, offsets in text_groups(column):
        words, firsts = word_hashes(data, offsets, SPACED)
        shingles, firsts = shingle_hashes(words, firsts, length)
        sets = [np.unique(shingles[i:j]) for i, j in zip(firsts[:-1], firsts[1:], strict=True)]
        yield row, np.concatenate(sets), np.concatenate([[0], np.cumsum([len(s) for s in sets])])


def _sketched(docs: DataFrame, length: int) -> DataFrame:
    """Per row: ``doc_id``, ``text_key``, ``n_shingles``, ``set_id`` (null for an empty set), ``path``, the
    smallest shingle under each level's hash function, and ``sketch``, a byte of each."""
    def run(batches):
        for batch in batches:
            for row, sets, firsts in shingle_sets(batch["text"], length):
                sizes = np.diff(firsts)
                full, keys = sizes > 0, []
                for i, j in zip(firsts[:-1], firsts[1:], strict=True):
                    digest = blake2b(sets[i:j].tobytes(), digest_size=8).digest()
                    keys.append(int.from_bytes(digest, "little", signed=True) if j > i else None)
                path = np.zeros((len(sizes), len(_FACTORS)), np.uint64)
                if full.any():
                    for level, factor in enumerate(_FACTORS):
                        path[full, level] = np.minimum.reduceat(sets * factor, firsts[:-1][full])
                flat = pa.array(path.view(np.int64).ravel())
                steps = np.arange(len(sizes) + 1, dtype=np.int32) * len(_FACTORS)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(row, len(sizes)), batch["text_key"].slice(row, len(sizes)),
                     pa.array(sizes), pa.array(keys, pa.int64()), pa.ListArray.from_arrays(pa.array(steps), flat),
                     pa.array([x.tobytes() for x in (path >> np.uint64(24)).astype(np.uint8)], pa.binary())],
                    ["doc_id", "text_key", "n_shingles", "set_id", "path", "sketch"])

    return (docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
            .mapInArrow(run, "doc_id long, text_key long, n_shingles long, set_id long, path array<long>, "
                             "sketch binary"))


def _small_nodes(classes: DataFrame) -> DataFrame:
    """``node`` and ``set_id`` for all nodes of 2 to ``NODE_SIZE`` classes at which the trees end."""
    step = lambda tree, level: F.element_at("path", (tree * LEVELS + level + 1).cast("int"))
    trees = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree")
    at = classes.select("set_id", "path", trees).select("set_id", "tree", F.xxhash64("tree", step(F.col("tree"), 0))
                                                        .alias("node"))
    found = []
    for level in range(1, LEVELS + 1):
        sizes = stored(at.groupBy("node").agg(F.count("*").alias("size")).where("size > 1"), "nodes")
        met = at.join(sizes, "node")
        found.append(met.where(F.col("size") <= NODE_SIZE).select("node", "set_id"))
        large = met.where(F.col("size") > NODE_SIZE)
        if sizes.where(F.col("size") > NODE_SIZE).isEmpty():
            break
        if level < LEVELS:
            at = stored(large.join(classes, "set_id").select(
                "set_id", "tree", F.xxhash64("node", step(F.col("tree"), level)).alias("node")), "members")
        else:
            # Each class joins every pair of blocks that has its own block, so any two classes still meet.
            blocks = F.ceil(F.col("size") / (NODE_SIZE // 2)).cast("int")
            own = F.pmod(F.xxhash64("set_id", "node"), blocks).cast("int")
            other = F.explode(F.sequence(F.lit(0), blocks - 1))
            found.append(large.select("node", "set_id", own.alias("own"), other.alias("other")).select(
                F.xxhash64("node", F.least("own", "other"), F.greatest("own", "other")).alias("node"), "set_id"))
    nodes = found[0]
    for more in found[1:]:
        nodes = nodes.union(more)
    return nodes


def joined_groups(linked: np.ndarray) -> np.ndarray:
    """For a symmetric matrix of links, the smallest row that each row reaches."""
    low = np.arange(len(linked))
    while True:
        reach = np.where(linked, low[None, :], len(linked)).min(1, initial=len(linked))
        new = np.minimum(low, reach)
        new = new[new]
        if (new == low).all():
            return low
        low = new


def _alike(nodes: DataFrame, classes: DataFrame, threshold: float) -> DataFrame:
    """``cluster`` and ``set_id``: the parts of each node that sketches can't tell to be dissimilar, each part once."""
    least = len(_FACTORS) * threshold - SKETCH_MARGIN * (len(_FACTORS) * threshold * (1 - threshold)) ** 0.5

    def run(batches):
        for batch in batches:
            clusters, members = [], []
            for node in batch["members"]:
                ids = np.asarray(node.values.field("set_id"))
                sketch = np.frombuffer(b"".join(node.values.field("sketch").to_pylist()), np.uint8)
                sketch = sketch.reshape(len(ids), -1).T
                same = np.zeros((len(ids), len(ids)), np.uint8)
                for values in sketch:
                    same += values[:, None] == values[None, :]
                linked = same >= least
                if linked.sum() == len(ids):
                    continue
                low = joined_groups(linked)
                for group in np.flatnonzero(np.bincount(low) > 1):
                    part = np.sort(ids[low == group])
                    clusters += [int.from_bytes(blake2b(part.tobytes(), digest_size=8).digest(), "little",
                                                signed=True)] * len(part)
                    members += part.tolist()
            yield pa.RecordBatch.from_arrays([pa.array(clusters, pa.int64()), pa.array(members, pa.int64())],
                                             ["cluster", "set_id"])

    return (nodes.join(classes.select("set_id", "sketch"), "set_id")
            .groupBy("node").agg(F.collect_list(F.struct("set_id", "sketch")).alias("members"))  # at most NODE_SIZE
            .select("members").mapInArrow(run, "cluster long, set_id long").distinct())


def set_links(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Matrix of the pairs whose intersection is at least ``percent`` % of their union, counted on the full sets."""
    sizes = np.array([len(s) for s in sets])
    rows = np.repeat(np.arange(len(sets)), sizes)
    _, columns, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts[columns] > 1
    rows, columns = rows[shared], (np.cumsum(counts > 1) - 1)[columns[shared]]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    common = np.zeros((len(sets), len(sets)), np.float64)
    width = 4096
    for first in range(0, int(columns.max(initial=-1)) + 1, width):
        i, j = np.searchsorted(columns, [first, first + width])
        block = np.zeros((len(sets), width), np.float32)
        block[rows[i:j], columns[i:j] - first] = 1
        common += block @ block.T
    common[np.diag_indices(len(sets))] = sizes
    return 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)


def _confirmed(clusters: DataFrame, texts: DataFrame, length: int, percent: int) -> DataFrame:
    """``a`` and ``b``: one link from each class to the smallest class that it reaches within its cluster."""
    def run(table: pa.Table) -> pa.Table:
        sets = []
        for _, found, firsts in shingle_sets(table["text"].combine_chunks(), length):
            sets += [found[i:j] for i, j in zip(firsts[:-1], firsts[1:], strict=True)]
        ids = table["set_id"].to_numpy()
        low = joined_groups(set_links(sets, percent))
        other = low != np.arange(len(ids))
        return pa.table({"a": ids[other], "b": ids[low[other]]})

    return clusters.join(texts, "set_id").groupBy("cluster").applyInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group rows whose shingle sets have an intersection of at least ``percent`` % of their union.

    Returns per row ``doc_id``, ``text_key`` (hash of the text), ``n_shingles``, ``group_id``, the smallest ``doc_id``
    that links lead to, and ``group_key``, which no two groups share. Words end at ASCII white space and A-Z count as a-z. A text with fewer words than
    a shingle is one shingle; a null text or one without words has no shingle, links with nothing and is its own
    group, without a key. Rows that share a ``doc_id`` are separate rows; rows without one are grouped, but lend their group an id
    only as null. Other columns are left out.
    """
    rows = stored(_sketched(docs, shingle_words), "sketches")
    classes = stored(
        rows.where("set_id is not null").groupBy("set_id")
        .agg(F.min("text_key").alias("text_key"), F.min("doc_id").alias("doc_id"), F.min("path").alias("path"),
             F.min("sketch").alias("sketch")), "classes")
    clusters = stored(_alike(_small_nodes(classes), classes, percent / 100), "clusters")
    wanted = classes.join(clusters.select("set_id").distinct(), "set_id", "left_semi").select("set_id", "text_key")
    texts = (docs.select(F.xxhash64("text").alias("text_key"), "text").join(wanted, "text_key")
             .groupBy("set_id").agg(F.min("text").alias("text")))
    links = components(_confirmed(clusters, texts, shingle_words, percent))
    group = classes.select("set_id", "doc_id").join(links.withColumnRenamed("id", "set_id"), "set_id")
    best = group.groupBy("component").agg(F.min("doc_id").alias("group_id"))
    linked = group.join(best, "component").select("set_id", "group_id", "component")
    groups = stored(classes.select("set_id", "doc_id").join(linked, "set_id", "left").select(
        "set_id", F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("group_id")).alias("group_id"),
        F.coalesce("component", "set_id").alias("group_key")), "groups")
    return rows.join(groups, "set_id", "left").select(
        "doc_id", "text_key", "n_shingles",
        F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("group_id")).alias("group_id"), "group_key")


def without_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group, the one with the smallest ``doc_id``, and all its columns.

    Texts without words are nobody's near-duplicates and stay. Of rows that repeat both id and text, one stays.
    """
    found = near_duplicates(docs, shingle_words, percent).where("group_key is not null")
    place = F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")
    rows = found.groupBy("group_key", "doc_id", "text_key").agg(F.count("*").alias("copies"))
    first = rows.groupBy("group_key").agg(F.min(place).alias("first"))
    # Most groups have one row, which nothing below concerns.
    rows = stored(rows.join(first, "group_key").withColumn("is_first", F.col("first") == place)
                  .where("copies > 1 or not is_first")
                  .select(F.col("doc_id").alias("found_id"), F.col("text_key").alias("found_key"), "is_first"), "repeats")
    # Rows travel whole, so no column of theirs meets one of the groups.
    keyed = docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("text_key"))
    same = F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("text_key") == F.col("found_key"))
    alone = keyed.join(rows, same, "left_anti")
    repeated = keyed.join(rows.where("is_first"), same, "left_semi").dropDuplicates(["doc_id", "text_key"])
    return alone.union(repeated).select("row.*")
