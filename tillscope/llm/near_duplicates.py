"""Documents whose sets of word shingles overlap almost wholly, found exactly.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold t.  The join is size-aware.  Put the shingles of all sets in one
fixed order, rare ones first.  Two sets that link then share a shingle among the
first ``p = n - ceil(t * n) + 1`` of each, and two shingles among the first
``p + 1``.

* Small sets are *light*: each enumerates the two-element subsets of its first
  ``p + 1`` shingles, and equal subsets bring sets together.
* Large sets are *heavy*, since their subsets would be too many: they look
  through the inverted lists of their first ``p`` shingles.

The boundary between both is where the total cost over the sizes at hand is
least.  Where a match stands in a set limits the overlap that is still possible,
so most chance matches end there; the others are compared exactly.

Equal sets count as one node from the start, and within a list all sets are
first compared with the one in its middle only.  What that leaves apart is then
compared with the rest of its lists, and nothing else: a group of thousands of
near copies costs a few comparisons for each copy, and yet no link between two
groups is lost.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillscope.llm import words
from tillscope.llm.components import components
from tillscope.llm.tables import read, small_side, without, written

#: Shingles put last in the order, as 64-bit numbers (2 MB); a smaller list costs time, never links.
COMMON_SHINGLES = 1 << 18
#: Inverted lists are expected to be this long when costs are weighed.
LIST_LENGTH = 4
#: Sizes above this one are heavy at any cost.
LARGEST_LIGHT = 400


def shingle_sets(texts: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and sorted distinct shingle hashes of each text.

    A text with fewer words than ``width`` has its whole word sequence as its
    only shingle; one without words has none.
    """
    for block in words.blocks(texts, words.BLANK_SEPARATED):
        grams = words.ngrams(block.hashes, width)
        for i, (start, end) in enumerate(zip(block.edges[:-1], block.edges[1:])):
            if end - start >= width:
                found = np.sort(grams[start : end - width + 1])
                found = found[np.append(True, found[1:] != found[:-1])]
            elif end > start:
                found = words.whole(block.hashes[start:end])
            else:
                found = grams[:0]
            yield block.first + i, found


def _sizes_and_nodes(width: int):
    """Number of shingles and a hash of the set of them; the hash is null for an empty set."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.zeros(len(batch), np.int64)
            nodes = np.zeros(len(batch), np.uint64)
            for row, found in shingle_sets(batch.column(1), width):
                sizes[row] = len(found)
                nodes[row] = np.sum(words.mixed(found + np.uint64(1)), dtype=np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes), pa.array(nodes.view(np.int64), mask=sizes == 0)],
                ["doc_id", "n_shingles", "node"],
            )

    return run


def _repeated(width: int):
    """Shingles that several texts of a part share, with the number of these texts.

    A part ends after four million shingles, so that a task holds no more.
    """

    def counts(held: list[np.ndarray]) -> pa.RecordBatch:
        found, times = np.unique(np.concatenate(held), return_counts=True)
        often = times > 1
        return pa.RecordBatch.from_arrays(
            [pa.array(found[often].view(np.int64)), pa.array(times[often])], ["shingle", "times"]
        )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for _, found in shingle_sets(batch.column(0), width):
                held.append(found)
                size += len(found)
                if size > 4_000_000:
                    yield counts(held)
                    held, size = [], 0
        if held:
            yield counts(held)

    return run


def common_shingles(texts: DataFrame, width: int, limit: int = COMMON_SHINGLES) -> np.ndarray:
    """The most frequent shingles of a one-column table of texts, rarest of them first.

    Every part of the input reports the shingles that it holds more than once, so
    a count is short by one for each other part at most.  The counts only put the
    shingles in order, which changes the cost of the join and not its result.
    """
    rows = (
        texts.mapInArrow(_repeated(width), "shingle long, times long")
        .groupBy("shingle")
        .agg(F.sum("times").alias("times"))
        .where("times >= 8")
        .orderBy(F.desc("times"), "shingle")
        .limit(limit)
        .toArrow()
    )
    return rows["shingle"].to_numpy()[::-1].astype(np.int64).view(np.uint64)


def needed_overlap(size: int, percent: int) -> int:
    """Smallest overlap with a set of ``size`` that any linked set can have."""
    return -(-percent * size // 100)


def light_limit(sizes: list[tuple[int, int]], percent: int, list_length: float = LIST_LENGTH) -> int:
    """Largest size of a light set, from pairs of a size and its number of sets.

    A light set costs one key for each two-element subset, a heavy one a key for
    each shingle and a look through its list.  Sets just below the limit cost
    both, since they can link with larger ones.
    """

    def cost(limit: int) -> float:
        total = 0.0
        for size, count in sizes:
            p = size - needed_overlap(size, percent) + 1
            total += count * p * (p + 1) / 2 * (size <= limit)
            total += count * p * (1 + list_length) * (100 * size >= percent * (limit + 1))
        return total

    return min(range(0, LARGEST_LIGHT + 1), key=cost)


def _keys(width: int, percent: int, limit: int, common):
    """Keys under which linked sets meet: (key, node, size, reach).

    ``reach`` is the largest overlap possible if no earlier shingle matches.
    """
    first, second = (np.uint64(x) for x in (0xD6E8FEB86659FD93, 0xA0761D6478BD642F))
    pairs: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = common.value
        by_hash = np.argsort(order)
        ranked = order[by_hash]

        def prefix(found: np.ndarray, length: int) -> np.ndarray:
            if not len(ranked):
                return found[:length]
            place = np.minimum(np.searchsorted(ranked, found), len(ranked) - 1)
            is_common = ranked[place] == found
            rare = found[~is_common][:length]
            if len(rare) == length:
                return rare
            rest = found[is_common][np.argsort(by_hash[place[is_common]])]
            return np.concatenate([rare, rest[: length - len(rare)]])

        def batch_of(out: list[tuple]) -> pa.RecordBatch:
            lengths = [len(x[0]) for x in out]
            keys = np.concatenate([x[0] for x in out]).view(np.int64)
            nodes = np.repeat(np.array([x[1] for x in out], np.uint64), lengths).view(np.int64)
            sizes = np.repeat(np.array([x[2] for x in out], np.int32), lengths)
            reach = np.concatenate([x[3] for x in out]).astype(np.int32)
            return pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (keys, nodes, sizes, reach)], ["key", "node", "size", "reach"]
            )

        for batch in batches:
            out, held = [], 0
            for _, found in shingle_sets(batch.column(0), width):
                size = len(found)
                p = size - needed_overlap(size, percent) + 1
                if 100 * size < percent * (size + 1):
                    continue  # only an equal set reaches the threshold
                node = np.sum(words.mixed(found + np.uint64(1)), dtype=np.uint64)
                start = prefix(found, p + 1)
                if size <= limit:
                    if p not in pairs:
                        pairs[p] = np.triu_indices(p + 1, 1)
                    i, j = pairs[p]
                    out.append((words.mixed(start[i] * first + start[j] * second), node, size, size - j + 1))
                    held += len(j)
                if 100 * size >= percent * (limit + 1):
                    out.append((start[:p], node, size, size - np.arange(p)))
                    held += p
                if held > 500_000:
                    yield batch_of(out)
                    out, held = [], 0
            if out:
                yield batch_of(out)

    return run


def _can_link(a: str, b: str, percent: int):
    """Whether two keys' reaches leave room for the overlap that their sizes need."""
    least = F.least(F.col(f"{a}.reach"), F.col(f"{b}.reach"))
    return (100 + percent) * least >= percent * (F.col(f"{a}.size") + F.col(f"{b}.size"))


def _whole_sets(width: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, found in shingle_sets(batch.column(1), width):
                values = pa.array(found.view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, 1), pa.ListArray.from_arrays([0, len(values)], values)],
                    ["node", "shingles"],
                )

    return run


def _linked(pairs: DataFrame, docs: DataFrame, nodes: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) of nodes whose sets reach the threshold, compared exactly."""
    wanted = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    wanted = written(wanted.join(nodes, "node"), "compared")
    texts = docs.join(small_side(wanted, wanted.count()), "doc_id").select("node", "text")
    sets = texts.mapInArrow(_whole_sets(width), "node long, shingles array<long>")
    left, right = sets.toDF("a", "of_a"), sets.toDF("b", "of_b")
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return (
        pairs.join(left, "a")
        .join(right, "b")
        .where((100 + percent) * shared >= percent * (F.size("of_a") + F.size("of_b")))
        .select("a", "b")
    )


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of linked documents: (doc_id, n_shingles, component_id).

    ``docs`` has doc_id (long) and text; other columns are ignored.  Documents
    link when ``100 * intersection >= percent * union`` for their sets of
    ``width``-word shingles.  ``component_id`` is the smallest doc_id reachable
    by links.  A null, empty or blank text has no shingles, links with nothing
    and is a group of its own, as is a row with a null doc_id and no equal set.
    Rows that repeat a doc_id are each returned.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    sets = written(docs.mapInArrow(_sizes_and_nodes(width), "doc_id long, n_shingles long, node long"), "sets")
    nodes = written(sets.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id")), "nodes")
    sizes = sets.where(F.col("n_shingles") <= LARGEST_LIGHT).groupBy("n_shingles").count().collect()
    limit = light_limit([tuple(r) for r in sizes], percent)

    common = spark.sparkContext.broadcast(common_shingles(docs.select("text"), width))
    keys = docs.select("text").mapInArrow(
        _keys(width, percent, limit, common), "key long, node long, size int, reach int"
    )
    by_key = Window.partitionBy("key")
    lists = (
        keys.withColumn("low", F.min("node").over(by_key))
        .withColumn("high", F.max("node").over(by_key))
        .where("low != high")
        .select("key", "node", "size", "reach")
    )
    lists = written(lists, "lists").distinct()

    middle = F.max(F.struct((F.col("reach") - F.col("size")).alias("rare"), "size", "node", "reach"))
    stars = (
        lists.withColumn("m", middle.over(by_key))
        .select(F.struct("node", "size", "reach").alias("x"), "m")
        .where(F.col("x.node") != F.col("m.node"))
        .where(_can_link("x", "m", percent))
        .select(F.least("x.node", "m.node").alias("a"), F.greatest("x.node", "m.node").alias("b"))
    )
    stars = written(stars.distinct(), "stars")
    links = written(_linked(stars, docs, nodes, width, percent), "links")

    more = written(_apart(lists, components(links), percent).join(stars, ["a", "b"], "left_anti"), "rest")
    links = links.union(_linked(more, docs, nodes, width, percent))
    roots = nodes.join(components(links), "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = roots.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    found = roots.join(smallest, "root").select("node", "component_id")
    return sets.join(found, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def _apart(lists: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """Pairs of nodes of one list that may link and are in different components so far.

    Of two components in a list, one at least is not its largest; so only members
    of the others look through the list.
    """
    by_key, by_root = Window.partitionBy("key"), Window.partitionBy("key", "root")
    told = (
        lists.join(roots, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
        .withColumn("largest", F.count("*").over(by_root))
        .withColumn("largest", F.max(F.struct("largest", "root")).over(by_key)["root"])
        .withColumn("apart", F.max(F.col("root") != F.col("largest")).over(by_key))
        .where("apart")
    )
    told = written(told.drop("apart"), "apart")
    x, y = told.where("root != largest").alias("x"), told.alias("y")
    once = (F.col("y.root") == F.col("y.largest")) | (F.col("x.node") < F.col("y.node"))
    return (
        x.join(
            y,
            (F.col("x.key") == F.col("y.key"))
            & (F.col("x.root") != F.col("y.root"))
            & once
            & _can_link("x", "y", percent),
        )
        .select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b"))
        .distinct()
    )


def four_word_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents sharing 85 % of their four-word shingles."""
    return near_duplicates(read(spark, data_dir, "documents"), width=4, percent=85)


def without_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group left, the one with the smallest doc_id.

    Of rows that repeat a doc_id one stays; rows with a null doc_id all stay.
    """
    groups = written(near_duplicates(docs, width, percent), "groups")
    kept = without(docs, groups.where("component_id != doc_id").select("doc_id"))
    repeated = groups.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    repeated = written(repeated, "repeated")
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)
    return without(kept, repeated).union(once)
