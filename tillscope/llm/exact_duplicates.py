"""Texts that are equal apart from white space, found through an index of what is already known.

A collection grows by deliveries.  For the texts that it holds, an *index* has one
entry for each distinct digest: the row that stays, its length, and how many rows have
this text.  The index is cut into shards by digest.  A shard is one row with a minimal
perfect hash function, which gives each of its digests a slot of its own in a table
without gaps.

A new delivery is first grouped by digest, so that thousands of copies look up once.
The function leads unknown digests to some slot too; the full digest stored there, compared
byte by byte, tells them apart.  Known ones are repeats and join the entry that they found.
The others form groups of their own.

The function is a cascade of bit arrays.  A digest sets a bit of the first array; where
several collide, all of them go on to the next one.  Its slot is the number of bits set
before its own.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.llm.tables import read, small_side, written
from tillscope.llm.words import mixed

#: Digests of a shard at most, on average; its row takes about 70 bytes for each.
SHARD_DIGESTS = 100_000
#: Bits of an array for each digest that reaches it.
SPARSENESS = 2
#: Stands for a missing doc_id, so that any other one is preferred.
NO_ID = (1 << 63) - 1

#: The text, the row that stays (doc_id, row), its length, and the number of rows with the text.
GROUP = "digest binary, doc_id long, row long, length long, copies long"
INDEX = "shard long, bits binary, starts binary, ranks binary, digests binary, entries binary"
_ENTRY = ["doc_id", "row", "length", "copies"]
_ODD = np.random.default_rng(11).integers(0, 1 << 63, (64, 4), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class PerfectHash(NamedTuple):
    """Bit arrays of all levels in a row, where each starts, and the bits set before each 64th bit."""

    bits: np.ndarray
    starts: np.ndarray
    ranks: np.ndarray


def _places(digests: np.ndarray, level: int, size: int) -> np.ndarray:
    sums = (digests * _ODD[level % len(_ODD)]).sum(1, dtype=np.uint64)
    return (mixed(sums + np.uint64(level)) % np.uint64(size)).astype(np.int64)


def perfect_hash(digests: np.ndarray) -> PerfectHash:
    """A minimal perfect hash function of distinct digests, each a row of four 64-bit numbers."""
    levels, rest = [np.zeros(0, bool)], digests
    while len(rest):
        size = -(-SPARSENESS * len(rest) // 64) * 64
        place = _places(rest, len(levels), size)
        hits = np.bincount(place, minlength=size)
        levels.append(hits == 1)
        rest = rest[hits[place] > 1]
    bits = np.concatenate(levels)
    ranks = np.append(0, np.cumsum(bits.reshape(-1, 64).sum(1)))
    return PerfectHash(np.packbits(bits), np.cumsum([len(x) for x in levels]), ranks)


def slots(function: PerfectHash, digests: np.ndarray) -> np.ndarray:
    """The slot of each digest; any slot, or -1, for one that the function was not made for."""
    bits = np.unpackbits(function.bits)
    blocks = bits.reshape(-1, 64)
    before = (np.cumsum(blocks, 1) - blocks).reshape(-1)
    found, left = np.full(len(digests), -1), np.arange(len(digests))
    for level, (start, end) in enumerate(zip(function.starts[:-1], function.starts[1:]), 1):
        place = start + _places(digests[left], level, end - start)
        hit = bits[place] == 1
        found[left[hit]] = function.ranks[place[hit] // 64] + before[place[hit]]
        left = left[~hit]
    return found


def _digests(groups: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(groups["digest"].to_pylist()), np.uint64).reshape(-1, 4)


def _entries(groups: pa.Table) -> np.ndarray:
    return np.stack([groups[x].to_numpy() for x in _ENTRY], 1)


def _groups(digests: np.ndarray, entries: np.ndarray) -> pa.Table:
    stored = pa.py_buffer(np.ascontiguousarray(digests))
    column = pa.FixedSizeBinaryArray.from_buffers(pa.binary(32), len(digests), [None, stored]).cast(pa.binary())
    return pa.table([column, *map(pa.array, np.ascontiguousarray(entries.T))], ["digest", *_ENTRY])


def _shard(key: tuple, groups: pa.Table) -> pa.Table:
    digests, entries = _digests(groups), _entries(groups)
    function = perfect_hash(digests)
    order = np.argsort(slots(function, digests))
    parts = [*function, digests[order], entries[order]]
    names = [x.split()[0] for x in INDEX.split(", ")]
    return pa.table([pa.array([x]) for x in (key[0].as_py(), *(p.tobytes() for p in parts))], names)


def _looked_up(key: tuple, groups: pa.Table, index: pa.Table) -> pa.Table:
    """The entries of one shard and the new groups, known texts joined."""
    digests, entries = _digests(groups), _entries(groups)
    if not index.num_rows:
        return _groups(digests, entries)
    row = index.to_pylist()[0]
    starts, ranks = (np.frombuffer(row[x], np.int64) for x in ("starts", "ranks"))
    function = PerfectHash(np.frombuffer(row["bits"], np.uint8), starts, ranks)
    known = np.frombuffer(row["digests"], np.uint64).reshape(-1, 4)
    held = np.frombuffer(row["entries"], np.int64).reshape(-1, len(_ENTRY)).copy()
    slot = slots(function, digests)
    repeat = (slot >= 0) & (known[slot] == digests).all(1)
    slot, new = slot[repeat], entries[repeat]
    old = held[slot]
    longer, as_long = new[:, 2] > old[:, 2], new[:, 2] == old[:, 2]
    better = longer | as_long & ((new[:, 0] < old[:, 0]) | (new[:, 0] == old[:, 0]) & (new[:, 1] < old[:, 1]))
    held[slot] = np.where(better[:, None], new, old)
    held[slot, 3] = old[:, 3] + new[:, 3]
    return _groups(np.concatenate([known, digests[~repeat]]), np.concatenate([held, entries[~repeat]]))


def text_digests(docs: DataFrame) -> DataFrame:
    """Digest of every whole text without its white space, and its length: (row, doc_id, length, digest).

    ``row`` numbers the rows; it stays the same only once the result is written.
    """
    text = F.coalesce("text", F.lit(""))
    bare = text
    for blank in " \n\t\r\v\f":
        bare = F.replace(bare, F.lit(blank), F.lit(""))
    return docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"),
        F.length(text).cast("long").alias("length"),
        F.unhex(F.sha2(bare.cast("binary"), 256)).alias("digest"),
    )


def text_groups(digests: DataFrame) -> DataFrame:
    """One row for each distinct digest, as in ``GROUP``: the longest text stays, then the smallest doc_id."""
    first = F.max(F.struct("length", (-F.col("doc_id")).alias("id"), (-F.col("row")).alias("row"))).alias("first")
    return digests.groupBy("digest").agg(first, F.count("*").alias("copies")).select(
        "digest", (-F.col("first.id")).alias("doc_id"), (-F.col("first.row")).alias("row"), "first.length", "copies"
    )


def _sharded(groups: DataFrame, shards: int) -> DataFrame:
    return groups.withColumn("shard", F.pmod(F.xxhash64("digest"), F.lit(shards)))


def shard_count(spark: SparkSession, groups: int) -> int:
    """Shards for so many groups: none grows too large, and there are some for every task."""
    return max(2 * int(spark.conf.get("spark.sql.shuffle.partitions")), -(-groups // SHARD_DIGESTS))


def build_index(groups: DataFrame, shards: int) -> DataFrame:
    """The index of distinct texts, one row for each shard."""
    return _sharded(groups, shards).groupBy("shard").applyInArrow(_shard, INDEX)


def add_groups(index: DataFrame, groups: DataFrame, shards: int) -> DataFrame:
    """The groups held by an index of ``shards`` shards together with new ones."""
    new = _sharded(groups, shards).groupBy("shard")
    return new.cogroup(index.groupBy("shard")).applyInArrow(_looked_up, GROUP)


def _with_groups(rows: DataFrame, groups: DataFrame, total: int) -> DataFrame:
    """``rows`` with the entry of their text.

    A text held by more than a thousandth of all rows would fill one task of a join;
    there are fewer than a thousand such texts, so these are sent to all tasks.
    """
    shared = groups.where("copies > 1").select("digest", *(F.col(x).alias(f"keep_{x}") for x in ("doc_id", "row")), "copies")
    common = shared.where(F.col("copies") * 1000 > total)
    others = shared.where(F.col("copies") * 1000 <= total)
    rest = rows.join(F.broadcast(common.select("digest")), "digest", "left_anti")
    rest = rest.join(small_side(others, others.count(), 500_000), "digest", "left")
    return rows.join(F.broadcast(common), "digest").unionByName(rest)


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """The group of equal texts of every document: (doc_id, keep_id, group_size, kept, text_sha256).

    Texts are equal if they differ only in white space (space and the control
    characters 9 to 13).  Of a group the longest text stays, then the one with the
    smallest doc_id.  The documents with the lower half of the range of ids count as
    known and are indexed; the others are looked up as a new delivery.

    A null text equals an empty one.  A row without a doc_id comes after all others with
    a text of the same length.  Of rows that repeat a doc_id and a text, one is kept.  Columns
    of ``docs`` other than doc_id and text are ignored.
    """
    spark = docs.sparkSession
    rows = written(text_digests(docs), "digests")
    low, high, total = rows.where(F.col("doc_id") < NO_ID).agg(F.min("doc_id"), F.max("doc_id"), F.count("*")).first()
    is_known = F.col("doc_id") <= ((low or 0) + (high or 0)) // 2
    known = written(text_groups(rows.where(is_known)), "known")
    shards = shard_count(spark, known.count())
    index = written(build_index(known, shards), "index")
    groups = written(add_groups(index, text_groups(rows.where(~is_known)), shards), "groups")
    keep_row, keep_id = F.coalesce("keep_row", "row"), F.coalesce("keep_doc_id", "doc_id")
    return _with_groups(rows, groups, total).select(
        F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"),
        F.nullif(keep_id, F.lit(NO_ID)).alias("keep_id"),
        F.coalesce("copies", F.lit(1).cast("long")).alias("group_size"),
        (keep_row == F.col("row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """``exact_duplicates`` of the documents."""
    return exact_duplicates(read(spark, data_dir, "documents"))
