"""Passages of benchmark items inside documents, and their removal.

The word windows of all items are hashed and sent to every task; a document's
own windows are looked up there, and each match is verified word by word.  A
benchmark with more windows than fit one block is looked up block by block, each
adding to the matches of those before, so what is sent has a fixed bound.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.llm import words
from tillscope.llm.tables import read, without

#: Characters of benchmark text whose windows are sent to the tasks at once.
BLOCK_CHARS = 8_000_000
HITS = "array<struct<first: int, last: int, start: int, end: int, item: string>>"


def _words_of(block: words.Block, first: int, last: int) -> list[bytes]:
    return [bytes(block.data[s:e]).lower() for s, e in zip(block.starts[first:last], block.ends[first:last])]


class _Windows(NamedTuple):
    """Windows of one length, sorted by hash: the number of the item, and the bytes of the text that each covers."""

    hashes: np.ndarray
    items: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class _Items(NamedTuple):
    """Items by number, the words of all of them once, and the windows that point into these by length."""

    names: list[str]
    text: bytes
    windows: dict[int, _Windows]


def _windows(items: list[tuple[str, str]], width: int) -> _Items:
    """The windows of (item, text) pairs; items shorter than ``width`` words are one window whole."""
    found: dict[int, list[_Windows]] = {}
    said, size = [], 0
    for number, (_, text) in enumerate(items):
        for block in words.blocks(pa.array([text]), words.ALPHANUMERIC):
            n = min(width, len(block.hashes))
            if n:
                ends = size + np.cumsum(block.ends - block.starts + 1) - 1
                starts = ends - (block.ends - block.starts)
                grams = words.ngrams(block.hashes, n)
                numbers = np.full(len(grams), number, np.int32)
                found.setdefault(n, []).append(_Windows(grams, numbers, starts[: len(grams)], ends[n - 1 :]))
                said.append(b" ".join(_words_of(block, 0, len(block.hashes))))
                size += len(said[-1]) + 1
    windows = {}
    for n, parts in found.items():
        whole = [np.concatenate(x) for x in zip(*parts)]
        order = np.argsort(whole[0], kind="stable")
        windows[n] = _Windows(*(x[order] for x in whole))
    return _Items([name for name, _ in items], b" ".join(said), windows)


def _search(sent):
    """Add the matches with the windows in ``sent`` to the column ``hits``."""

    def hits_of(block: words.Block) -> dict[int, list[dict]]:
        hits: dict[int, list[dict]] = {}
        names, text, windows = sent.value
        for n, known in windows.items():
            grams = words.ngrams(block.hashes, n)
            place = np.minimum(np.searchsorted(known.hashes, grams), len(known.hashes) - 1)
            for i in np.flatnonzero(known.hashes[place] == grams).tolist():
                row = int(np.searchsorted(block.edges, i, "right")) - 1
                first = int(block.edges[row])
                if i + n > block.edges[row + 1]:
                    continue
                said, at = b" ".join(_words_of(block, i, i + n)), int(place[i])
                while at < len(known.hashes) and known.hashes[at] == grams[i]:
                    if text[known.starts[at] : known.ends[at]] == said:
                        hits.setdefault(row, []).append(
                            {"first": i - first, "last": i + n - first, "item": names[known.items[at]]}
                            | {"start": int(block.starts[i]), "end": int(block.ends[i + n - 1])}
                        )
                    at += 1
        return hits

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.zeros(len(batch), np.int64)
            hits = batch.column("hits").to_pylist()
            texts = batch.column("text").cast(pa.large_string()).fill_null("")
            begins = np.concatenate([[0], np.cumsum([len(x.as_buffer()) for x in texts])])
            for block in words.blocks(texts, words.ALPHANUMERIC):
                counts[block.first : block.first + len(block.edges) - 1] = np.diff(block.edges)
                for row, found in hits_of(block).items():
                    base = int(begins[block.first + row] - begins[block.first])
                    hits[block.first + row] += [
                        x | {"start": x["start"] - base, "end": x["end"] - base} for x in found
                    ]
            kind = batch.schema.field("hits").type
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text"), pa.array(counts), pa.array(hits, kind)],
                ["doc_id", "text", "n_words", "hits"],
            )

    return run


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, width: int = 13) -> DataFrame:
    """Windows of benchmark items in documents: (doc_id, text, n_words, hits).

    Words are runs of letters, digits and characters outside ASCII, A-Z read as
    a-z.  Each of ``hits`` gives the words ``first`` to ``last`` (exclusive) and
    the bytes ``start`` to ``end`` of the UTF-8 text that equal a window of
    ``item``.  A null text has no words; an item without words is never found,
    and one with a null item_id counts under the empty name.
    """
    spark = docs.sparkSession
    found = docs.select("doc_id", "text", F.lit(0).cast("long").alias("n_words"), F.expr(f"cast(array() as {HITS})").alias("hits"))
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text string, n_words long, hits {HITS}"
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text").where("text != ''").distinct()
    block, size, blocks = [], 0, 0
    for name, text in items.toLocalIterator():
        block.append((name, text))
        size += len(text)
        if size > BLOCK_CHARS:
            found = found.mapInArrow(_search(spark.sparkContext.broadcast(_windows(block, width))), schema)
            block, size, blocks = [], 0, blocks + 1
    if block or not blocks:
        found = found.mapInArrow(_search(spark.sparkContext.broadcast(_windows(block, width))), schema)
    return found


def contamination(hits: DataFrame) -> DataFrame:
    """Per document of ``benchmark_hits``: words, words inside windows, items and the verdict.

    A document is contaminated when a twentieth of its words or more lie inside
    windows of benchmark items.
    """
    spans = F.array_sort(F.transform("hits", lambda h: F.struct(h["first"].alias("first"), h["last"].alias("last"))))
    start = F.struct(F.lit(0).alias("covered"), F.lit(0).alias("last"))
    n_hit = F.aggregate(
        spans,
        start,
        lambda a, s: F.struct(
            (a["covered"] + F.greatest(s["last"] - F.greatest(s["first"], a["last"]), F.lit(0))).alias("covered"),
            F.greatest(a["last"], s["last"]).alias("last"),
        ),
        lambda a: a["covered"].cast("long"),
    )
    items = F.array_sort(F.array_distinct(F.transform("hits", lambda h: h["item"])))
    return hits.select("doc_id", "n_words", n_hit.alias("n_hit"), items.alias("items")).withColumn(
        "contaminated", F.expr("n_hit > 0 and 20 * n_hit >= n_words")
    )


def without_passages(hits: DataFrame) -> DataFrame:
    """Documents of ``benchmark_hits`` as (doc_id, text) with every matching passage cut out."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for row, found in enumerate(batch.column("hits").to_pylist()):
                if found:
                    data, kept, last = texts[row].encode(), [], 0
                    for start, end in sorted((x["start"], x["end"]) for x in found):
                        kept.append(data[last : max(start, last)])
                        last = max(end, last)
                    texts[row] = b"".join([*kept, data[last:]]).decode()
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    kind = hits.schema["doc_id"].dataType.simpleString()
    return hits.select("doc_id", "text", "hits").mapInArrow(run, f"doc_id {kind}, text string")


def without_contaminated(docs: DataFrame, benchmark: DataFrame, width: int = 13) -> DataFrame:
    """``docs`` without its contaminated documents.

    All rows with the doc_id of a contaminated one go.  A row without a doc_id stays.
    """
    return without(docs, contamination(benchmark_hits(docs, benchmark, width)).where("contaminated").select("doc_id"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contamination of every document, with a digest of the items found."""
    hits = benchmark_hits(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return contamination(hits).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        "contaminated",
    )
