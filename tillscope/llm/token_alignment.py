"""Which tokens of two tokenizers cover the same text, in every document and in the whole corpus.

One tokenizer works on bytes, the other on pieces of text.  Where a token of each
ends at the same byte, the text can be cut: the tokens between two cuts are a
*group*.  Two tokens are *linked* where they share a byte.

Neither tokenizer merges across a space or line break that follows a visible character,
so a task handles each distinct word of its documents once.  Everything is Arrow: token lists
are flattened with the number of their word, running sums of token lengths give the
byte at which each token ends, and a hash join on (word, end) brings the ends of
both tokenizers together.  Sorted, with gaps filled from below, its rows are the links.

Links are counted for each batch, and Spark adds the counts up.  A second pass gives
every document the counts of its links.  Frequent pairs reach it by broadcast, whose
size is bounded; it returns the others, and a join counts them.
"""

from __future__ import annotations

import functools
import itertools
import json
import os
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.llm.bpe import byte_letters
from tillscope.llm.tables import read, written

#: White space outside ASCII and the mark that stands for a space, as numbers of their UTF-8 bytes.
BLANKS = [int.from_bytes(chr(c).encode()) for c in range(128, 0x3001) if chr(c).isspace() or chr(c) == "▁"]
#: How the byte tokenizer splits text before it merges.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Bytes of text handled at once; a longer text is handled by itself.
GROUP_BYTES = 4_000_000
#: Rows of results sent back at once; a row is about five times as long as its text.
SENT_ROWS = 200
#: Distinct words given to a tokenizer in one string.
STRUNG = 64
#: Pairs of tokens sent to every task at most (24 MB); a join counts the others.
SENT_PAIRS = 1_000_000


@functools.cache
def loaded(byte_file: str, piece_file: str) -> Tokenizers:
    """The tokenizers of two files, read once by each worker."""
    return Tokenizers(byte_file, piece_file)


class Tokenizers:
    """Both tokenizers, word by word, and the bytes of each of their tokens."""

    def __init__(self, byte_file: str, piece_file: str) -> None:
        with open(byte_file, encoding="utf-8") as file:
            described = json.load(file)
        special = {x["content"] for x in described["added_tokens"]}
        byte = {letter: i for i, letter in enumerate(byte_letters())}
        ranks = {
            bytes(byte[x] for x in token): i for token, i in described["model"]["vocab"].items() if token not in special
        }
        self.by_bytes = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            tokens[i] = token
        self.byte_tokens = pa.array(tokens, pa.binary())
        self.by_pieces = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        self.piece_tokens = pa.array(map(self._piece, range(self.by_pieces.get_piece_size())), pa.binary())

    def _piece(self, i: int) -> bytes:
        piece = self.by_pieces.id_to_piece(i)
        return bytes([int(piece[1:-1], 16)]) if self.by_pieces.is_byte(i) else piece.replace("▁", " ").encode()

    def encode_bytes(self, texts: list[str]) -> list[list[int]]:
        """Token ids of the byte tokenizer."""
        return list(map(self.by_bytes.encode_ordinary, texts))

    def encode_pieces(self, texts: list[str]) -> list[list[int]]:
        """Token ids of the piece tokenizer, without the space that it adds.

        A line break keeps that space apart from the text, and the tokens of both are left out.
        """
        return [x[2:] for x in self.by_pieces.encode(["\n" + x for x in texts], num_threads=1)]


def _closed(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether a visible character ends before each of the byte offsets ``ends``."""
    last = [np.where(ends >= k, data[ends - k], 0).astype(np.int64) for k in (1, 2, 3)]
    two = (last[1] << 8) + last[0]
    return (last[0] > 32) & ~np.isin(two, BLANKS) & ~np.isin((last[2] << 16) + two, BLANKS)


def _buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of a string or binary array without nulls; the first offset is 0."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return offsets - offsets[0], data


def _strings(bounds: np.ndarray, data: np.ndarray, kind: pa.DataType) -> pa.Array:
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(kind, len(bounds) - 1, buffers)


def token_lists(words: pa.Array, encode: Callable[[list[str]], list[list[int]]], tokens: pa.Array) -> pa.ListArray:
    """Token ids of each word.

    Words that end in a visible character are strung together for speed, and told
    apart by the lengths of their tokens.
    """
    bounds, data = _buffers(words)
    strung = _closed(data, bounds[1:]) & ~pc.match_substring(words, "▁").to_numpy(False)
    kind = pa.list_(pa.int64())
    ends, data = _buffers(words.filter(pa.array(strung)))
    cuts = np.append(ends[:-1:STRUNG], ends[-1])
    ids = encode([data[a:b].tobytes().decode() for a, b in zip(cuts[:-1], cuts[1:])])
    ids = pa.array(itertools.chain.from_iterable(ids), pa.int64())
    at, spelled = _buffers(tokens.take(ids))
    if not np.array_equal(spelled, data):
        return pa.array(encode(words.to_pylist()), kind)
    together = pa.ListArray.from_arrays(pa.array(np.searchsorted(at, ends).astype(np.int32)), ids)
    alone = pa.array(encode(words.filter(pa.array(~strung)).to_pylist()), kind)
    places = np.concatenate([np.flatnonzero(strung), np.flatnonzero(~strung)])
    return pa.concat_arrays([together, alone]).take(pa.array(np.argsort(places)))


class Words(NamedTuple):
    """Distinct words of some texts: whether tokens give their bytes back, and their links in order.

    ``links`` has word, a, b, and whether a token of the first, of the second
    tokenizer ends there (ends_a, ends_b).
    """

    sound: np.ndarray
    links: pa.Table


def _ends(lists: pa.ListArray, tokens: pa.Array, words: pa.Array, name: str) -> tuple[pa.Table, np.ndarray]:
    """Tokens with their word and the byte of it at which they end, and which words they spell."""
    ids, of = pc.list_flatten(lists), pc.list_parent_indices(lists)
    spelled = tokens.take(ids)
    bounds, data = _buffers(spelled)
    starts = bounds[lists.offsets.to_numpy() - lists.offsets[0].as_py()]
    sound = pc.equal(_strings(starts, data, pa.binary()), words.cast(pa.binary())).to_numpy(False)
    total = pc.cumulative_sum(pc.binary_length(spelled))
    end = pc.subtract(total, pa.array(starts[:-1]).take(of))
    return pa.table({"word": of, "end": end, name: ids}), sound


def align(words: pa.Array, tokenizers: Tokenizers) -> Words:
    """Links between both tokenizers' tokens in each of the distinct ``words``."""
    by_bytes = token_lists(words, tokenizers.encode_bytes, tokenizers.byte_tokens)
    by_pieces = token_lists(words, tokenizers.encode_pieces, tokenizers.piece_tokens)
    first, sound_a = _ends(by_bytes, tokenizers.byte_tokens, words, "a")
    second, sound_b = _ends(by_pieces, tokenizers.piece_tokens, words, "b")
    sound = sound_a & sound_b
    kept = pa.array(sound)
    first, second = (x.filter(kept.take(x["word"])) for x in (first, second))
    met = first.join(second, ["word", "end"], join_type="full outer", use_threads=False)
    met = met.sort_by([("word", "ascending"), ("end", "ascending")]).combine_chunks()
    links = {
        "word": met["word"],
        "a": pc.fill_null_backward(met["a"]),
        "b": pc.fill_null_backward(met["b"]),
        "ends_a": pc.is_valid(met["a"]),
        "ends_b": pc.is_valid(met["b"]),
    }
    return Words(sound, pa.table(links))


def _joined(values: pa.Array, group: np.ndarray, groups: int, mark: str) -> pa.Array:
    """The strings of each group, numbered from 0 in order, with ``mark`` between them."""
    bounds = pa.array(np.searchsorted(group, np.arange(groups + 1)).astype(np.int32))
    return pc.binary_join(pa.ListArray.from_arrays(bounds, values), mark)


def group_texts(found: Words) -> pa.Array:
    """Token ids of the groups of each word, such as ``5,7|9;8|1,2``."""
    ends_a, ends_b = (found.links[x].to_numpy() for x in ("ends_a", "ends_b"))
    cut = ends_a & ends_b
    group = np.cumsum(cut) - cut
    ids = lambda name, ends: found.links[name].combine_chunks().filter(pa.array(ends)).cast(pa.string())
    sides = [_joined(ids(x, e), group[e], int(cut.sum()), ",") for x, e in (("a", ends_a), ("b", ends_b))]
    texts = pc.binary_join_element_wise(*sides, "|")
    return _joined(texts, found.links["word"].to_numpy()[cut], len(found.sound), ";")


class Batch(NamedTuple):
    """Some rows of documents: ``words[word[bounds[i]:bounds[i + 1]]]`` are those of row ``first + i``."""

    first: int
    bounds: np.ndarray
    word: np.ndarray
    words: pa.Array


def _batches(texts: pa.Array) -> Iterator[Batch]:
    """The distinct words of ``texts``, each with a space in front; null has no words."""
    texts = pc.fill_null(texts, "")
    texts = pc.binary_join_element_wise(pc.if_else(pc.equal(texts, ""), "", " "), texts, "")
    offsets, data = _buffers(texts)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + GROUP_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        rows = offsets[first : last + 1] - offsets[first]
        part = data[offsets[first] : offsets[last]]
        gaps = np.flatnonzero((part == 32) | (part == 10))
        begins = np.zeros(len(part) + 1, bool)
        begins[rows] = begins[gaps[_closed(part, gaps)]] = True
        starts = np.flatnonzero(begins)
        words = _strings(starts, part, pa.string()).dictionary_encode()
        yield Batch(first, np.searchsorted(starts, rows), words.indices.to_numpy(), words.dictionary)
        first = last


def _sums(values: np.ndarray, batch: Batch) -> np.ndarray:
    """Sum of a value of words over the words of each row."""
    total = np.append(0, np.cumsum(values[batch.word], dtype=np.int64))
    return total[batch.bounds[1:]] - total[batch.bounds[:-1]]


def _pair(links: pa.Table) -> np.ndarray:
    return (links["a"].to_numpy() << 32) + links["b"].to_numpy()


def _counted(tokenizers: Callable[[], Tokenizers]):
    """Pairs of linked tokens and their number of links in each batch."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = tokenizers()
        for texts in batches:
            for batch in _batches(texts.column(0)):
                found = align(batch.words, both)
                whole = _sums(~found.sound, batch) == 0
                times = np.bincount(batch.word[np.repeat(whole, np.diff(batch.bounds))], minlength=len(batch.words))
                pairs = pa.table({"pair": _pair(found.links), "times": times[found.links["word"].to_numpy()]})
                summed = pairs.group_by("pair", use_threads=False).aggregate([("times", "sum")])
                yield from summed.select(["pair", "times_sum"]).rename_columns(["pair", "times"]).to_batches()

    return run


def pair_counts(docs: DataFrame, tokenizers: Callable[[], Tokenizers]) -> DataFrame:
    """Links of every pair of tokens in all texts: (pair, times, best).

    ``pair`` has the first tokenizer's id in its upper, the second's in its lower
    32 bits.  ``best`` marks the most frequent pairs of each id of the second.
    """
    counts = docs.select("text").mapInArrow(_counted(tokenizers), "pair long, times long")
    counts = written(counts.groupBy("pair").agg(F.sum("times").alias("times")), "pairs")
    b = F.expr("pair & 4294967295").alias("b")
    most = counts.groupBy(b).agg(F.max("times").alias("most"))
    return counts.select("*", b).join(F.broadcast(most), "b").select(
        "pair", "times", (F.col("times") == F.col("most")).alias("best")
    )


def _frequent(counts: DataFrame, limit: int) -> DataFrame:
    """The pairs with at least 2**n links, for the least n that leaves no more than ``limit``."""
    power = F.floor(F.log2("times")).cast("int").alias("power")
    sizes, total = counts.groupBy(power).count().orderBy(F.desc("power")).collect(), 0
    lowest = 64
    for row in sizes:
        total += row["count"]
        if total > limit:
            break
        lowest = row["power"]
    return counts.where(power >= lowest)


def _measured(tokenizers: Callable[[], Tokenizers], known):
    """Rows of ``alignments`` with the sums over known pairs, and the links of all others."""
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups", "others"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = tokenizers()
        pairs, times, best = known.value
        for docs in batches:
            for batch in _batches(docs.column(1)):
                found = align(batch.words, both)
                word, pair = found.links["word"].to_numpy(), _pair(found.links)
                place = np.searchsorted(pairs, pair)
                is_known = np.append(pairs, -1)[place] == pair
                ends_a, ends_b = (found.links[x].to_numpy() for x in ("ends_a", "ends_b"))
                of_link = [
                    ends_a,
                    ends_b,
                    ends_a & ends_b,
                    np.ones(len(word)),
                    np.append(best, False)[place] & is_known,
                    np.append(times, 0)[place] * is_known,
                ]
                whole = _sums(~found.sound, batch) == 0
                starts = np.searchsorted(word, np.arange(len(batch.words) + 1))
                values = []
                for x in of_link:
                    total = np.append(0, np.cumsum(x, dtype=np.int64))
                    values.append(pa.array(_sums(total[starts[1:]] - total[starts[:-1]], batch) * whole))
                bounds = pa.array(batch.bounds.astype(np.int32))
                texts = pa.ListArray.from_arrays(bounds, group_texts(found).take(pa.array(batch.word)))
                groups = pc.if_else(pa.array(whole), pc.binary_join(texts, ";"), "")
                values += [groups, _others(batch, whole, word[~is_known], pair[~is_known])]
                ids = docs.column(0).slice(batch.first, len(whole))
                rows = pa.RecordBatch.from_arrays([ids, *values], names)
                yield from (rows.slice(i, SENT_ROWS) for i in range(0, len(whole), SENT_ROWS))

    return run


def _others(batch: Batch, whole: np.ndarray, word: np.ndarray, pair: np.ndarray) -> pa.Array:
    """The pairs given by word, once for each time that the word occurs in a row."""
    starts = np.searchsorted(word, np.arange(len(batch.words) + 1))
    times = np.diff(starts)[batch.word] * np.repeat(whole, np.diff(batch.bounds))
    ends = np.append(0, np.cumsum(times))
    place = np.arange(ends[-1]) + np.repeat(starts[batch.word] - ends[:-1], times)
    return pa.ListArray.from_arrays(pa.array(ends[batch.bounds].astype(np.int32)), pa.array(pair[place]))


def alignments(docs: DataFrame, byte_file: str, piece_file: str, sent_pairs: int = SENT_PAIRS) -> DataFrame:
    """How the tokens of two tokenizers match in every whole text.

    Returns doc_id, the numbers of tokens ``n_a`` and ``n_b``, of groups and of
    links, ``n_best`` (links whose pair is the most frequent one of its second
    token, ties included), ``count_sum`` (the pairs' counts, added up over the
    links) and ``groups`` (token ids as in ``5,7|9;8|1,2``).  ``byte_file`` is a
    byte-level tokenizer in JSON, which gets the text after a space;
    ``piece_file`` is a sentencepiece model, which adds that space itself.  Strings
    of special tokens count as plain text.

    A null or empty text, and one that tokens of either kind do not spell exactly,
    has zeros, an empty string and no part in the counts.  Rows that repeat a
    doc_id, or have none, are each counted and returned; columns of ``docs`` other
    than doc_id and text are ignored.
    """
    tokenizers = functools.partial(loaded, byte_file, piece_file)
    counts = written(pair_counts(docs, tokenizers), "counts")
    frequent = _frequent(counts, sent_pairs)
    rows = frequent.orderBy("pair").toArrow()
    known = docs.sparkSession.sparkContext.broadcast(tuple(rows[x].to_numpy() for x in ("pair", "times", "best")))
    kind = docs.schema["doc_id"].dataType.simpleString()
    numbers = ", ".join(f"{x} long" for x in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"))
    found = docs.select("doc_id", "text").mapInArrow(
        _measured(tokenizers, known), f"doc_id {kind}, {numbers}, groups string, others array<long>"
    )
    if counts.count() == len(rows):
        return found.drop("others")
    found = written(found.withColumn("row", F.monotonically_increasing_id()), "aligned")
    others = found.select("row", F.explode("others").alias("pair")).join(counts, "pair")
    others = others.groupBy("row").agg(F.count_if("best").alias("more_best"), F.sum("times").alias("more_times"))
    return found.join(others, "row", "left").select(
        "doc_id",
        *("n_a", "n_b", "n_groups", "n_links"),
        (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more_times", F.lit(0))).alias("count_sum"),
        "groups",
    )


def document_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """``alignments`` of the documents with a digest of the groups, by the tokenizers in TOKENIZER_DIR."""
    folder = os.environ["TOKENIZER_DIR"]
    files = (os.path.join(folder, x) for x in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    found = alignments(read(spark, data_dir, "documents"), *files)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    return found.withColumn("groups_sha256", digest).drop("groups")
