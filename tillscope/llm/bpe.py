"""Byte-pair encoding of whole texts with a public tokenizer file, and decoding.

Each task encodes the distinct words it meets, thousands at a time.  Their
symbols lie in one flat array.  A round looks up the rank of every neighbouring
pair by binary search over the sorted pair keys, and merges the lowest-ranked
pair of each word wherever it stands in that word.  The array shrinks until no
word has a pair left that merges.  Texts are then put together from the words.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.llm.tables import read

#: Words whose encoding a task remembers; beyond this it starts anew.
REMEMBERED = 150_000
#: Token ids decoded at once.
DECODED = 1 << 18


def byte_letters() -> list[str]:
    """The letter that stands for each byte: itself if visible, else one of the letters from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    letters = {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}
    return [letters[b] for b in range(256)]


class WordBpe:
    """A lower-casing tokenizer whose merges work on the bytes of single words.

    ``path`` names a tokenizer file in JSON with a byte-level BPE model that marks
    ends of words.  White space separates words and is not encoded.
    """

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        model = described["model"]
        ids, end = model["vocab"], model["end_of_word_suffix"]
        letters = byte_letters()
        self.inner = np.array([ids[x] for x in letters], np.int64)
        self.final = np.array([ids[x + end] for x in letters], np.int64)
        merges = [(ids[a], ids[b], ids[a.removesuffix(end) + b]) for a, b in model["merges"]]
        first, second, merged = np.array(merges, np.int64).T
        self.width = np.int64(len(ids) + 1)
        keys = first * self.width + second
        by_key = np.argsort(keys)
        self.keys, self.ranks, self.merged = keys[by_key], by_key, merged
        special = {x["content"]: x["id"] for x in described["added_tokens"]}
        self.special = {text: np.array([i], "<u4").tobytes() for text, i in special.items()}
        self.special_texts = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.pattern = regex.compile(
            next(x["pattern"]["Regex"] for x in described["pre_tokenizer"]["pretokenizers"] if "pattern" in x).replace(
                r"\s", r"\p{White_Space}"
            )
        )
        self.tokens = [b""] * (max([*ids.values(), *special.values()]) + 1)
        for text, i in (ids | special).items():
            self.tokens[i] = text.encode()
        self.known: dict[str, bytes] = {}

    def split(self, text: str) -> list[str]:
        """Words of a text after composing its characters and lower-casing each by itself."""
        return self.pattern.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    def merge(self, words: list[str]) -> list[bytes]:
        """Token ids of each word, as little-endian 32-bit numbers."""
        encoded = [x.encode() for x in words]
        lengths = np.array([len(x) for x in encoded])
        data = np.frombuffer(b"".join(encoded), np.uint8)
        word = np.repeat(np.arange(len(words)), lengths)
        last = np.cumsum(lengths) - 1
        symbols = self.inner[data]
        symbols[last] = self.final[data[last]]
        done_symbols, done_words = [], []
        while len(symbols):
            together = word[1:] == word[:-1]
            keys = np.where(together, symbols[:-1] * self.width + symbols[1:], -1)
            place = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            none = len(self.ranks)
            rank = np.append(np.where(self.keys[place] == keys, self.ranks[place], none), none)
            starts = np.flatnonzero(np.append(True, ~together))
            lowest = np.minimum.reduceat(rank, starts)
            lowest = np.repeat(lowest, np.diff(np.append(starts, len(symbols))))
            ended = lowest == none
            done_symbols.append(symbols[ended])
            done_words.append(word[ended])
            symbols, word, rank, lowest = (x[~ended] for x in (symbols, word, rank, lowest))
            at = np.flatnonzero(rank == lowest)
            if len(at):
                # In a run such as "aaa" every other pair merges, from the left.
                run = np.flatnonzero(np.append(True, np.diff(at) != 1))
                offset = np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))
                at = at[offset % 2 == 0]
                symbols[at] = self.merged[rank[at]]
                kept = np.ones(len(symbols), bool)
                kept[at + 1] = False
                symbols, word = symbols[kept], word[kept]
        word = np.concatenate(done_words)
        order = np.argsort(word, kind="stable")
        ids = np.concatenate(done_symbols)[order].astype("<u4").tobytes()
        bounds = (4 * np.searchsorted(word[order], np.arange(len(words) + 1))).tolist()
        return [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:])]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of whole texts, as little-endian 32-bit numbers."""
        parts: list[list[list[str] | bytes]] = []
        for text in texts:
            cut, at = [], 0
            for found in self.special_texts.finditer(text) if self.special_texts else ():
                cut += [self.split(text[at : found.start()]), self.special[found[0]]]
                at = found.end()
            parts.append([*cut, self.split(text[at:])])
        if len(self.known) > REMEMBERED:
            self.known = {}
        met = {w for part in parts for x in part if isinstance(x, list) for w in x}
        new = sorted(met - self.known.keys())
        if new:
            self.known.update(zip(new, self.merge(new)))
        ids = self.known.__getitem__
        return [b"".join(x if isinstance(x, bytes) else b"".join(map(ids, x)) for x in part) for part in parts]

    def decode(self, ids: bytes) -> str:
        """Tokens of the ids joined by single spaces, special ones included."""
        numbers, token = np.frombuffer(ids, "<u4"), self.tokens.__getitem__
        parts = (numbers[i : i + DECODED].tolist() for i in range(0, len(numbers), DECODED))
        return b" ".join(b" ".join(map(token, part)) for part in parts).decode()


def _groups(texts: Iterable[str], chars: int = 2_000_000) -> Iterator[list[str]]:
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size > chars:
            yield group
            group, size = [], 0
    if group:
        yield group


def encoded(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Token ids of every whole text: (doc_id, ids), ids as little-endian 32-bit numbers.

    A null or empty text has no tokens.  The file must lie at the same path on
    every executor.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = WordBpe(tokenizer_file)
        for batch in batches:
            at = 0
            for group in _groups(x.as_py() or "" for x in batch.column("text")):
                ids = pa.array(bpe.encode(group), pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(at, len(group)), ids], ["doc_id", "ids"])
                at += len(group)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids binary")


def decoded(tokens: DataFrame, tokenizer_file: str) -> DataFrame:
    """The rows (doc_id, ids) of ``encoded`` with the decoded text added."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = WordBpe(tokenizer_file)
        for batch in batches:
            for i, ids in enumerate(batch.column("ids")):
                row = batch.slice(i, 1)
                text = pa.array([bpe.decode(ids.as_py() or b"")], pa.string())
                yield pa.RecordBatch.from_arrays([*row.columns, text], ["doc_id", "ids", "text"])

    kind = tokens.schema["doc_id"].dataType.simpleString()
    return tokens.select("doc_id", "ids").mapInArrow(run, f"doc_id {kind}, ids binary, text string")


def token_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Number of tokens and digests of the ids and of the decoded text of every document."""
    return decoded(encoded(docs, tokenizer_file), tokenizer_file).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """``token_digests`` of the documents, with the word tokenizer in folder TOKENIZER_DIR."""
    return token_digests(read(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
