"""Token counts of whole texts under a vocabulary of pieces with unigram scores.

A word is cut into pieces so that the sum of their scores is greatest.  Words
that begin alike share that work: each task puts the distinct words it meets in
a trie, level by level, and computes the best score and its number of pieces
once for every node.  The node where a word ends holds the count of the word.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.llm.tables import read

#: Stands before every word.
MARK = "▁"
#: A character outside the vocabulary scores this much less than the worst piece.
UNKNOWN_PENALTY = 10.0
#: Added to a piece's rank when its chance is estimated.
RANK_OFFSET = 30
#: Words whose count a task remembers; beyond this it starts anew.
REMEMBERED = 300_000
#: So many words or fewer are finished one by one, in blocks of so many characters.
FEW, BLOCK = 64, 1 << 16
_BASE = np.uint64(0x9E3779B97F4A7C15)


class Pieces(NamedTuple):
    """Sorted hashes and scores of the pieces of each length, and the score of an unknown character."""

    by_length: dict[int, tuple[np.ndarray, np.ndarray]]
    unknown: float


def _hash(text: str) -> int:
    value = 0
    for letter in text:
        value = (value * int(_BASE) + (ord(letter) + 1) * 0xD6E8FEB86659FD93) % (1 << 64)
    return value


def pieces(scores: dict[str, float]) -> Pieces:
    """A vocabulary from its pieces and their scores, the logarithms of their chances."""
    by_length: dict[int, list[tuple[int, float]]] = {}
    for text, score in scores.items():
        by_length.setdefault(len(text), []).append((_hash(text), score))
    packed = {}
    for length, found in sorted(by_length.items()):
        found.sort()
        packed[length] = (np.array([x[0] for x in found], np.uint64), np.array([x[1] for x in found]))
    return Pieces(packed, min(scores.values(), default=0.0) - UNKNOWN_PENALTY)


def chances_of_ranks(ranked: list[str], offset: float = RANK_OFFSET) -> dict[str, float]:
    """Logarithms of the chances of pieces, the most frequent one first.

    By the law of Zipf and Mandelbrot a chance is inverse to the rank plus an offset.
    """
    weights = 1 / (np.arange(1, len(ranked) + 1) + offset)
    return dict(zip(ranked, np.log(weights / weights.sum()).tolist()))


def read_pieces(model_file: str) -> Pieces:
    """The ordinary pieces of a sentencepiece model file.

    Scores in a file of merges are ranks and no chances, which would cut common
    words to bits; so only their order is used.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ordinary = [i for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    ordinary.sort(key=model.get_score, reverse=True)
    return pieces(chances_of_ranks([model.id_to_piece(i) for i in ordinary]))


def _rest(codes: np.ndarray, start: int, best: list[float], number: list[int], known: Pieces) -> int:
    """Number of pieces of one string, given the scores and numbers of pieces up to its character ``start``.

    All places are looked up at once, a block of the string at a time.
    """
    longest = max(known.by_length, default=1)
    for at in range(start, len(codes), BLOCK):
        best, number = best[-longest:], number[-longest:]
        done = len(best) - 1
        part = codes[at - done : at + BLOCK]
        window, found = np.zeros(len(part), np.uint64), []
        for length in range(1, min(longest, len(part)) + 1):
            window = window[: len(part) - length + 1] * _BASE + part[length - 1 :]
            if length in known.by_length:
                keys, values = known.by_length[length]
                place = np.minimum(np.searchsorted(keys, window), len(keys) - 1)
                begins = np.flatnonzero(keys[place] == window)
                begins = begins[begins + length > done]
                found.append((begins + length, begins, values[place[begins]]))
        ends, begins, values = (np.concatenate(x) for x in zip(*found)) if found else np.zeros((3, 0))
        order = np.argsort(ends, kind="stable")
        limits = np.searchsorted(ends[order], np.arange(done + 1, len(part) + 2)).tolist()
        begins, values = begins[order].tolist(), values[order].tolist()
        for first, last in zip(limits[:-1], limits[1:]):
            score, count = best[-1] + known.unknown, number[-1] + 1
            for i in range(first, last):
                other = best[begins[i]] + values[i]
                if other >= score:
                    score, count = other, number[begins[i]] + 1
            best.append(score)
            number.append(count)
    return number[-1]


def piece_counts(words: list[str], known: Pieces) -> np.ndarray:
    """Number of pieces in the best cut of each word; of equal cuts, that with the longest last piece.

    A character that no piece covers is a piece of its own.  Once few words are left,
    each is finished by itself: at that depth they hardly share a prefix.
    """
    data = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    lengths = np.array([len(x) for x in words], np.int64)
    begins = np.cumsum(lengths) - lengths
    counts = np.zeros(len(words), np.int64)
    active, node = np.flatnonzero(lengths), np.zeros(len(words), np.int64)
    # Of each level: parents, path hashes, best scores and their numbers of pieces.
    levels = [(np.zeros(1, np.int64), np.zeros(1, np.uint64), np.zeros(1), np.zeros(1, np.int64))]
    longest, depth = max(known.by_length, default=1), 0
    powers = np.cumprod(np.append(np.uint64(1), np.full(longest, _BASE)), dtype=np.uint64)
    while len(active):
        if depth >= longest and len(active) <= FEW:
            for i in active:
                at, best, number = node[i], [], []
                for parent, _, scores, numbers in reversed(levels):
                    best.append(float(scores[at]))
                    number.append(int(numbers[at]))
                    at = parent[at]
                codes = (data[begins[i] : begins[i] + lengths[i]] + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
                counts[i] = _rest(codes, depth, best[::-1], number[::-1], known)
            break
        letters = data[begins[active] + depth]
        pairs, node_of = np.unique(node[active] * (1 << 21) + letters.astype(np.int64), return_inverse=True)
        depth += 1
        parent, letter = pairs >> 21, (pairs & ((1 << 21) - 1)).astype(np.uint64)
        paths = levels[-1][1][parent] * _BASE + (letter + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
        best = levels[-1][2][parent] + known.unknown
        number = levels[-1][3][parent] + 1
        above = parent
        for length in range(1, min(depth, longest) + 1):
            _, hashes, scores, numbers = levels[-length]
            if length in known.by_length:
                keys, values = known.by_length[length]
                wanted = paths - hashes[above] * powers[length]
                place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
                score = np.where(keys[place] == wanted, scores[above] + values[place], -np.inf)
                better = score >= best
                best, number = np.where(better, score, best), np.where(better, numbers[above] + 1, number)
            above = levels[-length][0][above]
        levels = [*levels[-longest:], (parent, paths, best, number)]
        node[active] = node_of
        ended = lengths[active] == depth
        counts[active[ended]] = number[node_of[ended]]
        active = active[~ended]
    return counts


def token_counts(docs: DataFrame, known: Pieces) -> DataFrame:
    """Words and tokens of every whole text: (doc_id, n_words, n_tokens).

    Words are separated by white space.  A null, empty or blank text has none.
    """
    sent = docs.sparkSession.sparkContext.broadcast(known)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, int] = {}
        for batch in batches:
            n_words, n_tokens = [], []
            for at in range(0, len(batch), 500):
                texts = [(x.as_py() or "").split() for x in batch.column("text")[at : at + 500]]
                if len(seen) > REMEMBERED:
                    seen = {}
                new = sorted({w for text in texts for w in text} - seen.keys())
                seen.update(zip(new, piece_counts([MARK + w for w in new], sent.value).tolist()))
                n_words += map(len, texts)
                n_tokens += (sum(map(seen.__getitem__, text)) for text in texts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_tokens, pa.int64())],
                ["doc_id", "n_words", "n_tokens"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_words long, n_tokens long")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of the documents, with the pieces of the model in folder TOKENIZER_DIR."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts(read(spark, data_dir, "documents"), read_pieces(model_file)).select(
        "doc_id", "n_words", "n_tokens", F.round(F.col("n_tokens") / F.greatest("n_words", F.lit(1)), 4).alias("tokens_per_word")
    )
