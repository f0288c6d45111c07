"""Exact duplicates, the filter audit and token alignment, compared with plain Python.

The texts are made up; they include nulls, empty texts, repeated rows and extra columns.
"""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tillscope.llm import exact_duplicates, filter_audit, token_alignment
from tillscope.llm.bpe import byte_letters

FIELDS = "doc_id long, text string, lang string, row int, digest string, copies int"


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, lang, 1, "x", 2) for i, t, lang in rows], FIELDS)


def _copies() -> list[tuple[int | None, str | None]]:
    texts = [None, "", " \t", "a b", "ab", "a\nb ", "A b", "c d", "cd", "e  f", "ef  ", *(f"only {i}" for i in range(200))]
    rows = [(7 * i % 997 - 300, t) for i, t in enumerate(texts * 2)]
    return rows + [(2000 + i, "a  b") for i in range(50)]


def test_equal_texts_equal_a_plain_grouping(spark):
    rows, groups = _copies(), defaultdict(list)
    for i, t in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append((-len(t or ""), i))
    want = {
        i: (min(found)[1], len(found), min(found)[1] == i, hashlib.sha256(text.encode()).hexdigest())
        for text, found in groups.items()
        for _, i in found
    }
    got = exact_duplicates.exact_duplicates(_docs(spark, [(i, t, "x") for i, t in rows])).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: tuple(r)[1:] for r in got} == want


def test_repeated_rows_and_missing_ids(spark):
    docs = _docs(spark, [(1, "a", "x"), (1, "a", "x"), (None, " a", "x"), (None, "c", "x"), (None, "c", "x")])
    got = exact_duplicates.exact_duplicates(docs).collect()
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in got) == [
        (0, 0, 2, False),
        (0, 0, 2, True),
        (0, 0, 3, True),
        (1, 0, 3, False),
        (1, 0, 3, False),
    ]
    assert exact_duplicates.exact_duplicates(docs.limit(0)).count() == 0


def test_every_digest_has_its_own_slot():
    digests = np.random.default_rng(3).integers(0, 1 << 63, (5000, 4), dtype=np.uint64)
    function = exact_duplicates.perfect_hash(digests)
    assert sorted(exact_duplicates.slots(function, digests)) == list(range(5000))
    others = exact_duplicates.slots(function, digests + np.uint64(1))
    assert others.min() >= -1 and others.max() < 5000
    assert exact_duplicates.slots(exact_duplicates.perfect_hash(digests[:0]), digests).max() == -1


def _audit(rows, marks) -> dict[tuple, tuple]:
    first = {}
    for i, t, _ in rows:
        if i is not None:
            first[t or ""] = min(first.get(t or "", i), i)
    judged = []
    for i, t, lang in rows:
        t = t or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", t)
        fails = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", t)) > 3 * len(t),
            "D": bool(re.search(r"[#$%&*|]", t)),
            "E": i is not None and i > first[t],
        }
        judged.append((lang or "", {x for x, failed in fails.items() if failed}, marks.get(i, (0, 0))))
    want, shapley = {}, Counter()
    for order, part in itertools.product(itertools.permutations("ABCDE"), {x[0] for x in judged}):
        for step, own in enumerate(order, 1):
            counts, earlier = [0] * 6, set(order[: step - 1])
            for _, fails, (good, toxic) in (x for x in judged if x[0] == part):
                removed = own in fails and not fails & earlier
                counts[0] += not fails & (earlier | {own})
                counts[1] += removed
                counts[2] += own in fails and not removed
                counts[3] += fails == {own}
                counts[4] += removed and good
                counts[5] += removed and toxic
            shapley[part, own] += counts[1]
            want[part, "".join(order), step] = counts
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in want.items()}


def test_audit_equals_filters_applied_in_every_order(spark):
    long = " ".join(f"word{i}" for i in range(250))
    texts = [None, "", long, long, long + " $", long.upper(), "a " * 300, "A " * 300, "x | y", long + "\n" + long, long]
    rows = [(i, t, lang) for i, (t, lang) in enumerate(zip(texts * 2, [None, "en", "de"] * 8))]
    rows += [(3, long, "en"), (None, long, "en"), (None, long, "")]
    labels = [(2, 1, 0), (3, 0, 1), (3, 1, 0), (5, None, 1), (None, 1, 1), (99, 1, 1)]
    marks = {2: (1, 0), 3: (1, 1), 5: (0, 1)}
    docs = _docs(spark, rows)
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = filter_audit.audit(docs, labels)
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got.collect()} == _audit(rows, marks)
    assert filter_audit.audit(docs.limit(0), labels).count() == 0


@pytest.fixture(scope="module")
def files() -> list[str]:
    return [os.path.join(os.environ["TOKENIZER_DIR"], x) for x in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def _spans(tokens: list[bytes]) -> list[tuple[int, int]]:
    ends = list(itertools.accumulate(map(len, tokens)))
    return list(zip([0, *ends], ends))


def _alignments(texts, files) -> dict[int, tuple]:
    """Token links found by comparing every token with every other one."""
    byte, pieces = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    byte.encode_special_tokens = True
    letters = {x: i for i, x in enumerate(byte_letters())}

    def piece(i: int) -> bytes:
        p = pieces.id_to_piece(i)
        return bytes([int(p[1:-1], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode()

    rows, links = {}, {}
    for i, text in enumerate(texts):
        a, b = (byte.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)) if text else ([], [])
        of_a = [bytes(letters[x] for x in byte.id_to_token(t)) for t in a]
        of_b = [piece(t) for t in b]
        if not a or {b"".join(of_a), b"".join(of_b)} != {b" " + text.encode()}:
            rows[i], links[i] = (0, 0, 0, 0, ""), []
            continue
        a, b = list(zip(a, _spans(of_a))), list(zip(b, _spans(of_b)))
        links[i] = [(x, y) for (x, (s, e)), (y, (u, v)) in itertools.product(a, b) if s < v and u < e]
        cuts, low, groups = sorted({s[1] for _, s in a} & {s[1] for _, s in b}), 0, []
        for cut in cuts:
            sides = (",".join(str(t) for t, s in side if low < s[1] <= cut) for side in (a, b))
            groups.append("|".join(sides))
            low = cut
        rows[i] = (len(a), len(b), len(cuts), len(links[i]), ";".join(groups))
    times, most = Counter(x for found in links.values() for x in found), Counter()
    for (_, b), n in times.items():
        most[b] = max(most[b], n)
    return {
        i: (*row[:4], sum(times[x] == most[x[1]] for x in links[i]), sum(times[x] for x in links[i]), row[4])
        for i, row in rows.items()
    }


@pytest.mark.parametrize("sent_pairs", [token_alignment.SENT_PAIRS, 40])
def test_alignment_equals_comparing_all_tokens(spark, files, sent_pairs):
    draw = random.Random(5)
    parts = ["a", "the", "ing", " ", "  ", "\n", "\t", "\xa0", "　", "é", "漢", "!", "<s>", "<0x0A>", "\x1c", "1", "'s"]
    parts += ["ﬁ", "🙂", "\0", "\r\n", " word", " other", "<|endoftext|>", " 2024", "▁"]
    texts = [None, "", " ", "x" * 3000, *("".join(draw.choices(parts[: 25 + i % 2], k=1 + i % 12)) for i in range(600))]
    docs = _docs(spark, [(i, t, "x") for i, t in enumerate(texts)])
    got = token_alignment.alignments(docs, *files, sent_pairs).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == _alignments(texts, files)


def test_alignment_of_no_documents(spark, files):
    assert token_alignment.alignments(_docs(spark, []), *files).count() == 0
