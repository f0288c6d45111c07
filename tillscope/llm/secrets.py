"""Secrets in documents: assigned passwords, keys, digests and other random strings.

Patterns find what has a known form.  For the rest, two character models judge
every long unbroken string: one of random strings, one of ordinary identifiers.
Each model gives a chance to every pair of neighbouring characters, and a string
is a secret if the logarithm of the ratio of both chances is high enough.  Ordinary
words in front of a random string would hide it in the mean, so the parts of a long
string are judged by themselves too.  All of it runs as Spark expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.llm.tables import read

NAMED_VALUE = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
#: Kinds of spans, in the order of those that start together.
KINDS = ("assign", "access", "hex", "random")
#: What the character models judge: unbroken strings of 20 characters or more.
LONG_STRING = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
#: Their parts of 20 characters or more: between slashes and equals signs, and between any signs.
PARTS = (r"(?<![A-Za-z0-9+_-])[A-Za-z0-9+_-]{20,}", r"(?<![A-Za-z0-9])[A-Za-z0-9]{20,}")
#: Strings between cuts that are long enough for the shortest secret, a token of 8 characters.
UNBROKEN = r"[^\n]{14,}"

#: The models know the characters from "+" to "z".
FIRST, LETTERS = ord("+"), ord("z") - ord("+") + 1
#: Documents whose words make the ordinary identifiers, and random strings of each form.
TRAINING_DOCUMENTS = 2_000
TRAINING_STRINGS = 2_000
MATCHES = "array<struct<start: int, kind: int, end: int, m: string>>"


def labelled_samples(docs: DataFrame, max_docs: int = TRAINING_DOCUMENTS, strings: int = TRAINING_STRINGS) -> DataFrame:
    """Strings labelled random (1) or ordinary (0): (text, label).

    Random ones are digests written in three alphabets.  Ordinary ones join words
    of about ``max_docs`` whole documents, drawn by a hash of their text, as programs
    and addresses join them, some with a number.  Equal texts count once, so a text
    with many copies does not fill the sample.
    """
    digest = F.sha2(F.col("id").cast("string"), 256)
    packed = F.base64(F.unhex(digest))
    made = F.array(F.substring(digest, 1, 40), F.substring(packed, 1, 40), F.upper(F.substring(packed, 1, 32)))
    random = docs.sparkSession.range(strings).select(F.explode(made).alias("text"), F.lit(1).alias("label"))

    share = min(1.0, max_docs / max(1, docs.count()))
    drawn = docs.where(F.abs(F.xxhash64("text") % 1_000_000) < math.ceil(share * 1_000_000)).select("text").distinct()
    words = F.regexp_extract_all("text", F.lit(r"\b[A-Za-z]{2,}\b"), F.lit(0))
    trios = F.expr("transform(sequence(1, cast(size(words) / 3 as int)), i -> slice(words, 3 * i - 2, 3))")
    trio = F.col("trio")
    number = F.pmod(F.xxhash64(F.array_join("trio", " ")), F.lit(2100)).cast("string")
    joined = F.array(
        F.array_join(trio, "_"),
        F.array_join(trio, "-"),
        F.array_join(trio, "/"),
        F.array_join(F.transform(trio, F.initcap), ""),
        F.concat(F.lower(F.array_join(trio, "_")), F.lit("_"), number),
        F.concat(F.lit("20"), F.lpad(number, 4, "1"), F.lit("-"), F.array_join(trio, "-")),
    )
    ordinary = (
        drawn.select(words.alias("words"))
        .where("size(words) >= 3")
        .select(F.explode(trios).alias("trio"))
        .select(F.explode(joined).alias("text"), F.lit(0).alias("label"))
    )
    return random.union(ordinary)


def _places(text: Column) -> Column:
    """Number of each character, counted from the first that the models know."""
    return F.transform(F.split(text, ""), lambda x: F.ascii(x) - FIRST)


def pair_weights(samples: DataFrame) -> list[float]:
    """Logarithm of random over ordinary chance for each pair of characters, row by row."""
    chars = samples.where(F.col("text").rlike("^[+-z]{2,}$")).select("label", _places(F.col("text")).alias("c"))
    pairs = F.expr(f"transform(slice(c, 1, size(c) - 1), (x, i) -> x * {LETTERS} + c[i + 1])")
    counted = chars.select("label", F.explode(pairs).alias("pair")).groupBy("label", "pair").count().collect()
    chances = []
    for label in (1, 0):
        counts = [0.5] * LETTERS**2
        for row in counted:
            if row["label"] == label:
                counts[row["pair"]] += row["count"]
        rows = [sum(counts[i - i % LETTERS : i - i % LETTERS + LETTERS]) for i in range(0, LETTERS**2, LETTERS)]
        chances.append([math.log(x / rows[i // LETTERS]) for i, x in enumerate(counts)])
    return [random - ordinary for random, ordinary in zip(*chances)]


def randomness(text: Column, weights: list[float]) -> Column:
    """Mean log-likelihood ratio per pair of characters; positive where a string looks random."""
    table = F.split(F.lit(",".join(f"{1000 * x:.0f}" for x in weights)), ",").cast("array<int>")
    total = F.aggregate(
        _places(text),
        F.struct(F.lit(0).alias("sum"), F.lit(-1).alias("last")),
        lambda a, x: F.struct(
            (a["sum"] + F.coalesce(F.get(table, F.when(a["last"] >= 0, a["last"] * LETTERS + x)), F.lit(0))).alias("sum"),
            x.alias("last"),
        ),
        lambda a: a["sum"],
    )
    return total / (1000.0 * F.greatest(F.length(text) - 1, F.lit(1)))


def _cut(text: Column) -> Column:
    """``text`` with a newline for every character that no secret can hold.

    Quotes and spaces belong to a secret only beside a colon, an equals sign or another space.
    """
    return F.regexp_replace(text, r"""[^A-Za-z0-9+/_.=:"'\x20-]|(?<![\x20:=])["'\x20](?![\x20:=])""", "\n")


def _blocks(items: Column) -> Column:
    """A long array in parts.

    Adding to an array or a text copies it; done part by part, that stays cheap.
    """
    length = F.ceil(F.sqrt(F.size(items))).cast("int")
    parts = F.transform(F.sequence(F.lit(1), F.size(items), length), lambda i: F.slice(items, i, length))
    return F.when(F.size(items) > 0, parts).otherwise(F.array())


def _starts(steps: Column) -> Column:
    """Start of each string of a text, given (gap, size): its length and that of the gap before it."""
    within = F.transform(
        _blocks(steps),
        lambda block: F.aggregate(
            block,
            F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts")),
            lambda a, x: F.struct(
                (a["at"] + x["gap"] + x["size"]).alias("at"),
                F.concat(a["starts"], F.array(a["at"] + x["gap"])).alias("starts"),
            ),
        ),
    )
    return F.aggregate(
        within,
        F.struct(F.lit(0).alias("at"), F.array().cast("array<array<int>>").alias("blocks")),
        lambda a, x: F.struct(
            (a["at"] + x["at"]).alias("at"),
            F.concat(a["blocks"], F.array(F.transform(x["starts"], lambda s: s + a["at"]))).alias("blocks"),
        ),
        lambda a: F.flatten(a["blocks"]),
    )


def _located(text: Column, pattern: str, kind: str) -> Column:
    """Spans and texts of all matches of a pattern; the text between them gives their places."""
    empty = F.lit(None).cast(MATCHES)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.zip_with(found, F.split(text, pattern), lambda m, gap: F.struct(m.alias("m"), F.length(gap).alias("gap")))
    every = F.aggregate(
        F.filter(pairs, lambda x: x["m"].isNotNull()),
        F.struct(F.lit(0).alias("at"), F.array().cast(MATCHES).alias("spans")),
        lambda a, x: F.struct(
            (a["at"] + x["gap"] + F.length(x["m"])).alias("at"),
            F.concat(
                a["spans"],
                F.array(
                    F.struct(
                        (a["at"] + x["gap"]).alias("start"),
                        F.lit(KINDS.index(kind)).alias("kind"),
                        (a["at"] + x["gap"] + F.length(x["m"])).alias("end"),
                        x["m"].alias("m"),
                    )
                ),
            ).alias("spans"),
        ),
        lambda a: a["spans"],
    )
    return F.coalesce(F.when(text.rlike(pattern), every).otherwise(empty), F.array().cast(MATCHES))


def _spans_of(string: Column, weights: list[float], threshold: float) -> Column:
    """Spans in one string without a cut, those of known forms before random ones."""
    assigned = F.filter(
        _located(string, NAMED_VALUE, "assign"), lambda x: F.length(F.regexp_extract(x["m"], NAMED_VALUE, 1)) >= 8
    )
    spans = F.concat(assigned, _located(string, ACCESS_KEY, "access"), _located(string, HEX, "hex"))
    for pattern in (LONG_STRING, *PARTS):

        def with_random(held: Column) -> Column:
            free = lambda r: ~F.exists(held, lambda b: (b["start"] < r["end"]) & (r["start"] < b["end"]))
            new = F.filter(_located(string, pattern, "random"), free)
            return F.concat(held, F.filter(new, lambda r: randomness(r["m"], weights) >= threshold))

        spans = F.get(F.transform(F.array(spans), with_random), F.lit(0))
    return spans


def secret_spans(docs: DataFrame, weights: list[float], threshold: float = 0.5) -> DataFrame:
    """Documents with their secrets: the columns of ``docs`` and ``spans``.

    Each span has its start, kind (a place in ``KINDS``) and end (exclusive) in
    characters, ordered by start and kind.  Random strings inside or across spans
    of the other kinds are not given again, nor are parts of random strings.  A null or empty text has no spans.  A
    column ``spans`` that ``docs`` may have is replaced.

    Secrets are looked for in each unbroken string by itself, so the work grows with
    the text however many secrets it has.
    """
    docs = docs.drop("spans")
    told = docs.select(F.struct(*docs.columns).alias("_doc"), _cut(F.coalesce("text", F.lit(""))).alias("_text"))
    told = told.select(
        "_doc",
        F.regexp_extract_all("_text", F.lit(UNBROKEN), F.lit(0)).alias("_strings"),
        F.transform(F.split("_text", UNBROKEN), F.length).alias("_gaps"),
    )
    steps = F.transform("_strings", lambda s, i: F.struct(F.get("_gaps", i).alias("gap"), F.length(s).alias("size")))
    told = told.select("_doc", "_strings", steps.alias("_steps")).select("*", _starts(F.col("_steps")).alias("_starts"))
    moved = F.zip_with(
        "_strings",
        "_starts",
        lambda string, at: F.transform(
            _spans_of(string, weights, threshold),
            lambda s: F.struct((s["start"] + at).alias("start"), s["kind"].alias("kind"), (s["end"] + at).alias("end")),
        ),
    )
    return told.select("_doc.*", F.sort_array(F.flatten(moved)).alias("spans"))


def redacted(found: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """The rows of ``secret_spans`` with a mark in place of every secret, and without ``spans``.

    Spans that overlap have one mark.
    """

    def block_redacted(done: Column, block: Column) -> Column:
        """The text up to the last end of a block; its part of the text is taken out once."""
        part = F.substring("text", done["at"] + 1, F.array_max(block["end"]) - done["at"])
        return F.aggregate(
            block,
            F.struct(F.lit("").alias("text"), done["at"].alias("at"), part.alias("part")),
            lambda a, s: F.struct(
                F.when(s["start"] < a["at"], a["text"])
                .otherwise(
                    F.concat(
                        a["text"],
                        F.substring(a["part"], a["at"] - done["at"] + 1, s["start"] - a["at"]),
                        F.lit(mark),
                    )
                )
                .alias("text"),
                F.greatest(a["at"], s["end"]).alias("at"),
                a["part"].alias("part"),
            ),
            lambda a: F.struct(F.concat(done["text"], a["text"]).alias("text"), a["at"].alias("at")),
        )

    text = F.aggregate(
        _blocks(F.col("spans")),
        F.struct(F.lit("").alias("text"), F.lit(0).alias("at")),
        block_redacted,
        lambda a: F.concat(a["text"], F.substring("text", a["at"] + 1, F.length("text"))),
    )
    return found.withColumn("text", F.when(F.size("spans") > 0, text).otherwise(F.col("text"))).drop("spans")


def _joined(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ","
    )


def fitted_weights(docs: DataFrame) -> list[float]:
    """Pair weights learned from samples of the given documents' words and random strings."""
    return pair_weights(labelled_samples(docs))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and places of the secrets of every document."""
    docs = read(spark, data_dir, "documents")
    found = secret_spans(docs.select("doc_id", "text"), fitted_weights(docs))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == KINDS.index(kind))).cast("long")
    return found.select(
        "doc_id",
        *(count(k).alias(f"n_{k}") for k in KINDS),
        F.sha2(_joined(F.filter("spans", lambda s: s["kind"] < KINDS.index("random"))), 256).alias("base_sha256"),
        _joined(F.col("spans")).alias("spans"),
    )
