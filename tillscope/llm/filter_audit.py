"""What each of several text filters removes, in whichever order they are applied.

Every filter has a table of the ids that fail it, so its cost is paid once.  Joins with
these tables sort the documents: those that a semi join finds in a table fail that
filter, and those that the anti join leaves pass it.  After one such pair of joins for
each filter, documents that fail the same filters are together, and are only counted.

A filter removes, from what earlier ones left, the documents that fail it and none of
those.  The number follows from the counts for every one of the orders, so no order
needs joins of its own.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.llm.tables import read, written
from tillscope.workspace import new_run_dir

BLANK = r"[\x20\x09-\x0D]+"


def short_text() -> Column:
    """Fewer than 200 words."""
    return F.size("words") < 200


def few_distinct_words() -> Column:
    """Less than half of the words are distinct."""
    return 100 * F.size(F.array_distinct("words")) < 50 * F.size("words")


def many_capitals() -> Column:
    """More than three characters in a hundred are capital letters of ASCII."""
    return 100 * F.length(F.regexp_replace("text", "[^A-Z]+", "")) > 3 * F.length("text")


def has_symbols() -> Column:
    """The text holds one of ``#$%&*|``."""
    return F.col("text").rlike("[#$%&*|]")


#: Filters on one text by letter; E, which looks at all texts, is ``later_copies``.
TEXT_FILTERS = {"A": short_text, "B": few_distinct_words, "C": many_capitals, "D": has_symbols}


def measured(docs: DataFrame) -> DataFrame:
    """Every whole text judged once: (row, doc_id, part, digest, failed).

    ``row`` numbers the rows, ``part`` is the language, ``digest`` stands for the
    text, and ``failed`` lists the letters of the filters on one text that it fails.
    """
    words = F.filter(F.split("text", BLANK), lambda x: x != "")
    texts = docs.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.coalesce("lang", F.lit("")).alias("part"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    letters = [F.when(fails(), F.lit(letter)) for letter, fails in TEXT_FILTERS.items()]
    digest = F.unhex(F.sha2(F.col("text").cast("binary"), 256))
    return texts.withColumn("words", words).select(
        "row", "doc_id", "part", digest.alias("digest"), F.array_compact(F.array(*letters)).alias("failed")
    )


def later_copies(rows: DataFrame) -> DataFrame:
    """Rows whose text a smaller doc_id has too; a row without a doc_id is neither a copy nor a first text."""
    firsts = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    return rows.where("doc_id is not null").join(firsts, ["doc_id", "digest"], "left_anti")


def failing_ids(rows: DataFrame, folder: str) -> dict[str, DataFrame]:
    """One table of row numbers for each filter, written below ``folder``."""
    failed = rows.select("row", F.explode("failed").alias("filter"))
    failed = failed.union(later_copies(rows).select("row", F.lit("E")))
    failed.write.partitionBy("filter").parquet(folder)
    stored = rows.sparkSession.read.schema("row long, filter string").parquet(folder)
    return {x: stored.where(F.col("filter") == x).select("row") for x in [*TEXT_FILTERS, "E"]}


def failure_counts(rows: DataFrame, failing: dict[str, DataFrame], counts: list[str]) -> DataFrame:
    """Documents by part and by the set of filters they fail: (part, fails, n, and a sum of each of ``counts``).

    Bit k of ``fails`` stands for the k-th filter.
    """
    sorted_rows = rows.withColumn("fails", F.lit(0))
    for k, ids in enumerate(failing.values()):
        failed = sorted_rows.join(ids, "row", "left_semi").withColumn("fails", F.col("fails") + F.lit(1 << k))
        sorted_rows = written(failed.union(sorted_rows.join(ids, "row", "left_anti")), "sorted")
    return sorted_rows.groupBy("part", "fails").agg(F.count("*").alias("n"), *(F.sum(x).alias(x) for x in counts))


def order_steps(spark: SparkSession, letters: str) -> DataFrame:
    """Every step of every order: (filter_order, step, earlier, own), the last two as bits of filters."""
    bit = {x: 1 << k for k, x in enumerate(letters)}
    steps = [
        ("".join(order), i + 1, sum(bit[x] for x in order[:i]), bit[x])
        for order in itertools.permutations(letters)
        for i, x in enumerate(order)
    ]
    return spark.createDataFrame(steps, "filter_order string, step int, earlier int, own int")


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What five filters do to the documents of each language, in all 120 orders.

    The filters are A to D of ``TEXT_FILTERS`` and E, ``later_copies``.  Returns one
    row for each part (language; null counts as an empty string), order and step, with
    numbers of documents: ``kept`` after the step, ``removed`` by it, ``redundant``
    (failing its filter but removed before), ``unique_fails`` (failing no other filter),
    ``good_lost`` and ``toxic_lost`` (removed, and labelled of good quality or toxic),
    and ``shapley`` (removed by this filter, added up over all orders).

    A null text counts as empty.  Rows that repeat a doc_id are each counted, and each
    has the labels of that id; of several labels, the good and the toxic one count.  An
    empty table of documents gives no rows, and columns not named here are ignored.
    """
    spark = docs.sparkSession
    rows = written(measured(docs), "measured")
    failing = failing_ids(rows, new_run_dir(spark, "failing"))
    one = lambda name: F.coalesce(F.max((F.col(name) == 1).cast("long")), F.lit(0)).alias(name)
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg(one("quality"), one("toxic"))
    rows = rows.select("row", "doc_id", "part").join(marks, "doc_id", "left").drop("doc_id")
    counts = failure_counts(rows.fillna(0, ["quality", "toxic"]), failing, ["quality", "toxic"])

    letters = "".join(failing)
    steps = order_steps(spark, letters)
    cases = [(e, 1 << k) for e in range(1 << len(letters)) for k in range(len(letters)) if not e >> k & 1]
    case = F.explode(F.array(*(F.struct(F.lit(e).alias("earlier"), F.lit(own).alias("own")) for e, own in cases)))
    earlier, own = (F.col("fails").bitwiseAND(F.col(x)) != 0 for x in ("earlier", "own"))
    total = lambda condition, name="n": F.coalesce(F.sum(F.when(condition, F.col(name))), F.lit(0))
    results = {
        "kept": total(~earlier & ~own),
        "removed": total(~earlier & own),
        "redundant": total(earlier & own),
        "unique_fails": total(F.col("fails") == F.col("own")),
        "good_lost": total(~earlier & own, "quality"),
        "toxic_lost": total(~earlier & own, "toxic"),
    }
    by_case = counts.select("*", case.alias("case")).select("*", "case.*").groupBy("part", "earlier", "own")
    by_case = by_case.agg(*(x.alias(name) for name, x in results.items()))
    by_step = by_case.join(F.broadcast(steps), ["earlier", "own"])
    shapley = by_step.groupBy("part", "own").agg(F.sum("removed").alias("shapley"))
    return by_step.join(shapley, ["part", "own"]).select("part", "filter_order", "step", *results, "shapley")


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """``audit`` of the documents and their labels."""
    return audit(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))
