"""Line-by-line cleaning of documents, and rejection of those that lose too much.

Each line is judged by itself: a short one must end like a sentence, and none may
be a menu, be littered with symbols or exclamation marks, or be a notice of the
site around the text; a long line that only mentions one is no notice.  Lines that
fail are removed.  A document is kept
if enough of its characters remain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.llm.tables import read

#: White space between words: the space and the control characters 9 to 13.
BLANK = r"\x20\x09-\x0D"
#: Notices that web sites put around their texts.
NOTICES = (
    "all rights reserved",
    "accept cookies",
    "click here",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "sign up for our newsletter",
    "terms of service",
    "terms of use",
)
#: The end of a sentence, perhaps within quotes or brackets.
SENTENCE_END = r"""[.!?…:;。！？؟।]["'”’»)\]]*\s*$"""

#: Letters of scripts that put no spaces between words and no full stops after sentences.
UNSPACED = r"[\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}\p{IsTibetan}]"
#: So many of them make a line a sentence.
UNSPACED_SENTENCE = 30

#: Lines of fewer words are headings or menu entries unless they end like a sentence.
SHORT_LINE = 8


def line_fails(line: Column, symbol_percent: int = 10, notice_percent: int = 30) -> Column:
    """Whether a line is a menu, a notice or junk, or is short and does not end like a sentence.

    A line is a notice if more than ``notice_percent`` of its words belong to phrases of notices.
    """
    n_words = F.greatest(F.regexp_count(line, F.lit(rf"[^{BLANK}]+")), F.lit(1))
    symbols = F.regexp_count(line, F.lit(r"[#*$%&<>]+|!{2,}"))
    menu = (F.regexp_count(line, F.lit(r"[|•»›]")) >= 3) & (2 * F.regexp_count(line, F.lit(r"[|•»›]")) >= n_words / 2)
    littered = (symbols >= 2) & (100 * symbols > symbol_percent * n_words)
    phrases = F.regexp_extract_all(line, F.lit("(?i)" + "|".join(NOTICES)), F.lit(0))
    notice_words = F.regexp_count(F.array_join(phrases, " "), F.lit(rf"[^{BLANK}]+"))
    notice = 100 * notice_words > notice_percent * n_words
    unended = ~line.rlike(SENTENCE_END) & (F.regexp_count(line, F.lit(UNSPACED)) < UNSPACED_SENTENCE)
    return ((n_words < SHORT_LINE) & unended) | menu | littered | notice


def cleaned(docs: DataFrame, lost_percent: int = 50) -> DataFrame:
    """Documents without their failing lines: (doc_id, text, clean_text, enough).

    ``enough`` is false where more than ``lost_percent`` of the characters were in
    failing lines, or no word is left.  A null text has no lines and is not enough.
    Blank lines stay as they are.
    """
    passed = F.filter(F.split("text", "\n"), lambda x: ~x.rlike(f"[^{BLANK}]") | ~line_fails(x))
    return docs.select("doc_id", "text", F.array_join(passed, "\n").alias("clean_text")).withColumn(
        "enough",
        F.coalesce(
            (100 * F.length("clean_text") >= (100 - lost_percent) * F.length("text"))
            & F.col("clean_text").rlike(f"[^{BLANK}]"),
            F.lit(False),
        ),
    )


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts of words, symbols and repeats of every text, added to the columns of ``docs``.

    ``n_repeat_words`` counts the words inside windows of three words that occur
    twice or more.  Windows are sorted by their hash, so that equal ones stand
    side by side and the work grows with the text and not with its square.  Columns
    of ``docs`` named like one of these counts are replaced.
    """
    docs = docs.drop("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    text = F.col("_doc.text")
    words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(f"[^{BLANK}]+"), F.lit(0))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(f"[^{BLANK}]"))
    told = docs.select(F.struct(*docs.columns).alias("_doc")).withColumn("_words", words).withColumn("_lines", lines)
    windows = F.sort_array(
        F.expr(
            "transform(slice(_words, 1, greatest(size(_words) - 2, 0)),"
            " (w, i) -> struct(xxhash64(w, _words[i + 1], _words[i + 2]) as hash, i as at))"
        )
    )
    told = told.select(
        "_doc",
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.coalesce(F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")), F.lit(0)).cast("long").alias("n_symbols"),
        F.coalesce(F.size("_lines") - F.size(F.array_distinct("_lines")), F.lit(0)).cast("long").alias("n_dup_lines"),
        windows.alias("_windows"),
    )
    repeated = F.expr(
        "sort_array(transform(filter(_windows, (w, i) -> w.hash <=> get(_windows, i - 1).hash"
        " or w.hash <=> get(_windows, i + 1).hash), w -> w.at))"
    )
    covered = F.expr(
        "aggregate(_repeated, struct(0L as n, -3 as last),"
        " (a, at) -> struct(a.n + least(3, at - a.last) as n, at as last), a -> a.n)"
    )
    told = told.withColumn("_repeated", repeated).withColumn("n_repeat_words", covered)
    return told.select("_doc.*", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of every document and whether it is kept.

    Documents of fewer than 50 words, or with more than half of their words in
    repeated windows, fail before their lines are looked at.
    """
    told = text_statistics(cleaned(read(spark, data_dir, "documents")))
    failed = F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    return told.withColumn("base_failed", failed).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & F.col("enough")).alias("kept"),
        F.coalesce(F.length("clean_text"), F.lit(0)).alias("clean_chars"),
    )
