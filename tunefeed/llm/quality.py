"""Line-first quality rules.

Every line of a document is judged on its own: lines that are navigation,
boilerplate, symbol noise or shouting, or that end without punctuation, are
removed. A document that loses too much of its text this way is rejected, and
so is one that fails the whole-text counts (too few words, or mostly repeated
word windows). All of it is column expressions over one row: no shuffle, and
the work of a document grows with its length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# White space between words: the ASCII blanks, which is also what \s matches.
BLANKS = r"\s+"

# Characters that prose rarely holds: markup, separators, currency and percent signs.
SYMBOLS = "#*$%&|<>"

# What ends a sentence, in Latin and other scripts.
CLOSING = ".!?…。．！？｡؟۔।॥։።፧፨။។៕།"

# Phrases that mark a line as page furniture or legal text rather than prose.
BOILERPLATE = (
    "all rights reserved",
    "licensed under",
    "terms of use",
    "terms of service",
    "privacy policy",
    "cookie policy",
    "accept cookies",
    "javascript is disabled",
    "subscribe to our newsletter",
    "sign up for our",
)


def split_words(text: Column) -> Column:
    return F.filter(F.split(text, BLANKS), lambda w: w != "")


def repeated_window_words(windows: Column) -> Column:
    """Words inside 3-word windows that occur twice or more.

    ``windows`` is the column of (hash, place) sorted by hash, so equal
    windows are neighbours. Each repeated window covers its place and the two
    after it; a word covered several times counts once.
    """
    paired = F.filter(
        F.transform(
            windows,
            lambda w, i: F.when(
                w["hash"] == F.get(windows, i + 1)["hash"],
                F.array(*[at + k for at in (w["at"], F.get(windows, i + 1)["at"]) for k in range(3)]),
            ),
        ),
        lambda places: places.isNotNull(),
    )
    return F.size(F.array_distinct(F.flatten(paired)))


def word_windows(words: Column) -> Column:
    """(hash, place) of every 3-word window of ``words``, sorted by hash."""
    starts = F.when(F.size(words) >= 3, F.sequence(F.lit(0), F.size(words) - 3)).otherwise(
        F.array().cast("array<int>")
    )
    return F.sort_array(
        F.transform(
            starts,
            lambda i: F.struct(
                F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("hash"),
                i.alias("at"),
            ),
        )
    )


def clean_lines(lines: Column, max_symbol_share: float = 0.03, boilerplate_length: int = 200) -> Column:
    """The lines that read as prose.

    A line stays when it ends with closing punctuation, is not all capitals,
    when separators and symbols make up at most ``max_symbol_share`` of it
    (menus and tables are full of them), and when it is not a short line with
    a boilerplate phrase.
    """

    def reads_as_prose(line: Column) -> Column:
        size = F.length(line)
        ends_well = F.right(F.rtrim(line), F.lit(2)).rlike(f"[{CLOSING}]")
        symbols = F.length(F.regexp_replace(line, f"[^{SYMBOLS}]+", ""))
        # Lines in scripts without case equal their upper-case form, too.
        shouting = (size > 20) & (line == F.upper(line)) & (line != F.lower(line))
        boilerplate = (size <= boilerplate_length) & F.lower(line).rlike("|".join(BOILERPLATE))
        return ends_well & ~shouting & (symbols <= max_symbol_share * size) & ~boilerplate

    return F.filter(lines, reads_as_prose)


def assess_documents(
    docs: DataFrame,
    text_col: str = "text",
    min_words: int = 50,
    max_repeated_percent: int = 50,
    min_text_left: float = 0.5,
) -> DataFrame:
    """Add the counts, the cleaned text and the verdict to every document.

    Adds ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line),
    ``n_repeat_words`` (words in 3-word windows that occur twice or more),
    ``clean_text``, ``base_failed`` and ``kept``; columns of these names are
    replaced. A document is rejected when it has fewer than ``min_words``
    words, when more than ``max_repeated_percent`` of its words lie in
    repeated windows, or when its clean lines hold less than
    ``min_text_left`` of its characters. A null text counts as empty and is
    rejected.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    counted = (
        docs.withColumn("__words", split_words(text))
        .withColumn("__lines", F.split(text, "\n"))
        .withColumn("__windows", word_windows(F.col("__words")))
        .withColumn("__clean", clean_lines(F.col("__lines")))
    )
    worded = F.filter(F.col("__lines"), lambda line: line.rlike(r"\S"))
    return (
        counted.withColumn("__worded", worded)
        .withColumn("n_words", F.size("__words").cast("long"))
        .withColumn("word_chars", F.length(F.array_join("__words", "")).cast("long"))
        .withColumn("n_symbols", F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long"))
        .withColumn("n_dup_lines", (F.size("__worded") - F.size(F.array_distinct("__worded"))).cast("long"))
        .withColumn("n_repeat_words", repeated_window_words(F.col("__windows")).cast("long"))
        .withColumn("clean_text", F.array_join("__clean", "\n"))
        .withColumn(
            "base_failed",
            (F.col("n_words") < min_words)
            | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words")),
        )
        .withColumn(
            "kept", ~F.col("base_failed") & (F.length("clean_text") >= min_text_left * F.length(text))
        )
        .drop("__words", "__lines", "__windows", "__clean", "__worded")
    )
