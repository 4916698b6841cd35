"""Counts that describe a text's surface, as DataFrame expressions.

Words are runs of characters other than space, tab, line feed, vertical tab, form
feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"

#: Names of the columns that ``with_text_statistics`` adds.
STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_upper",
    "n_marks",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once per row, however often it is used."""
    return F.transform(F.array(value), body)[0]


def _repeat_words(words: Column) -> Column:
    """Words inside 3-word windows that the text holds twice or more."""

    def covered(places: Column) -> Column:
        # Each window adds its words up to the start of the next repeated window.
        steps = F.transform(places, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(places, i + 1) - at, F.lit(3))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def repeated(ordered: Column) -> Column:
        twice = F.filter(
            ordered,
            lambda x, i: x["hash"].eqNullSafe(F.get(ordered, i - 1)["hash"])
            | x["hash"].eqNullSafe(F.get(ordered, i + 1)["hash"]),
        )
        return _let(F.sort_array(F.transform(twice, lambda x: x["at"])), covered)

    def judged(hashes: Column) -> Column:
        placed = F.transform(hashes, lambda value, i: F.struct(value.alias("hash"), i.alias("at")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            _let(F.sort_array(placed), repeated)
        )

    windows = F.slice(
        F.transform(words, lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2))),
        F.lit(1),
        F.greatest(F.size(words) - 2, F.lit(0)),
    )
    return F.when(F.size(words) < 4, 0).otherwise(_let(windows, judged))


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with the columns of ``STATISTICS`` (bigint), computed from ``text``.

    word_chars counts code points in words, n_symbols characters of ``#*$%&|<>``, n_upper
    upper-case letters, n_marks exclamation and question marks, n_lines lines that hold a
    word, n_dup_lines those equal to an earlier line, and n_repeat_words words inside
    3-word windows that occur twice or more.  A null text counts as empty.  Columns that
    already have one of these names are replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    size = F.char_length(text)
    words = F.array_remove(F.split(text, f"[{BLANKS}]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, BLANKS, "") != "")
    by_word = _let(words, lambda w: F.struct(F.size(w).alias("n"), _repeat_words(w).alias("repeated")))
    by_line = _let(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("twice")))
    counted = F.struct(
        by_word.alias("words"),
        by_line.alias("lines"),
        F.char_length(F.translate(text, BLANKS, "")).alias("word_chars"),
        (size - F.char_length(F.translate(text, SYMBOLS, ""))).alias("n_symbols"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).alias("n_upper"),
        (size - F.char_length(F.translate(text, "!?", ""))).alias("n_marks"),
    )
    values = {
        "n_words": "words.n",
        "n_lines": "lines.n",
        "n_dup_lines": "lines.twice",
        "n_repeat_words": "words.repeated",
    }
    # The struct is one generated value, so that no count is computed twice.
    source = [c for c in docs.columns if c.lower() not in STATISTICS]
    held = docs.select(*source, F.explode(F.array(counted)).alias("_counted"))
    return held.select(
        *source, *(F.col(f"_counted.{values.get(name, name)}").cast("bigint").alias(name) for name in STATISTICS)
    )
