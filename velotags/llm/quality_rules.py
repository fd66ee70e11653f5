"""Quality rules: one threshold table, compiled into a Spark projection.

Every measure is a column expression over the whole text, so scan, measures
and verdict run inside one stage without shuffles or user functions. A word is
a maximal run of characters other than ASCII white space.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in a is that it for on was be with as by at are this from or an not "
    "der die das und den von zu mit sich auf ist im dem nicht ein eine für des "
    "le la les de et des un une du en que qui pour dans sur par est au pas "
    "el los las y del se por con no su es"
).split()


@dataclass(frozen=True)
class Rule:
    """A document passes when ``low <= measure <= high``."""

    name: str
    measure: str
    low: float = float("-inf")
    high: float = float("inf")


# Measures are SQL expressions over the struct that `measure_text` adds.
RULES = (
    Rule("mean_word_length", "try_divide(measures.word_chars, measures.n_words)", 2, 15),
    Rule("symbols_per_word", "try_divide(measures.n_symbols, measures.n_words)", high=0.3),
    Rule("stop_word_share", "try_divide(measures.n_stop_words, measures.n_words)", low=0.06),
    Rule("duplicate_line_share", "try_divide(measures.n_dup_lines, measures.n_lines)", high=0.5),
)


def _windows(words: Column) -> Column:
    """Hash and position of all 3-word windows, sorted."""

    def key(i: Column) -> Column:
        return F.struct(F.xxhash64(*(F.get(words, i + k) for k in range(3))).alias("hash"), i.alias("at"))

    spots = F.when(F.size(words) >= 3, F.sequence(F.lit(0), F.size(words) - 3))
    return F.sort_array(F.transform(F.coalesce(spots, F.array().cast("array<int>")), key))


def _repeated(windows: Column) -> Column:
    """Sorted positions of windows whose three words also stand elsewhere in the text.

    Equal windows are neighbours after the sort.
    """
    hits = F.filter(windows, lambda x, k: F.coalesce((x["hash"] == F.get(windows, k - 1)["hash"]) | (x["hash"] == F.get(windows, k + 1)["hash"]), F.lit(False)))
    return F.sort_array(F.transform(hits, lambda x: x["at"].cast("long")))


def measure_text(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a ``measures`` struct; a null text has no words.

    Fields: n_words, word_chars, n_symbols, n_stop_words, n_lines and n_dup_lines (lines
    with a word, and those equal to an earlier one), n_repeat_words (words
    inside 3-word windows that occur at least twice).
    """
    body = F.coalesce(F.col(text), F.lit(""))
    arrays = docs.select(
        F.struct("*").alias("_row"),
        body.alias("_text"),
        F.filter(F.split(body, "[ \\t-\\r]+"), lambda w: w != "").alias("_words"),
        F.filter(F.split(body, "\n"), lambda x: F.translate(x, WHITE_SPACE, "") != "").alias("_lines"),
    ).withColumn("_windows", _windows(F.col("_words")))
    arrays = arrays.withColumn("_repeated", _repeated(F.col("_windows")))
    covered = F.aggregate(
        "_repeated",
        F.struct(F.lit(-3).cast("long").alias("last"), F.lit(0).cast("long").alias("n")),
        lambda s, i: F.struct(i.alias("last"), (s["n"] + F.least(F.lit(3), i - s["last"])).alias("n")),
        lambda s: s["n"],
    )
    stop = F.filter("_words", lambda w: F.lower(w).isin(STOP_WORDS))
    measures = {
        "n_words": F.size("_words"),
        "word_chars": F.length(F.translate("_text", WHITE_SPACE, "")),
        "n_symbols": F.length("_text") - F.length(F.translate("_text", SYMBOLS, "")),
        "n_stop_words": F.size(stop),
        "n_lines": F.size("_lines"),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": covered,
    }
    # A generator of one row: else a filter on the verdict would be moved below
    # the arrays, with every measure written out again inside it.
    one = F.explode(F.array(F.struct(*(c.cast("long").alias(k) for k, c in measures.items()))))
    return arrays.select("_row", one.alias("measures")).select("_row.*", "measures")


def compile_rules(rules: tuple[Rule, ...] = RULES) -> Column:
    """An array of the names of the rules that a row fails; a measure without a value fails."""

    def failed(rule: Rule) -> Column:
        value = F.expr(rule.measure)
        return F.when(F.coalesce(value.between(rule.low, rule.high), F.lit(False)), None).otherwise(rule.name)

    return F.array_compact(F.array(*map(failed, rules)))


def apply_rules(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with ``measures``, ``base_failed``, ``failed_rules`` and ``kept``.

    The base asks for 50 words and for at most half of them in repeated
    windows. Null and empty texts fail it. Earlier columns of these four names are replaced.
    """
    own = ["measures", "base_failed", "failed_rules", "kept"]
    measured = measure_text(docs.drop(*own), text)
    m = F.col("measures")
    base = (m["n_words"] < 50) | (100 * m["n_repeat_words"] > 50 * m["n_words"])
    return measured.withColumns({"base_failed": base, "failed_rules": compile_rules(rules)}).withColumn(
        "kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)
    )
