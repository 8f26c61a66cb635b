"""Quality rules: a table of thresholds on ratios of a text, compiled into one projection.

``measures`` gives every measurable value of a text as a column expression, ``RULES`` says which
values a good text has, and ``apply_rules`` turns the table into columns of a single projection.
Only built-in functions are used, and no rows are shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.text import let, words
from millrace.sources.tables import read_table

SYMBOLS = "#*$%&|<>"

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in a is that for it as was with be by on not he his but at are this have from or had an they which "
    "der die und den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass "
    "le la les et des du un une que qui dans pour est au sur pas par ce il plus avec elle ne se "
    "el los las y en del por con para su una al lo como más o pero sus de"
).split()

REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30


@dataclass(frozen=True)
class Rule:
    """A text passes if ``low <= measure <= high``; an open side is None."""

    measure: str
    low: float | None = None
    high: float | None = None

    def passes(self, value: Column) -> Column:
        ok = F.lit(True)
        if self.low is not None:
            ok = ok & (value >= self.low)
        if self.high is not None:
            ok = ok & (value <= self.high)
        return ok


RULES = (
    Rule("mean_word_length", low=2.0, high=14.0),
    Rule("symbol_ratio", high=0.1),
    Rule("exclamation_ratio", high=0.3),
    Rule("letter_word_ratio", low=0.6),
    Rule("stop_word_ratio", low=0.02),
    Rule("stutter_ratio", high=0.2),
    Rule("duplicate_line_ratio", high=0.5),
)


def repeated_words(tokens: Column, window: int = REPEAT_WINDOW) -> Column:
    """Number of words that lie in a ``window``-word run found at least twice in the text.

    Runs are compared by 64-bit hashes. Sorting them by hash brings equal runs together, so the
    cost stays near-linear for long texts; texts without a repeated run skip the sort.
    """

    def covered(starts: Column) -> Column:
        steps = F.transform(
            starts, lambda p, i: F.least(F.lit(window), F.coalesce(F.get(starts, i + 1) - p, F.lit(window)))
        )
        return F.aggregate(steps, F.lit(0), lambda total, n: total + n)

    def repeated_starts(runs: Column) -> Column:
        ranked = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        return let(
            ranked,
            lambda s: F.sort_array(
                F.transform(
                    F.filter(
                        s,
                        lambda x, i: F.coalesce(F.get(s, i + 1)["h"] == x["h"], F.lit(False))
                        | F.when(i > 0, F.get(s, i - 1)["h"] == x["h"]).otherwise(False),
                    ),
                    lambda x: x["at"],
                )
            ),
        )

    def count(hashes: Column) -> Column:
        runs = F.transform(
            F.sequence(F.lit(1), F.size(hashes) - (window - 1)), lambda i: F.xxhash64(F.slice(hashes, i, window))
        )
        found = let(
            runs,
            lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), F.lit(0)).otherwise(
                let(repeated_starts(r), covered)
            ),
        )
        return F.when(F.size(hashes) > window, found).otherwise(0)

    return let(F.transform(tokens, lambda w: F.xxhash64(w)), count).cast("long")


def measures(text: Column, tokens: Column, lines: Column) -> dict[str, Column]:
    """Counts of a text from its words and its lines that hold a word."""
    stop = F.filter(tokens, lambda w: F.lower(w).isin(*STOP_WORDS))
    lettered = F.filter(tokens, lambda w: w.rlike(r"\p{L}"))
    return {
        "n_words": F.size(tokens).cast("long"),
        "word_chars": F.char_length(F.array_join(tokens, "")).cast("long"),
        "n_symbols": F.char_length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long"),
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
        "n_repeat_words": repeated_words(tokens),
        "n_lines": F.size(lines).cast("long"),
        "n_exclamations": F.char_length(F.regexp_replace(text, "[^!]+", "")).cast("long"),
        "n_stop_words": F.size(stop).cast("long"),
        "n_letter_words": F.size(lettered).cast("long"),
        "n_stutters": let(tokens, lambda t: F.size(F.filter(t, lambda w, i: F.get(t, i + 1) == w))).cast("long"),
    }


#: Ratios that rules may name: numerator and denominator among the counts.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "exclamation_ratio": ("n_exclamations", "n_words"),
    "letter_word_ratio": ("n_letter_words", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "stutter_ratio": ("n_stutters", "n_words"),
    "duplicate_line_ratio": ("n_dup_lines", "n_lines"),
    "repeated_word_ratio": ("n_repeat_words", "n_words"),
}


def apply_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """The documents with their counts, ``base_failed``, ``failed_rules`` (names) and ``kept``.

    ``base_failed`` marks texts of fewer than 20 words, or with over 30 % of their words in
    repeated runs. NULL and blank texts have no words and fail. Every row of the input gives one
    row; other columns pass through, and new columns replace those of the same name.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(value, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.select("*", words(value).alias("_words"), lines.alias("_lines"))
    counted = split.withColumns(measures(value, F.col("_words"), F.col("_lines"))).drop("_words", "_lines")

    def measure(name: str) -> Column:
        if name not in RATIOS:
            return F.col(name)
        top, bottom = RATIOS[name]
        return F.coalesce(F.try_divide(F.col(top).cast("double"), F.col(bottom)), F.lit(0.0))

    failed = F.array_compact(F.array(*[F.when(~r.passes(measure(r.measure)), F.lit(r.measure)) for r in rules]))
    base = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    judged = counted.withColumns({"base_failed": base, "failed_rules": failed})
    return judged.withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))


def quality_rules(spark: SparkSession, warehouse: str) -> DataFrame:
    """Which documents are good enough to train on, with the counts behind each verdict."""
    docs = read_table(spark, warehouse, "documents").select("doc_id", "text")
    return apply_rules(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "failed_rules",
    )
