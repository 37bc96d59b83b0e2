"""Quality rules as a short-circuit cascade, cheapest rejection first."""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velolake.llm.common import WORD, let, read_table, staged

#: A document fails a rule where its condition is true.  Conditions may use the text and the measures of ``measured``.
RULES = {
    "long_words": "word_chars > 12 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * size(split(text, '\\n'))",
    "shouting": r"10 * regexp_count(text, '!!') > n_words",
    "capitals": r"2 * length(regexp_replace(text, '[^\\p{Lu}]+', '')) > word_chars",
}


def repeated_words(words: Column, window: int = 5) -> Column:
    """Number of words that lie in a window of ``window`` words found twice or more in the text."""

    def covered(hashes: Column) -> Column:
        # Equal windows stand side by side once sorted.
        def repeats(sorted_windows: Column) -> Column:
            def place(item: Column, i: Column) -> Column:
                twice = (item["hash"] == F.get(sorted_windows, i - 1)["hash"]) | (item["hash"] == F.get(sorted_windows, i + 1)["hash"])
                return F.when(twice, item["at"])

            return F.array_sort(F.array_compact(F.transform(sorted_windows, place)))

        def extend(done: Column, at: Column) -> Column:
            end = at + window
            return F.struct((done["words"] + end - F.greatest(at, done["end"])).alias("words"), end.alias("end"))

        places = let(F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))), repeats)
        none = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
        union = F.aggregate(places, none, extend, lambda done: done["words"])
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(union)

    def windows(all_words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(all_words) - window)
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(all_words, i + k) for k in range(window)]))

    return F.when(F.size(words) < window, 0).otherwise(let(let(words, windows), covered)).cast("long")


def measured(docs: DataFrame) -> DataFrame:
    """doc_id, text and the measures of each text; a null text counts as empty.

    n_words, word_chars (characters in words), n_symbols, n_dup_lines (lines with a word, equal to an
    earlier line) and n_repeat_words (words in repeated windows of five).
    """
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD))
    return (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .withColumn("words", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))
        .select(
            "doc_id", "text",
            F.size("words").cast("long").alias("n_words"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            repeated_words(F.col("words")).alias("n_repeat_words"),
        )
    )


def rule_order(measures: DataFrame, rules: dict[str, str], sample_rows: int = 2_000) -> list[str]:
    """Names of the rules by rejections per second, as measured on ``sample_rows`` rows.

    The order decides only how much work is saved, never which documents fail.
    """
    sample = staged(measures.limit(sample_rows), "rule-sample")

    def timed(condition: str) -> tuple[float, int]:
        count, began = sample.select(F.count_if(F.expr(condition))), time.perf_counter()
        rejected = count.first()[0]
        return time.perf_counter() - began, rejected

    timed("false")
    idle = min(timed("false")[0] for _ in range(2))
    gain = {}
    for name, condition in rules.items():
        seconds, rejected = timed(condition)
        gain[name] = rejected / max(seconds - idle, 1e-3)
    return sorted(rules, key=gain.get, reverse=True)


def first_failure(rules: dict[str, str], order: list[str]) -> Column:
    """Name of the first rule that a document fails, or null; later rules are not evaluated then."""
    return F.coalesce(*[F.when(F.expr(rules[name]), F.lit(name)) for name in order])


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict for every document."""
    measures = measured(read_table(spark, data_dir, "documents"))
    base = F.expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words")
    failure = first_failure(RULES, rule_order(measures, RULES))
    return measures.withColumn("base_failed", base).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        F.when(F.col("base_failed"), False).otherwise(failure.isNull()).alias("kept"),
    )
