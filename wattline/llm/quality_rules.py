"""Quality rules that vote, with accuracies learned from their agreement.

Each rule looks at one measure of a text and votes good, bad, or abstains.  No rule can
reject a text alone: expectation-maximisation estimates from all votes how often each rule
is right on good and on bad texts, and every text gets the probability of being good that
its votes imply.  Measures and votes are SQL expressions; only the counts of the vote
patterns, of which there are at most three to the power of the rules, reach the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm.common import read_documents, stored

#: Characters that hardly occur in prose.
SYMBOLS = "#*$%&|<>"
#: Words in a window that counts as repeated when the text has it twice.
REPEAT_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
EM_STEPS = 200


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the measures of every text; a null text measures like an empty one.

    ``word_chars`` are the code points in words, ``n_symbols`` the marks of ``SYMBOLS``,
    ``n_dup_lines`` lines with a word that equal an earlier one, and ``n_repeat_words`` the
    words in windows of ``REPEAT_WORDS`` words found at least twice in the text.
    """
    text = F.coalesce("text", F.lit(""))
    letters = lambda pattern: F.char_length("text") - F.char_length(F.translate("text", pattern, ""))
    words = F.array_remove(F.split(F.translate("text", "\t\n\x0b\f\r", " " * 5), " "), "")
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    split = docs.select("doc_id", text.alias("text")).select(
        "doc_id", F.transform(words, lambda w: F.xxhash64(w)).alias("words"), lines.alias("lines"),
        F.char_length(F.translate("text", " \t\n\x0b\f\r", "")).alias("word_chars"), letters(SYMBOLS).alias("n_symbols"),
        letters("!").alias("n_shouts"), letters("ABCDEFGHIJKLMNOPQRSTUVWXYZ").alias("n_capitals"))
    counted = split.select(
        "doc_id", F.size("words").alias("n_words"), "word_chars", "n_symbols", "n_shouts", "n_capitals", "words",
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"), F.size("lines").alias("n_lines"),
        F.size(F.array_distinct("words")).alias("n_distinct"))
    # Hashes of all windows, then, only where two are equal, their places in order of hash.
    at = lambda i: F.get("words", i)
    windows = F.when(F.col("n_words") >= REPEAT_WORDS, F.transform(
        F.sequence(F.lit(0), F.col("n_words") - REPEAT_WORDS), lambda i: F.xxhash64(*(at(i + k) for k in range(REPEAT_WORDS)))))
    hashed = counted.withColumn("windows", windows).drop("words")
    placed = F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.sort_array(
        F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    placed = hashed.withColumn("placed", placed).drop("windows")
    beside = lambda x, i: (x["h"] == F.get("placed", i - 1)["h"]) | (x["h"] == F.get("placed", i + 1)["h"])
    twice = F.transform("placed", lambda x, i: F.when(F.coalesce(beside(x, i), x["h"] == F.get("placed", i - 1)["h"], x["h"] == F.get("placed", i + 1)["h"]), x["i"]))
    starts = placed.withColumn("starts", F.sort_array(F.array_compact(twice))).drop("placed")
    covered = F.aggregate(F.transform("starts", lambda s, i: F.least(F.lit(REPEAT_WORDS), F.get("starts", i + 1) - s)), F.lit(0), lambda a, b: a + b)
    return starts.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0))).drop("starts")


def votes() -> dict[str, Column]:
    """The rules: 1 for good, 0 for bad, null for no opinion."""
    share = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1))

    def rule(good: Column, bad: Column) -> Column:
        return F.when(bad, 0).when(good, 1)

    symbols, shouts = share("n_symbols", "n_words"), share("n_shouts", "n_words")
    capitals, repeats = share("n_capitals", "word_chars"), share("n_repeat_words", "n_words")
    lines, length, distinct = share("n_dup_lines", "n_lines"), share("word_chars", "n_words"), share("n_distinct", "n_words")
    return {
        "length": rule(F.col("n_words") >= 50, F.col("n_words") < MIN_WORDS),
        "few symbols": rule(symbols < 0.02, symbols > 0.2),
        "symbols among letters": rule(share("n_symbols", "word_chars") < 0.005, share("n_symbols", "word_chars") > 0.04),
        "few shouts": rule(shouts < 0.02, shouts > 0.2),
        "few capitals": rule(capitals < 0.12, capitals > 0.35),
        "few repeats": rule(repeats < 0.05, repeats > 0.3),
        "varied words": rule(distinct > 0.4, (distinct < 0.12) & (F.col("n_words") < 2000)),
        "few equal lines": rule(lines < 0.1, lines > 0.4),
        "word length": rule(length.between(3, 9), (length < 2) | (length > 14)),
    }


def posteriors(patterns: dict[str, int], n_rules: int) -> dict[str, float]:
    """Probability of good text for each vote pattern, by expectation-maximisation.

    A pattern has one character for each rule: ``1``, ``0`` or ``-``.  ``patterns`` counts
    the texts that have it.  Rules are written to vote against few good texts, one in twenty
    at most; that keeps the meaning of "good".  How many bad texts a rule misses is free,
    since each looks for one fault.  Pseudo-counts stand for what few texts show.
    """
    good_if = [[0.6, 0.98] for _ in range(n_rules)]  # of rule r: chance of vote 1 on bad, on good text
    prior, found = 0.8, {}
    for _ in range(EM_STEPS):
        odds = [(math.log(g / b), math.log((1 - g) / (1 - b))) for b, g in good_if]
        found = {p: 1 / (1 + math.exp(-max(-500.0, min(500.0, math.log(prior / (1 - prior)) + sum(
            odds[i][0] if v == "1" else odds[i][1] for i, v in enumerate(p) if v != "-"))))) for p in patterns}
        whole = sum(patterns.values())
        prior = (sum(n * found[p] for p, n in patterns.items()) + 8) / (whole + 10)
        for i in range(n_rules):
            for label, least, most, start in ((0, 0.001, 0.98, 6.0), (1, 0.95, 0.999, 9.8)):
                cast = [(n * (found[p] if label else 1 - found[p]), p[i] == "1") for p, n in patterns.items() if p[i] != "-"]
                rate = (sum(n for n, up in cast if up) + start) / (sum(n for n, _ in cast) + 10)
                good_if[i][label] = min(most, max(least, rate))
    return found


def judged(docs: DataFrame) -> DataFrame:
    """Measures of every document with ``base_failed``, ``quality`` and ``kept``.

    ``quality`` is the probability of good text.  A document is kept if that is at least
    one half and it passes the base conditions: enough words, and not too many of them in
    repeated windows.  Repeated rows are judged one by one; other columns are ignored.
    """
    rules = votes()
    cast = F.concat(*(F.coalesce(v.cast("string"), F.lit("-")) for v in rules.values()))
    found = stored(measured(docs).withColumn("votes", cast), "quality-measures")
    patterns = {r["votes"]: r["count"] for r in found.groupBy("votes").count().collect()}
    chances = posteriors(patterns, len(rules))
    table = docs.sparkSession.createDataFrame(list(chances.items()), "votes string, quality double")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words").cast("long") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return found.join(F.broadcast(table), "votes").withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("quality") >= 0.5))


def rule_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    counts = [F.col(c).cast("long").alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return judged(read_documents(spark, base_dir)).select("doc_id", *counts, "base_failed", "kept", "quality", "votes")
