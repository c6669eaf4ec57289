"""Quality rules for documents and for the hosts they come from.

Each document is tested against simple rules. The failures are summed per host, the hosts'
failure rates are shrunk towards a beta prior fitted to all hosts, and documents of hosts
whose rate stays too high are rejected with it. Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadlens.llm.shared import stage
from loadlens.sources.tables import read_table

WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
MAX_SYMBOL_PERCENT = 10
# A host is rejected when its shrunk failure rate is above this.
MAX_HOST_RATE = 0.5
SPACES = " \t\n\x0b\f\r"
SYMBOLS = "[#*$%&|<>]"


def _with(value: Column, use) -> Column:
    """use(value), with `value` evaluated once even when inner lambdas refer to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def window_hashes(words: Column, n: int = WINDOW) -> Column:
    """A hash of every run of n words, in order."""

    def hashes(ws: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(ws) - n), lambda i: F.xxhash64(*[F.get(ws, i + k) for k in range(n)]))

    return F.when(F.size(words) >= n, _with(words, hashes)).otherwise(F.array().cast("array<bigint>"))


def repeated_words(windows: Column, n: int = WINDOW) -> Column:
    """How many words lie in windows that occur twice or more, the first occurrence included."""

    def starts(sorted_: Column) -> Column:
        same = F.filter(sorted_, lambda e, k: F.get(sorted_, k + 1)["h"].eqNullSafe(e["h"]) | F.get(sorted_, k - 1)["h"].eqNullSafe(e["h"]))
        return F.sort_array(F.transform(same, lambda e: e["i"]))

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda x, k: F.least(F.lit(n), F.coalesce(F.get(at, k + 1) - x, F.lit(n))))
        return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

    pairs = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    count = _with(_with(pairs, starts), covered)
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), count).otherwise(0).cast("long")


def document_rules(docs: DataFrame, host: str = "source") -> DataFrame:
    """The measures and rule failures of every text, with its doc_id and host."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACES))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    words = docs.select("doc_id", F.col(host).alias("host"), lines.alias("lines"),
                        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
                        F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"\s+")).alias("words"))
    measured = words.select(
        "doc_id", "host", "n_symbols", F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        window_hashes(F.col("words")).alias("windows"))
    counted = measured.select("doc_id", "host", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                              repeated_words(F.col("windows")).alias("n_repeat_words"))
    base = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return counted.withColumn("base_failed", base).withColumn(
        "failed", F.col("base_failed") | (100 * F.col("n_symbols") > MAX_SYMBOL_PERCENT * F.col("word_chars")))


def host_rates(tested: DataFrame) -> DataFrame:
    """Per host: its documents, failures and failure rate shrunk towards the rate of all hosts.

    The prior is the beta distribution with the mean and variance of the hosts' rates, each
    weighted by its documents and less the variance that chance alone would give. Hosts that
    hardly differ give a strong prior, hosts that differ widely a weak one.
    """
    hosts = tested.groupBy("host").agg(F.count("*").alias("documents"), F.count_if("failed").alias("failures"))
    rate, n = F.col("failures") / F.col("documents"), F.col("documents")
    sums = hosts.agg(F.sum("documents").alias("n"), F.sum("failures").alias("f"), F.count("*").alias("hosts"),
                     F.sum(n * rate * rate).alias("squares")).first()
    if not sums["n"]:
        return hosts.withColumn("rate", F.lit(0.0))
    mean = sums["f"] / sums["n"]
    chance = mean * (1 - mean) * sums["hosts"] / sums["n"]
    variance = max(sums["squares"] / sums["n"] - mean * mean - chance, 1e-6)
    strength = max(mean * (1 - mean) / variance - 1, 1.0)
    return hosts.withColumn("rate", (F.col("failures") + mean * strength) / (n + strength))


def apply_host_rules(docs: DataFrame, host: str = "source", max_host_rate: float = MAX_HOST_RATE) -> DataFrame:
    """One row per document: its measures, `base_failed`, `failed`, `host_rate` and `kept`.

    A document is kept if it fails no rule and its host's shrunk failure rate is not above
    `max_host_rate`. `docs` needs doc_id, text and the host column; other columns are ignored.
    A null text has no words and fails; a null host is a host of its own; repeated rows count
    and return once each; an empty table gives no rows.
    """
    tested = stage(document_rules(docs, host), "document-rules")
    rates = host_rates(tested).select(F.col("host").alias("_host"), F.col("rate").alias("host_rate"))
    joined = tested.join(rates, F.col("host").eqNullSafe(F.col("_host"))).drop("_host")
    return joined.withColumn("kept", ~F.col("failed") & (F.col("host_rate") <= max_host_rate))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule measures and verdicts for every document of a data folder; its source is the host."""
    return apply_host_rules(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host_rate")
