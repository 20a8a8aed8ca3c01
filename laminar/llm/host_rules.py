"""Quality rules judged by document and by the host it comes from.

Each document's text is measured and fails or passes fixed rules. Failures are counted per host,
each host's rate is drawn towards that of all hosts by a beta prior fitted to them, and every
document of a host whose drawn rate is too high is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPACES = " \t\n\x0b\f\r"
_SYMBOLS = r"[#*$%&|<>]"

# Words in a window that counts as repeated when found twice in a text.
WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30

# A host is rejected if more of its documents than this fail, after drawing its rate to the prior.
WORST_HOST_RATE = 0.5


def _covered(starts: Column) -> Column:
    """How many words lie in at least one window, given the windows' sorted first positions."""
    step = F.aggregate(
        starts,
        F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("words")),
        lambda seen, at: F.struct(at.alias("last"), (seen["words"] + F.least(F.lit(WINDOW), at - seen["last"])).alias("words")),
    )
    return step["words"].cast("bigint")


def measure_texts(docs: DataFrame, host: str) -> DataFrame:
    """``(doc_id, host, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)`` for every row.

    `host` is the column that names where a document comes from. Words are runs of characters
    other than white space. Lines count as repeated if they hold a word and equal an earlier line;
    words count as repeated if they lie in a window of eight words found twice or more. NULL texts
    count as empty. Each text is measured where it is read; nothing is shuffled.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.split(F.btrim(text, F.lit(_SPACES)), r"[\x20\x09-\x0D]+")
    read = docs.select("doc_id", F.col(host).alias("host"), text.alias("text")).select(
        "doc_id",
        "host",
        F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w)).alias("words"),
        (F.length("text") - F.regexp_count("text", F.lit(r"[\x20\x09-\x0D]"))).cast("bigint").alias("word_chars"),
        F.regexp_count("text", F.lit(_SYMBOLS)).cast("bigint").alias("n_symbols"),
        F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(_SPACES)) != "").alias("lines"),
    )
    n_windows = F.size("words") - (WINDOW - 1)
    windows = F.transform(
        F.when(n_windows > 0, F.sequence(F.lit(0), n_windows - 1)).otherwise(F.array().cast("array<int>")),
        lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(WINDOW)]),
    )
    measured = read.select(
        "doc_id",
        "host",
        F.size("words").cast("bigint").alias("n_words"),
        "word_chars",
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        windows.alias("windows"),
    )
    # Only texts with a repeated window have their windows sorted to find where they stand.
    placed = F.array_sort(F.transform("windows", lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
    repeated = F.size(F.array_distinct("windows")) < F.size("windows")
    sorted_windows = measured.withColumn("windows", F.when(repeated, placed))
    twice = F.filter(
        "windows",
        lambda e, k: (e["w"] == F.get("windows", k - 1)["w"]) | (e["w"] == F.get("windows", k + 1)["w"]),
    )
    starts = F.array_sort(F.transform(twice, lambda e: e["i"]))
    return sorted_windows.withColumn("n_repeat_words", F.coalesce(_covered(starts), F.lit(0))).drop("windows")


def host_rates(judged: DataFrame) -> DataFrame:
    """``(host, n_docs, n_failed, rate)`` with each host's failure rate drawn towards the prior.

    `judged` has the columns host and base_failed. The beta prior has the mean of all documents;
    its strength is fitted by moments, so hosts that differ little are drawn together strongly. A
    NULL host is left out.
    """
    hosts = (
        judged.filter("host IS NOT NULL")
        .groupBy("host")
        .agg(F.count(F.lit(1)).alias("n_docs"), F.sum(F.col("base_failed").cast("bigint")).alias("n_failed"))
    )
    overall = hosts.agg(
        (F.sum("n_failed") / F.sum("n_docs")).alias("mean"), F.sum("n_docs").alias("total"), F.count(F.lit(1)).alias("hosts")
    )
    # Spread between hosts beyond what chance alone gives rates of their sizes.
    spread = (
        hosts.crossJoin(F.broadcast(overall))
        .groupBy("mean", "total", "hosts")
        .agg((F.sum(F.col("n_docs") * F.pow(F.col("n_failed") / F.col("n_docs") - F.col("mean"), 2)) / F.first("total")).alias("seen"))
    )
    chance = F.col("mean") * (1 - F.col("mean"))
    between = F.greatest(F.col("seen") - chance * F.col("hosts") / F.col("total"), chance * 1e-6)
    prior = spread.select("mean", F.when(chance > 0, F.greatest(chance / between - 1, F.lit(1.0))).otherwise(1.0).alias("strength"))
    return hosts.crossJoin(F.broadcast(prior)).select(
        "host",
        "n_docs",
        "n_failed",
        ((F.col("n_failed") + F.col("mean") * F.col("strength")) / (F.col("n_docs") + F.col("strength"))).alias("rate"),
    )


def judge_by_host(docs: DataFrame, host: str, worst_rate: float = WORST_HOST_RATE) -> DataFrame:
    """The measures of every row of `docs`, with base_failed, host_rate and kept.

    A document fails with fewer than 20 words or more than 30% repeated words. It is kept if it
    passes and its host's rate is not above `worst_rate`; documents with a NULL host are judged by
    themselves. Repeated rows count as often as they occur. The measures are stored once in the
    shared checkpoint folder, as they are both counted by host and returned; so are the rates, as
    adaptive execution can split a host with very many documents only between two tables at rest.
    """
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    judged = measure_texts(docs, host).withColumn("base_failed", failed).checkpoint()
    rates = host_rates(judged).select("host", F.col("rate").alias("host_rate")).checkpoint()
    return judged.join(rates, "host", "left").withColumn(
        "kept", ~F.col("base_failed") & (F.coalesce("host_rate", F.lit(0.0)) <= worst_rate)
    )
