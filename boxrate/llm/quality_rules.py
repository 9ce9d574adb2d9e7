"""Quality rules whose limits adapt to each language and source.

Two fixed rules reject texts that are very short or mostly repeat themselves. The
others have no fixed cutoffs: quantile sketches of some measures are gathered per
language and source, and a document is rejected where it lies far beyond what is
usual there. A sketch counts values in buckets that grow by a fixed ratio, so
sketches merge by adding counts, give the same limits in any order of rows, and
hold a bounded number of buckets. Each source also counts some documents like those
of its language, and each language some like those of the whole corpus. They decide
in tiny groups and fade as a group grows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxrate.llm.scratch import stored

LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
REPEAT_WORDS = 8

#: Ratio of neighbouring buckets: quantiles are right to 2 percent.
BUCKET_RATIO = 1.02
#: Documents that a group borrows from the one above it: so many evenly spaced quantiles, each counted so many times.
BORROWED, TIMES = 20, 5
#: A document may exceed the upper quartile by this many times its distance from the median, and by the slack of the
#: measure. Neither quantile moves far while fewer than a quarter of the documents are bad.
REACH = 6.0
#: Measures, and the slack of each in its own unit: characters a word, symbols and repeated lines for a thousand others.
SLACK = {"word_length": 2.0, "symbols": 20.0, "repeated_lines": 100.0}
#: Symbols and repeated lines that don't count: so few say nothing about a short text.
FREE_SYMBOLS = 3
FREE_LINES = 1

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"


def quality_report(docs: DataFrame) -> DataFrame:
    """Measures and verdict for every row of ``docs`` (``doc_id``, ``text``, ``lang``, ``source``; others are ignored).

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed`` and ``kept``. A null text counts as empty, and
    empty texts fail. Null languages and sources are groups of their own.
    """
    rows = _with_limits(docs.select("doc_id", "text", "lang", "source")).select("doc_id", _verdict().alias("found"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return rows.select("doc_id", *(F.col(f"found.counts.{c}") for c in counts), "found.base_failed", "found.kept")


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep."""
    return _with_limits(docs).where(_verdict()["kept"]).select(docs.columns)


def _with_limits(docs: DataFrame) -> DataFrame:
    """``docs`` with the limits of their language and source."""
    limits = stored(_limits(docs.select("lang", "source", _measures().alias("counts"))), "limits")
    same = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    return docs.join(limits, same, "left")


def _verdict() -> Column:
    """Counts of a text, whether the fixed rules reject it, and whether all rules keep it."""
    def judge(counts: Column) -> Column:
        failed = (counts["n_words"] < LEAST_WORDS) | (100 * counts["n_repeat_words"] > MOST_REPEATED_PERCENT * counts["n_words"])
        kept = ~failed
        for name, value in _values(counts).items():
            kept &= F.coalesce(value <= F.col(f"_most_{name}"), F.lit(True))
        return F.struct(counts.alias("counts"), failed.alias("base_failed"), kept.alias("kept"))

    return _with(_measures(repeats=True), judge)


def _values(counts: Column) -> dict[str, Column]:
    """The measures that have adaptive limits, from the counts of a document; null for empty texts.

    Symbols and repeated lines are set against the others, not against all: a share
    ends at 1, and a limit beyond that would reject nothing.
    """
    def ratio(part: Column, whole: Column, free: int) -> Column:
        return F.when(whole > 0, 1000 * F.greatest(part - free, F.lit(0)) / F.greatest(whole - part, F.lit(1)))

    return {
        "word_length": F.try_divide(counts["word_chars"], counts["n_words"]),
        "symbols": ratio(counts["n_symbols"], counts["word_chars"], FREE_SYMBOLS),
        "repeated_lines": ratio(counts["n_dup_lines"], counts["n_lines"], FREE_LINES),
    }


def _limits(rows: DataFrame) -> DataFrame:
    """``_lang``, ``_source`` and the highest usual value of each measure."""
    values = F.array(*(F.struct(F.lit(name).alias("measure"), value.alias("value")) for name, value in _values(F.col("counts")).items()))
    bucket = F.when(F.col("value") > 0, F.ceil(F.log("value") / F.log(F.lit(BUCKET_RATIO)))).otherwise(F.lit(-(10**6)))
    sketches = (rows.select("lang", "source", F.inline(values)).where("value is not null")
                .groupBy("lang", "source", "measure", bucket.alias("bucket")).agg(F.count("*").alias("n")))
    sketches = stored(sketches, "sketches")
    spaced = [(i + 0.5) / BORROWED for i in range(BORROWED)]
    corpus = _quantiles(sketches, [], spaced)
    languages = _quantiles(_with_borrowed(sketches, ["lang"], corpus), ["lang"], spaced)
    found = _quantiles(_with_borrowed(sketches, ["lang", "source"], languages), ["lang", "source"], [0.5, 0.75])
    middle, high = (F.pow(F.lit(BUCKET_RATIO), F.col("quantiles")[i]) for i in range(2))
    return found.groupBy(F.col("lang").alias("_lang"), F.col("source").alias("_source")).agg(
        *(F.max(F.when(F.col("measure") == name, high + REACH * (high - middle) + slack)).alias(f"_most_{name}") for name, slack in SLACK.items()))


def _with_borrowed(sketches: DataFrame, keys: list[str], above: DataFrame) -> DataFrame:
    """``sketches`` and, for each group of ``keys``, the documents that it borrows from the group ``above`` it."""
    columns = [*keys, "measure", "bucket", "n"]
    same = F.col("measure") == F.col("_measure")
    for k in keys[:-1]:
        same &= F.col(k).eqNullSafe(F.col(f"_{k}"))
    above = above.select(*(F.col(k).alias(f"_{k}") for k in (*keys[:-1], "measure")), "quantiles")
    borrowed = sketches.select(*keys, "measure").distinct().join(above, same).select(*keys, "measure", F.explode("quantiles").alias("bucket"), F.lit(TIMES).cast("long").alias("n"))
    return sketches.select(columns).union(borrowed.select(columns))


def _quantiles(sketches: DataFrame, keys: list[str], shares: list[float]) -> DataFrame:
    """``quantiles`` of each measure, as buckets, from the merged sketches of ``keys``."""
    merged = sketches.groupBy(*keys, "measure", "bucket").agg(F.sum("n").alias("n"))
    group = Window.partitionBy(*keys, "measure")
    merged = merged.withColumn("upto", F.sum("n").over(group.orderBy("bucket"))).withColumn("total", F.sum("n").over(group))
    return merged.groupBy(*keys, "measure").agg(F.array(*(F.min(F.when(F.col("upto") >= share * F.col("total"), F.col("bucket"))) for share in shares)).alias("quantiles"))


def _measures(repeats: bool = False) -> Column:
    """Counts of a text as a struct; the words that repeat take most of the time and are counted only on request."""
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(F.translate(text, SPACES, " " * len(SPACES)), " "), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    of_words = _with(words, lambda w: F.struct(F.size(w).cast("long").alias("n"), (_repeated_words(w) if repeats else F.lit(None).cast("long")).alias("repeated")))
    of_lines = _with(lines, lambda x: F.struct(F.size(x).cast("long").alias("n"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("again")))
    return _with(F.struct(of_words.alias("words"), of_lines.alias("lines")), lambda found: F.struct(
        found["words"]["n"].alias("n_words"), F.length(F.translate(text, SPACES, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        found["lines"]["n"].alias("n_lines"), found["lines"]["again"].alias("n_dup_lines"), found["words"]["repeated"].alias("n_repeat_words")))


def _repeated_words(words: Column) -> Column:
    """How many words lie in runs of eight that the text has more than once."""
    hashes = F.transform(F.sequence(F.lit(1), F.size(words) - REPEAT_WORDS + 1), lambda i: F.xxhash64(F.slice(words, i, REPEAT_WORDS)))

    def covered(starts: Column) -> Column:
        """Words that runs from these sorted places cover together."""
        steps = F.transform(starts, lambda s, k: F.least(F.coalesce(F.get(starts, k + 1) - s, F.lit(REPEAT_WORDS)), F.lit(REPEAT_WORDS)))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)

    def twice(runs: Column) -> Column:
        """Places of the hashes that occur more than once, from sorted pairs of hash and place."""
        same = lambda run, k: F.coalesce(F.get(runs, k)["hash"] == run["hash"], F.lit(False))
        return F.filter(runs, lambda run, k: same(run, k + 1) | ((k > 0) & same(run, F.greatest(k - 1, F.lit(0)))))

    def count(h: Column) -> Column:
        runs = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("hash"), i.alias("place"))))
        places = _with(runs, lambda r: F.sort_array(F.transform(twice(r), lambda run: run["place"])))
        return F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long")).otherwise(_with(places, covered))

    return F.when(F.size(words) <= REPEAT_WORDS, F.lit(0).cast("long")).otherwise(_with(hashes, count))


def _with(value: Column, use) -> Column:
    """``use`` of ``value``, which is computed once however often it is used."""
    return F.transform(F.array(value), use)[0]
