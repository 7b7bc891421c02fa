"""Quality rules whose cutoffs follow each language and source.

A document's text is measured once; the measures are stored.  Quantile
sketches of each measure are built per language and source and merged by
Spark's partial aggregation, so a source with a third of all rows costs no
more than a small one.  A measure's cutoff in a group lies a number of
spreads above the group's median, so a source that is naturally rich in
symbols or capitals is judged by its own habits.  Two rules hold everywhere:
a text needs ``MIN_WORDS`` words and few repeated passages.

Rows keep their multiplicity: repeated documents each get a verdict.  A NULL
text counts as empty and is rejected; NULL languages or sources form groups
of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from shelfline.llm.columns import SPACES, SPACE_CHARS, SYMBOLS, bind, count_chars, whole_text, window_hashes, words
from shelfline.session import work_root

MIN_WORDS = 20
#: Largest share of words, in percent, that may lie in repeated passages.
MAX_REPEATED = 30
#: Words in a passage that counts as repeated.
PASSAGE = 8

#: Measures judged by sketches, each with the least spread that counts (a group whose texts are all alike has none).
ADAPTIVE = {"symbol_rate": 0.04, "mark_rate": 0.05, "capital_rate": 0.04, "dup_line_rate": 0.05, "echo_rate": 0.03, "word_length": 0.6}
#: Spreads (median to upper quartile) above the median at which a measure fails.
SPREADS = 8.0
#: Groups up to which their cutoffs are sent to every task; beyond it they are joined by shuffle.
BROADCAST_GROUPS = 20_000


def repeated_words(word_list: Column) -> Column:
    """Words that lie in a passage of ``PASSAGE`` words found at two or more places of the text."""
    def covered(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeats(s: Column) -> Column:
            return F.filter(s, lambda e, i: F.coalesce(F.get(s, i - 1)["h"] == e["h"], F.lit(False))
                            | F.coalesce(F.get(s, i + 1)["h"] == e["h"], F.lit(False)))
        starts = F.array_sort(F.transform(bind(placed, repeats), lambda e: e["i"]))
        start = F.struct(F.lit(0).alias("n"), F.lit(-PASSAGE).alias("last"))
        step = lambda acc, i: F.struct((acc["n"] + F.least(F.lit(PASSAGE), i - acc["last"])).alias("n"), i.alias("last"))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            F.aggregate(starts, start, step, lambda acc: acc["n"]))
    return bind(window_hashes(word_list, PASSAGE), covered)


def measures(text: Column) -> Column:
    """A struct of what the rules look at, from one pass over a non-null text."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACES}]"))
    return bind(words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        (F.length(text) - count_chars(text, SPACE_CHARS)).cast("long").alias("word_chars"),
        count_chars(text, SYMBOLS).alias("n_symbols"),
        bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(w).cast("long").alias("n_repeat_words"),
        F.size(F.filter(w, lambda x, i: x == F.get(w, i - 1))).cast("long").alias("n_echoes"),
        bind(lines, F.size).cast("long").alias("n_lines"),
        count_chars(text, "!?;:=").alias("n_marks"),
        count_chars(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ").alias("n_capitals")))


def _rates(m: Column) -> dict[str, Column]:
    per = lambda part, whole: F.when(m[whole] > 0, m[part] / m[whole]).otherwise(0.0).cast("double")
    return {"symbol_rate": per("n_symbols", "n_words"), "mark_rate": per("n_marks", "n_words"),
            "capital_rate": per("n_capitals", "word_chars"), "dup_line_rate": per("n_dup_lines", "n_lines"),
            "echo_rate": per("n_echoes", "n_words"), "word_length": per("word_chars", "n_words")}


def base_failed(m: Column) -> Column:
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEATED * m["n_words"])


def group_cutoffs(measured: DataFrame) -> DataFrame:
    """Per language and source, the cutoff of each adaptive measure, from sketches of all documents that pass the base rules."""
    passing = measured.filter(~base_failed(F.col("m")))
    rates = passing.select("lang", "source", *[c.alias(k) for k, c in _rates(F.col("m")).items()])
    sketches = rates.groupBy("lang", "source").agg(*[F.kll_sketch_agg_double(k).alias(k) for k in ADAPTIVE])
    cutoffs = []
    for k, least in ADAPTIVE.items():
        middle = F.kll_sketch_get_quantile_double(k, F.lit(0.5))
        upper = F.kll_sketch_get_quantile_double(k, F.lit(0.75))
        cutoffs.append((middle + SPREADS * F.greatest(upper - middle, F.lit(least))).alias(k))
    return sketches.select("lang", "source", F.struct(*cutoffs).alias("cutoff"))


def judge(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` as struct ``doc``, its measures ``m``, ``base_failed`` and ``kept``."""
    folder = work_root(docs.sparkSession, "quality-rules")
    packed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), docs["lang"].alias("lang"),
                         docs["source"].alias("source"), measures(whole_text(docs["text"])).alias("m"))
    packed.write.parquet(f"{folder}/measured")
    measured = docs.sparkSession.read.parquet(f"{folder}/measured")
    group_cutoffs(measured).write.parquet(f"{folder}/cutoffs")
    cutoffs = docs.sparkSession.read.parquet(f"{folder}/cutoffs").withColumnsRenamed({"lang": "g_lang", "source": "g_source"})
    if cutoffs.count() <= BROADCAST_GROUPS:
        cutoffs = F.broadcast(cutoffs)
    joined = measured.join(cutoffs, measured["lang"].eqNullSafe(cutoffs["g_lang"])
                           & measured["source"].eqNullSafe(cutoffs["g_source"]), "left")
    rates = _rates(F.col("m"))
    over = [F.coalesce(rates[k] > F.col("cutoff")[k], F.lit(False)) for k in ADAPTIVE]
    fails = over[0]
    for other in over[1:]:
        fails = fails | other
    failed = base_failed(F.col("m"))
    return joined.select("doc", "m", failed.alias("base_failed"), (~failed & ~fails).alias("kept"))


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """One row per document: its measures and whether the rules keep it."""
    slim = judge(docs.select("doc_id", "text", "lang", "source").withColumn("text", whole_text(F.col("text"))))
    return slim.select("doc.doc_id", "m.n_words", "m.word_chars", "m.n_symbols", "m.n_dup_lines",
                       "m.n_repeat_words", "base_failed", "kept")


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that the rules keep, with their own columns."""
    return judge(docs).filter("kept").select(*[F.col("doc").getField(c).alias(c) for c in docs.columns])
