"""Mixing a corpus to target token weights over soft domains.

A classifier trained on a labelled table gives each document a probability
for every domain.  Documents then get rates (expected copies, from none to
``MAX_RATE``) such that the expected tokens of each domain, summed over the corpus, come
to given targets.  The rates minimise the squared distance to the targets by
projected gradient descent that starts from one copy each.  A step needs only
the domains' totals, one number per domain, so the corpus is read by a plain
aggregation each time and no rate is stored: a document's rate follows from
the totals of the earlier steps.

Tokens are words.  An empty or NULL text has none, keeps rate 1 and moves
nothing.  Targets that no rates reach, such as more tokens than a domain has, are
met as nearly as can be, and what is missed is logged.  Labels of ids that repeat or that no document has do no harm.  A
labelled table without at least two domains gives all documents equal
probabilities.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, functions as F

from shelfline.llm.columns import bind, whole_text
from shelfline.session import work_root

#: Most labelled rows that the classifier is trained on, lowest hashes of the id first.
MAX_TRAINING_ROWS = 8_000
FEATURES = 1 << 16
#: Most copies of a document: none is seen twice in one pass over the corpus.
MAX_RATE = 1.0
#: Gradient steps, and the relative miss of the targets at which they end earlier (or at a tenth of it as a step's gain).
STEPS, TOLERANCE = 24, 1e-3
#: Share of all target tokens beyond which a missed target is reported.
MISSED = 0.01

log = logging.getLogger(__name__)


def text_words(text: Column) -> Column:
    """Lower-case words without ASCII punctuation."""
    return F.array_remove(F.split(F.lower(text), r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"), "")


def features(text: Column, word_list: Column) -> Column:
    """The distinct words of a text with a mark for how often it has symbols."""
    marks = F.least(F.lit(9), F.ceil(5 * F.regexp_count(text, F.lit("[#*$%&|<>!]")) / F.greatest(F.size(word_list), F.lit(1))))
    return F.concat(F.array_distinct(word_list), F.array(F.concat(F.lit("\t"), marks.cast("string"))))


def posteriors(docs: DataFrame, labelled: DataFrame, domains: list[str]) -> DataFrame:
    """``docs`` (``doc_id, text, ...``) with its number of ``tokens`` and array ``p``: the probability of each of ``domains``.

    ``labelled`` has ``doc_id`` and ``domain``.
    """
    known = labelled.groupBy("doc_id").agg(F.min("domain").alias("domain")).filter(F.col("domain").isin(domains))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_TRAINING_ROWS)
    index = F.array_position(F.array(*map(F.lit, domains)), F.col("domain")) - 1
    train = (docs.select("doc_id", whole_text(F.col("text")).alias("text")).join(F.broadcast(chosen), "doc_id")
             .select(bind(text_words(F.col("text")), lambda w: features(F.col("text"), w)).alias("_words"), index.cast("double").alias("_label")))
    folder = work_root(docs.sparkSession, "mixing")
    train.write.parquet(f"{folder}/training")
    train = docs.sparkSession.read.parquet(f"{folder}/training")
    present = sorted(r[0] for r in train.select("_label").distinct().collect())
    counted = docs.withColumn("_text", F.explode(F.array(F.struct(whole_text(F.col("text")).alias("text"), text_words(whole_text(F.col("text"))).alias("words")))))
    counted = counted.withColumn("tokens", F.size("_text.words").cast("double"))
    if len(present) < 2:
        return counted.select(*docs.columns, "tokens").withColumn("p", F.array_repeat(F.lit(1.0 / len(domains)), len(domains)))
    tf = HashingTF(inputCol="_words", outputCol="_features", numFeatures=FEATURES, binary=True)
    fit = LogisticRegression(featuresCol="_features", labelCol="_label", probabilityCol="_p", predictionCol="_class",
                             rawPredictionCol="_raw", family="multinomial", regParam=0.02, maxIter=25)
    model = Pipeline(stages=[tf, fit]).fit(train)
    scored = model.transform(counted.withColumn("_words", features(F.col("_text.text"), F.col("_text.words"))))
    p = vector_to_array("_p")
    missing = len(domains) - int(present[-1]) - 1
    return scored.withColumn("p", F.concat(p, F.array_repeat(F.lit(0.0), missing)) if missing else p).select(*docs.columns, "tokens", "p")


def _rate(p: Column, steps: list[list[float]]) -> Column:
    """A document's rate after gradient steps, each given by what it takes off for a sure member of each domain."""
    if not steps:
        return F.lit(1.0)
    past = F.array(*[F.array(*map(F.lit, s)) for s in steps])

    def down(x: Column, step: Column) -> Column:
        off = F.aggregate(F.zip_with(p, step, lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)
        return F.least(F.lit(MAX_RATE), F.greatest(F.lit(0.0), x - off))
    return F.aggregate(past, F.lit(1.0), down)


def fit_rates(scored: DataFrame, weights: list[float], total: float | None = None) -> tuple[Column, list[float]]:
    """The rate column over ``tokens`` and ``p``, and the domain totals it reaches.

    ``weights`` are the domains' shares of ``total`` tokens; without a total,
    the domain of the largest weight keeps the tokens it has.  A miss counts in
    proportion to its domain's tokens and a document's step does not depend on
    its length, so a full step never overshoots.
    """
    k, steps = len(weights), []
    tokens, p = F.col("tokens"), F.col("p")
    sizes, targets, miss = [], [], []
    while True:
        rate = _rate(p, steps)
        row = scored.select(tokens, p, rate.alias("rate")).agg(
            *[F.sum(F.col("rate") * tokens * F.get(p, F.lit(i))) for i in range(k)]).first()
        reached = [x or 0.0 for x in row]
        if not sizes:
            sizes, main = reached, weights.index(max(weights))
            targets = [w * (total if total is not None else reached[main] / weights[main]) for w in weights]
        least = TOLERANCE * max(sum(targets), 1.0)
        before, miss = miss, [r - t for r, t in zip(reached, targets)]
        if len(steps) == STEPS or max(map(abs, miss)) <= least or (before and max(abs(a - b) for a, b in zip(before, miss)) <= least / 10):
            if max(map(abs, miss)) > MISSED * max(sum(targets), 1.0):
                log.warning("domain tokens %s miss their targets %s", [round(r) for r in reached], [round(t) for t in targets])
            return rate, reached
        steps.append([m / max(size, 1.0) for m, size in zip(miss, sizes)])


def copies(rate: Column, key: Column) -> Column:
    """A whole number of copies whose mean over documents is the rate; the same for each run."""
    share = F.pmod(F.xxhash64(key), F.lit(1_000_000)) / 1_000_000
    return F.floor(rate + share).cast("int")


def mix(docs: DataFrame, labelled: DataFrame, weights: dict[str, float], total: float | None = None) -> DataFrame:
    """Every row of ``docs`` as struct ``doc`` with its ``tokens``, probabilities ``p``, ``rate`` and number of ``copies``."""
    spark, folder = docs.sparkSession, work_root(docs.sparkSession, "mixing")
    packed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), docs["doc_id"].alias("doc_id"), docs["text"].alias("text"))
    posteriors(packed, labelled, list(weights)).select("doc", "tokens", "p").write.parquet(f"{folder}/scored")
    scored = spark.read.parquet(f"{folder}/scored")
    rate, _ = fit_rates(scored, list(weights.values()), total)
    return scored.withColumn("rate", rate).withColumn("copies", copies(F.col("rate"), F.col("doc.doc_id")))


def mixing_rates(docs: DataFrame, labelled: DataFrame, weights: dict[str, float]) -> DataFrame:
    """One row per document: tokens, the probability of each domain, its rate and number of copies."""
    mixed = mix(docs.select("doc_id", "text"), labelled, weights)
    chances = [F.get("p", F.lit(i)).alias(f"p_{name}") for i, name in enumerate(weights)]
    return mixed.select("doc.doc_id", F.col("tokens").cast("long").alias("tokens"), *chances, "rate", "copies")


def mixed_corpus(docs: DataFrame, labelled: DataFrame, weights: dict[str, float]) -> DataFrame:
    """The corpus that the rates make: each document as often as its copies, with its own columns."""
    mixed = mix(docs, labelled, weights).filter("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies")))
    return mixed.select(*[F.col("doc").getField(c).alias(c) for c in docs.columns])


def quality_domains(labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``domain`` of labelled documents: toxic, poor or good."""
    return labels.select("doc_id", F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor")
                         .when(F.col("quality") == 1, "good").alias("domain"))
