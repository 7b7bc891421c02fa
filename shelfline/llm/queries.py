"""The corpus operators applied to a folder of tables, with production parameters.

``folder`` holds ``documents``, ``pages`` and ``labels`` as
``<table>.parquet``.  Tokenizer files come from the folder that the
environment variable ``TOKENIZER_DIR`` names, unless a path is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shelfline.llm import (fingerprints, mixing, near_duplicates, packing, personal_data, quality_rules, recompression,
                           repeated_passages, token_counts, url_rules, warc)
from shelfline.session import work_root

#: The maintained rules of the crawl.
URL_RULES = [url_rules.PrefixRule("allow", "org", "/"), url_rules.PrefixRule("block", "example.org", "/es/"),
             url_rules.PrefixRule("block", "example.org", "/en/1"), url_rules.PrefixRule("allow", "com", "/fr/"),
             url_rules.PrefixRule("block", "com", "/de/")]
#: Shares of the token total that each kind of document should have.
DOMAIN_WEIGHTS = {"good": 0.99, "poor": 0.01, "toxic": 0.0}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, by the maintained rules or else by rules mined from labels."""
    pages = _table(spark, folder, "pages")
    return url_rules.judge_urls(pages, url_rules.label_pages(pages, _table(spark, folder, "labels")), URL_RULES)


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates that each document belongs to."""
    return near_duplicates.near_duplicate_classes(_table(spark, folder, "documents"))


def corpus_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer; ``distinct_`` figures count each text once, for its lowest id."""
    work = work_root(spark, "token-counts")
    token_counts.count_tokens(_table(spark, folder, "documents"), tokenizer_file()).write.parquet(f"{work}/counted")
    counted = spark.read.parquet(f"{work}/counted")
    every, copies = (token_counts.TokenLedger(spark, f"{work}/{name}") for name in ("ledger", "copies"))
    every.commit("documents", token_counts.changes(after=counted))
    copies.commit("repeated copies", token_counts.repeated_copies(counted))
    return token_counts.with_distinct(every.totals(), copies.totals())


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where personal data stands in all documents."""
    return personal_data.find_personal_data(_table(spark, folder, "documents"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to WARC archives and read back."""
    return warc.archive_pages(_table(spark, folder, "pages"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return fingerprints.fingerprint_edits(_table(spark, folder, "documents"))


def passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the passages that occur elsewhere."""
    return repeated_passages.remove_repeats(_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality rules' measures and verdict for all documents."""
    return quality_rules.quality_verdicts(_table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens."""
    return packing.pack(_table(spark, folder, "documents"), tokenizer_file())


def mixture_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document should be taken for the token total of each kind to meet its weight."""
    labels = mixing.quality_domains(_table(spark, folder, "labels"))
    return mixing.mixing_rates(_table(spark, folder, "documents"), labels, DOMAIN_WEIGHTS)


def earlier_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the passages that an earlier one has too."""
    return recompression.remove_earlier_passages(_table(spark, folder, "documents"))
