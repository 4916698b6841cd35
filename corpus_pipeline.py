"""From raw documents to encoded training text, in five stages.

``STAGES`` lists them in order.  Each takes the session, the documents that the stage
before it left, and the folder of tables, and returns a DataFrame; all but the last keep
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelake.llm import lexicon_bpe, outlier_rules, phrase_dedup, simhash_ball, template_decontamination
from ridelake.llm.common import written
from ridelake.llm.queries import table, tokenizer_file


def reject_outliers(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return outlier_rules.keep_regular_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash_ball.keep_first_of_groups(docs, shingle=3, max_distance=2)


def strip_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document, or the text itself, already had."""
    return phrase_dedup.without_repeated_passages(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that repeat benchmark items."""
    return template_decontamination.without_benchmark_questions(docs, table(spark, folder, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every remaining document, with the text they decode to."""
    coded = lexicon_bpe.encode_documents(docs, tokenizer_file("word_bpe_49k.json"))
    return coded.select("row.doc_id", "row.lang", "row.source", "ids", "decoded")


STAGES = [
    ("quality rules", reject_outliers),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", strip_repeats),
    ("benchmark leaks", drop_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is written and read again."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
