"""The operators applied to whole tables: each job takes (spark, folder of tables)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm import (
    collocations,
    hilbert_shards,
    lexicon_bpe,
    license_rules,
    outlier_rules,
    phrase_dedup,
    ppm_language,
    quality_classifier,
    simhash_ball,
    template_decontamination,
    training_order,
    url_trees,
    vector_codes,
)
from ridelake.session import new_run_folder

#: Verdicts by host and path; each holds for subdomains and longer paths too.
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """Content of a vocabulary file in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document, by SimHash within two bits."""
    return simhash_ball.near_duplicate_groups(table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many words repeated passages cost it and a digest of the rest."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return phrase_dedup.strip_repeated_passages(docs).select(
        "row.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )


def robust_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts, base rules and outlier verdict of every document."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    judged = outlier_rules.judge_documents(docs).drop("text", "lang", "source")
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, *(name for name in judged.columns if name not in first))


def _remainder(modulus: int) -> Column:
    """crc32 of doc_id as text, modulo ``modulus``: a fixed split into folds."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labels of four folds in five."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(_remainder(5) == 0, F.lit(False))
    scored = quality_classifier.score_quality(docs, table(spark, folder, "labels").where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three folds in four."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(_remainder(4) == 2, F.lit(False))
    found = ppm_language.identify_languages(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return url_trees.filter_urls(table(spark, folder, "pages"), URL_RULES)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents repeat, with the same or other names and numbers."""
    return template_decontamination.find_benchmark_questions(
        table(spark, folder, "documents"), table(spark, folder, "benchmark")
    )


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token sequences in training order, written as shards and read back."""
    return training_order.write_training_order(
        table(spark, folder, "documents"),
        tokenizer_file("byte_bpe_50k.tiktoken"),
        new_run_folder(spark, "training-order"),
    )


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the number of word-level BPE tokens, and digests of the ids and of the decoded text."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    coded = lexicon_bpe.encode_documents(docs, tokenizer_file("word_bpe_49k.json"))
    return coded.select(
        "row.doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def stated_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that documents state, by known sentences in order."""
    return license_rules.scan_licenses(table(spark, folder, "documents"))


def frequent_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words in every language."""
    return collocations.find_collocations(table(spark, folder, "documents"))


def compressed_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Eight-part codes of all usable vectors, with the errors of vectors and labels."""
    codes, books = vector_codes.compress_vectors(table(spark, folder, "embeddings"))
    return vector_codes.with_label_errors(codes).select(
        "vec_id",
        F.array_join(F.transform("code", lambda entry: F.lower(F.lpad(F.hex(entry), 2, "0"))), "").alias("code"),
        "error",
        "label_error",
        F.lit(vector_codes.codebooks_digest(books)).alias("codebooks_sha256"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of equal row counts, each a run of the Hilbert order of their metadata."""
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, folder, "documents").withColumns(
        {"size": F.octet_length(text).cast("bigint") + 1, "text_crc32": F.crc32(text.cast("binary"))}
    )
    placed = hilbert_shards.write_shards(
        docs, new_run_folder(spark, "hilbert-shards"), ["lang", "source", "size", "doc_id"]
    )
    return placed.select(
        "row.doc_id",
        "row.size",
        "row.text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
