"""The operators applied to the tables of a folder, each ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claim_signals.llm import (
    context_mixing, decontamination, fingerprints, near_duplicates, packing, source_divergence, token_counts, token_files, toxicity, url_filter,
    vector_codes, warc, whole_packing,
)
from claim_signals.sources.tables import new_run_dir, read_table, stored

VOCABULARY = 49_408
#: Addresses to allow or block by host, with its subdomains, and path.
URL_RULES = (
    url_filter.host_path_rule("com", "/", "allow"),
    url_filter.host_path_rule("example.com", "/en/", "block"),
    url_filter.host_path_rule("www.example.com", "/en/", "allow"),
    url_filter.host_path_rule("net", "/es/", "block"),
    url_filter.host_path_rule("net", "/fr/", "block"),
)


def word_tokenizer() -> str:
    """The word-end tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _one_in(n: int) -> F.Column:
    """True for the documents whose number's CRC-32 is a multiple of ``n``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n == 0


def text_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of each document and of a copy half replaced by the next document, with the document's near copies."""
    prints = fingerprints.edited_fingerprints(read_table(spark, folder, "documents"))
    return fingerprints.with_near_copies(stored(prints, "fingerprints"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of test items in the documents."""
    return decontamination.benchmark_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of each document, learned without a held-out fifth of the labels."""
    training = read_table(spark, folder, "labels").where(~_one_in(5))
    scored = toxicity.toxicity_scores(read_table(spark, folder, "documents"), training)
    return scored.select("doc_id", _one_in(5).alias("held_out"), "score", "predicted")


def section_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of each line of each document."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return token_counts.section_tokens(read_table(spark, folder, "documents"), ranks)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of each document, learned without a held-out tenth."""
    return context_mixing.language_model_scores(read_table(spark, folder, "documents"), _one_in(10))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences, with a checksum of its ids."""
    packed = packing.pack_documents(read_table(spark, folder, "documents"), word_tokenizer())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed or blocked."""
    return url_filter.judge_urls(read_table(spark, folder, "pages"), URL_RULES)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of each document, by runs of four words."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"), width=4)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The pages written to web archives and read back."""
    path = new_run_dir(spark, "archives")
    warc.write_archives(read_table(spark, folder, "pages"), path, date="2025-01-01T00:00:00Z")
    number = lambda name: F.regexp_extract(name, r"^urn:page:(-?\d+)$", 1).try_cast("long")
    return warc.read_archives(spark, path, payloads=False).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to"))


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents written to packed token files and read back, with a checksum of their ids."""
    path = new_run_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, folder, "documents"), path, word_tokenizer(), VOCABULARY)
    return token_files.read_token_files(spark, path).select(F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Four-byte codes of the vectors, with the error of each and of its label, and a digest of the codebooks."""
    coded, books = vector_codes.vector_codes(read_table(spark, folder, "embeddings"), keep=["label"])
    coded = stored(coded, "vector_codes")
    digest = hashlib.sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()
    by_label = coded.groupBy(F.col("label").alias("same_label")).agg(F.sum("error").alias("label_error"))
    code = F.concat_ws("", F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("same_label"))).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def source_divergence_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """How much the sources of each language differ in their words, and the words that mark each source."""
    return source_divergence.source_divergence(read_table(spark, folder, "documents"))


def whole_packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document lies in training sequences that hold it whole, with a checksum of its ids."""
    packed = whole_packing.pack_whole_documents(read_table(spark, folder, "documents"), word_tokenizer())
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
