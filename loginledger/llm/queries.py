"""The corpus operators applied to a folder of tables.

Every function takes (spark, folder) and reads whole tables.  Tokenizer files
come from the folder that the environment variable TOKENIZER_DIR names, unless
another is given.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loginledger.llm import (byte_bpe, collocations, exact_dedup, filter_audit, line_dedup, packing, quality, secret_scan,
                             shingle_join, simhash, token_files, toxicity)
from loginledger.llm.storage import read_table
from loginledger.session import scratch_path


def held_out() -> Column:
    """Marks the fifth of the documents whose labels are kept from learning."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "labels").where(~held_out())


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document, with a digest of those that the fixed rules find."""
    found = secret_scan.scan_secrets(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("base_spans", 256).alias("base_sha256"), "spans")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is held out from learning."""
    docs = read_table(spark, folder, "documents")
    model = toxicity.train(docs, training_labels(spark, folder))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's component of near duplicates, by the Jaccard index of five-word shingles."""
    return shingle_join.link_similar(read_table(spark, folder, "documents"))


def token_round_trips(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Ids of every document under a rank file, and the bytes they decode to, as digests."""
    return byte_bpe.round_trip_digests(read_table(spark, folder, "documents"),
                                       tokenizer_file("byte_bpe_50k.tiktoken", tokenizers))


def packed_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"),
                                  tokenizer_file("byte_bpe_50k.json", tokenizers))


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of equal texts and whether the document stays."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"))
    return exact_dedup.exact_duplicates(docs, carry=["text_sha256"])


def stored_token_ids(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token files of all documents, written to the scratch folder and read back."""
    target = scratch_path(spark, "token-files")
    token_files.write_token_files(read_table(spark, folder, "documents"),
                                  tokenizer_file("byte_bpe_50k.json", tokenizers), target)
    return token_files.id_checksums(token_files.read_token_files(spark, target))


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts and verdict for every document, with its likeness to documents labelled good."""
    return quality.rate_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def unrepeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that repeat an earlier one."""
    return line_dedup.delete_repeats(read_table(spark, folder, "documents"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove in every order of applying them, per language."""
    return filter_audit.audit_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"),
                                      part_col="lang")


def fingerprint_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's component of near duplicates, by fingerprints of three-word shingles."""
    return simhash.link_fingerprints(read_table(spark, folder, "documents"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 most strongly associated phrases of every language."""
    return collocations.collocations(read_table(spark, folder, "documents"))
