"""The operators on the tables of a folder: each function takes ``(spark, data_dir)`` and returns a DataFrame.

Tokeniser files come from the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from steward.llm.byte_pairs import decode_byte_pairs, encode_byte_pairs
from steward.llm.language import identify_languages, learn_samples
from steward.llm.mixing import mix_sources
from steward.llm.near_duplicates import group_near_duplicates
from steward.llm.personal_data import ALWAYS, count_of, find_personal_data, spans_text
from steward.llm.quality import measure_quality
from steward.llm.repeated_lines import remove_repeated_lines
from steward.llm.repeated_passages import remove_repeated_passages
from steward.llm.sentencepiece import decode_texts, encode_texts
from steward.llm.similar_vectors import group_similar_vectors
from steward.llm.token_counts import count_tokens
from steward.llm.vector_codes import compress_vectors
from steward.sources.readers import read_table

CONTEXT_TOKENS = 1024


def tokenizer_file(name: str) -> str:
    """Path of a tokeniser file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document: counts by kind, all spans as text, and a digest of those every policy masks."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    base = F.filter("spans", lambda s: s["kind"].isin(*ALWAYS))
    return found.select("doc_id", *[count_of(kind).alias(f"n_{kind}") for kind in ALWAYS],
                        F.sha2(spans_text(base), 256).alias("base_sha256"), spans_text(F.col("spans")).alias("spans"),
                        F.coalesce(F.array_max("spans.score"), F.lit(0.0)).alias("top_score"))


def held_out(doc_id: str) -> Column:
    """Whether a document is kept from learning: a fixed quarter by the checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document, learned from the labelled documents that aren't held out."""
    docs = read_table(spark, data_dir, "documents")
    found = identify_languages(docs, learn_samples(docs.where(~held_out("doc_id"))))
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document in SentencePiece ids, and the text that they decode to."""
    model = tokenizer_file("piece_bpe_32k.model")
    return (decode_texts(encode_texts(read_table(spark, data_dir, "documents"), model), model)
            .select("doc_id", F.coalesce(F.size("token_ids"), F.lit(0)).cast("long").alias("n_tokens"), "token_ids", "text"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of each document, whether the basic rules fail it, and whether it stays."""
    found = measure_quality(read_table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return found.select(*first, *[c for c in found.columns if c not in first])


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the vectors of each label; the smallest id of each group stays."""
    return (group_similar_vectors(read_table(spark, data_dir, "embeddings"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 200 bytes that occur anywhere else, as a digest."""
    return (remove_repeated_passages(read_table(spark, data_dir, "documents"))
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document without lines that nearly repeat an earlier line."""
    return remove_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of documents by three-word shingles; the smallest id of each group stays."""
    return (group_near_duplicates(read_table(spark, data_dir, "documents"), words_each=3, percent=85)
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that a mix of all sources by weight takes from each document, repeats counted."""
    return (mix_sources(read_table(spark, data_dir, "documents"))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of each document, and whether it exceeds a context of ``CONTEXT_TOKENS``."""
    return (count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
            .withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS))


def document_byte_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document in byte-level BPE ids and back: how many ids, and digests of them and of the text they decode to."""
    file = tokenizer_file("byte_bpe_50k.json")
    back = decode_byte_pairs(encode_byte_pairs(read_table(spark, data_dir, "documents"), file), file)
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return back.select("doc_id", F.coalesce(F.size("token_ids"), F.lit(0)).cast("long").alias("n_tokens"),
                       F.sha2(F.coalesce(ids, F.lit("")), 256).alias("ids_sha256"),
                       F.sha2(F.coalesce("text", F.lit("")), 256).alias("decoded_sha256"))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector as four code bytes in hex, the error they make, that of its label in all, and a digest of the codebooks."""
    coded, books = compress_vectors(read_table(spark, data_dir, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    labels = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return (coded.join(labels, F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
