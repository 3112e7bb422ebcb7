"""Prepare a corpus for training: from raw documents to token ids, in stages that each read a table and return one.

Every stage takes ``(spark, docs, data_dir)`` and returns what goes on; all but the last keep the
columns of ``docs``. ``run`` writes each stage's result to the shared folder and reads it back, so a
lost executor repeats work of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steward.llm.language import UNKNOWN, identify_languages, learn_samples
from steward.llm.mixing import mix_sources
from steward.llm.near_duplicates import group_near_duplicates
from steward.llm.queries import tokenizer_file
from steward.llm.repeated_lines import remove_repeated_lines
from steward.llm.sentencepiece import decode_texts, encode_texts
from steward.session import fresh_path
from steward.sources.readers import read_table


def identify(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a known language, which becomes their ``lang``; those without any go."""
    found = identify_languages(docs, learn_samples(docs), keep=docs.columns)
    return found.where(F.col("lang_pred") != UNKNOWN).withColumn("lang", F.col("lang_pred")).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that repeat an earlier one; those of which nothing is left go."""
    rest = remove_repeated_lines(docs).where("n_removed = 0 or text != ''")
    return rest.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id."""
    first = group_near_duplicates(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The mix of sources by weight; a document that it takes several times has as many rows."""
    taken = mix_sources(docs).where("copies > 0").select("doc_id", "copies")
    return (docs.join(taken, "doc_id").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(docs.columns))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, with the text that they decode to."""
    model = tokenizer_file("piece_bpe_32k.model")
    encoded = encode_texts(docs, model, keep=["doc_id", "lang", "source"])
    return decode_texts(encoded, model).withColumn("n_tokens", F.size("token_ids"))


STAGES = [("language ID", identify), ("line dedup", drop_repeated_lines), ("near-duplicates", drop_near_duplicates),
          ("source mix", mix), ("SentencePiece", encode)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages on the table ``documents`` of a folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, name.lower().replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
