"""Clean a corpus for language-model training, stage by stage.

``run(spark, data_dir)`` takes the ``documents`` table through every stage.  Each
stage gets what the one before it kept, as a written table, so a stage that fails can
be run again from its predecessor's output.  ``labels`` and ``benchmark`` in
``data_dir`` guide the filters.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.llm import byte_bpe
from memberlens.llm import secret_scan as secrets
from memberlens.llm.benchmark_overlap import benchmark_overlap
from memberlens.llm.queries import RANK_FILE, plain_words, read_corpus_table
from memberlens.llm.shingle_join import near_duplicate_groups
from memberlens.llm.toxic_spans import toxic_spans, train_tagger
from memberlens.session import LONG_TEXTS, materialize, temporary_stages


def expect_long_texts(spark: SparkSession) -> None:
    """From now on read texts, and send them to Python, few at a time, as many long ones take much memory.

    This outlasts the stage that asks for it: its result is computed when it is written.
    """
    for key, rows in LONG_TEXTS.items():
        spark.conf.set(key, rows)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a toxic span, judged by a tagger trained on the labelled ones."""
    expect_long_texts(spark)
    tagger = train_tagger(docs.select("doc_id", "text"), read_corpus_table(spark, sf_dir, "labels"))
    return docs.where(toxic_spans(F.col("text"), tagger)["score"] < 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id.  Documents without an id stay."""
    expect_long_texts(spark)
    with temporary_stages(spark):
        groups = near_duplicate_groups(docs)
        copies = materialize(groups.where("component_id <> doc_id").select("doc_id"), outlive_stages=True)
    return docs.join(copies, "doc_id", "left_anti")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    expect_long_texts(spark)
    with temporary_stages(spark):
        found = benchmark_overlap(docs.select("doc_id", "text"), read_corpus_table(spark, sf_dir, "benchmark"), matches_only=True)
        leaks = materialize(found.where(F.size("hit_positions") > 0).select("doc_id"), outlive_stages=True)
    return docs.join(leaks, "doc_id", "left_anti")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets replaced in their texts."""
    expect_long_texts(spark)
    dictionary = plain_words(read_corpus_table(spark, sf_dir, "benchmark"))
    model = secrets.train_filter(secrets.labelled_findings(docs, F.col("source")), dictionary)
    return secrets.mask_secrets(docs, secrets.scan_secrets(docs, F.col("source"), model, dictionary))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document, ready to train on, and whether they decode to its text."""
    expect_long_texts(spark)
    tokens = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    encoded = docs.withColumn("trip", byte_bpe.round_trip(F.col("text"), tokens))
    whole = F.col("trip.decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return encoded.select(*docs.drop("text").columns, "trip.token_ids", whole.alias("decodes"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("benchmark_passages", drop_benchmark_passages),
    ("secrets", mask_secrets),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The corpus after all stages."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
