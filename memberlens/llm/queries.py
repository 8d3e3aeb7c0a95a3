"""Corpus jobs over a folder of tables: ``job(spark, data_dir)`` -> DataFrame.

Each runs one operator of this package over its whole table and adds digests of
the operator's output, so that two runs can be compared cheaply.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.llm import benchmark_overlap as overlap
from memberlens.llm import byte_bpe, token_lengths
from memberlens.session import prepare

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return prepare(spark).read.parquet(f"{data_dir}/{name}.parquet")


def _vocabulary(tokenizer_dir: str | None) -> tuple[bytes, ...]:
    return byte_bpe.read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))


def _digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def token_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document and decode its ids again: token count and digests of ids and decoded bytes."""
    tokens = _vocabulary(tokenizer_dir)
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = documents.select("doc_id", byte_bpe.round_trip(F.col("text"), tokens).alias("trip"))
    return encoded.select(
        "doc_id",
        F.size("trip.token_ids").cast("long").alias("n_tokens"),
        _digest(F.array_join(F.col("trip.token_ids").cast("array<string>"), ",")).alias("ids_sha256"),
        F.sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def token_length_table(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """What fits and what truncation keeps at every context limit, from the exact histogram of encoded lengths."""
    documents = read_corpus_table(spark, data_dir, "documents")
    length = byte_bpe.token_count(F.col("text"), _vocabulary(tokenizer_dir))
    return token_lengths.context_table(token_lengths.length_histogram(documents, length))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many words lie in benchmark passages and whose passages they are."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    found = overlap.benchmark_overlap(documents, read_corpus_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("hit_positions").cast("long").alias("n_hit"),
        F.size("hit_items").cast("long").alias("n_items"),
        _digest(F.array_join("hit_items", ",")).alias("items_sha256"),
        (F.size("hit_positions") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )


def id_remainder(divisor: int) -> Column:
    """A reproducible fold of each document: the CRC-32 of its id as text, modulo ``divisor``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under a byte model of four fifths of them; the rest is held out."""
    from memberlens.llm.byte_ppm import score_documents

    held_out = id_remainder(5) == 1
    scored = score_documents(read_corpus_table(spark, data_dir, "documents"), ~held_out)
    return scored.withColumn("held_out", held_out)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document by a tagger that learns from four fifths of the labels; the rest is held out."""
    from memberlens.llm.toxic_spans import toxic_spans, train_tagger

    held_out = id_remainder(5) == 0
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    tagger = train_tagger(documents, read_corpus_table(spark, data_dir, "labels").where(~held_out))
    tagged = documents.select("doc_id", held_out.alias("held_out"), toxic_spans(F.col("text"), tagger).alias("found"))
    return tagged.select(
        "doc_id",
        "held_out",
        F.col("found.score").alias("score"),
        (F.col("found.score") >= 0.5).cast("int").alias("predicted"),
        F.col("found.spans").alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the size of its shingle set and the group of near copies it belongs to."""
    from memberlens.llm.shingle_join import near_duplicate_groups

    return near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    from memberlens.llm.neighbour_graph import nearest_neighbours

    return nearest_neighbours(read_corpus_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vector, how many of its label are nearly the same and the group of near copies it belongs to."""
    from memberlens.llm.near_vectors import near_duplicate_vectors

    return near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def plain_words(texts: DataFrame) -> DataFrame:
    """A dictionary for the secret scan: the distinct words of a table of ordinary texts."""
    return texts.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit("([a-z]{3,})"), 1)).alias("word")).distinct()


def vocabulary_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each source's vocabulary departs from every other source of its language, and its strongest terms."""
    from memberlens.llm.source_divergence import source_divergence

    return source_divergence(read_corpus_table(spark, data_dir, "documents"))


def run_digest(documents: DataFrame) -> DataFrame:
    """Periodic runs of each text (``doc_id``, ``text``): their number, the strongest one, and digests of all and of the collapsed text."""
    from memberlens.llm.periodic_runs import periodic_runs, strongest_run

    searched = documents.select("doc_id", periodic_runs(F.col("text")).alias("found"))
    strongest = searched.select("doc_id", "found", strongest_run(F.col("found.runs")).alias("run"))
    lines = F.transform("found.runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return strongest.select(
        "doc_id",
        F.size("found.runs").cast("long").alias("n_runs"),
        "run.start",
        "run.length",
        "run.period",
        F.expr("1000 * run.length div run.period").alias("exponent_milli"),
        _digest(F.array_join(lines, "")).alias("runs_sha256"),
        _digest(F.col("found.collapsed")).alias("collapsed_sha256"),
    )


def chat_digest(records: DataFrame, key: str = "conv_id") -> DataFrame:
    """Format chat records and read turns and trained text back from the output, as counts and digests."""
    from memberlens.llm import chat_format as chat

    formatted = chat.format_turns(chat.canonical_turns(records))
    read = formatted.withColumns(
        {"read": chat.read_turns(F.col("formatted")), "trained": chat.read_trained_text(F.col("formatted"), F.col("loss_mask"))}
    )
    lines = F.transform("read", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    return read.select(
        key,
        F.size("read").cast("long").alias("n_turns"),
        _digest(F.array_join(lines, "")).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        _digest(F.col("trained")).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "layout",
    )
