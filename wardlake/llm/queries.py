"""Corpus jobs over stored tables: each takes the session and the folder that holds ``documents.parquet``,
``labels.parquet`` and ``benchmark.parquet``, and returns one row per document."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.llm import bit_planes, decontamination, exact_dedup, language_id, line_dedup, lm_scores, near_duplicates, pieces, prefix_trie, repeated_passages, token_files, toxicity, vector_search


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of equal texts of each document and the row of it that stays."""
    return exact_dedup.duplicate_groups(_table(spark, tables_dir, "documents"))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and whether that makes it unfit for training."""
    found = decontamination.find_benchmark(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        decontamination.contaminated().alias("contaminated"),
    )


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as memory-mapped token files and return where each one lies in them."""
    docs = _table(spark, tables_dir, "documents")
    folder = token_files.token_folder(docs)
    manifest = token_files.write_token_files(docs, folder, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", end_id=2)
    return token_files.read_token_files(manifest, folder)


def _remainder(divisor: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for each document, learned from four fifths of the labelled ones."""
    docs, held_out = _table(spark, tables_dir, "documents"), _remainder(5) == 0
    model = toxicity.fit_toxicity(docs, _table(spark, tables_dir, "labels").filter(~held_out))
    return toxicity.score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of those that name one."""
    docs, held_out = _table(spark, tables_dir, "documents"), _remainder(4) == 2
    model = language_id.fit_languages(docs.filter(~held_out))
    return language_id.predict_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def piece_segmentations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two best segmentations of each document, and whether the best one decodes to the document's text."""
    model = f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return pieces.encode_pieces(docs, model, n_best=2).select("doc_id", "segmentations", "decodes")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies of each document: nine tenths of their three-word runs are the same."""
    return near_duplicates.near_duplicates(_table(spark, tables_dir, "documents"), size=3, percent=90)


def passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document lies in passages of 35 words that recur, and what is left without them."""
    found = repeated_passages.remove_repeated_passages(_table(spark, tables_dir, "documents"), size=35)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines of each document repeat an earlier run of lines, and what is left without them."""
    found = line_dedup.remove_repeated_lines(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_lines", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def text_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document's text is, by a model learned from six sevenths of the documents."""
    docs, held_out = _table(spark, tables_dir, "documents"), _remainder(7) == 2
    scores = lm_scores.score_texts(docs, ~held_out, f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def shared_prefixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trie of conversations that take up to five first turns from the one that begins their hundred."""
    base, head = F.col("conv_id") - F.col("conv_id") % 100, F.crc32(F.col("conv_id").cast("string")) % 6
    return prefix_trie.prefix_trie(_table(spark, tables_dir, "conversations"), base, head, longest_head=5)


def vector_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    return vector_search.nearest_vectors(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight clusters of the vectors, in whole numbers."""
    first = F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")), 256)
    return bit_planes.cluster_vectors(_table(spark, tables_dir, "embeddings"), first)
