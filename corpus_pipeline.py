"""Prepare a text corpus for training: drop unfit and repeated documents, then encode the rest.

Each stage takes the session, the documents that the stage before it kept, and the folder of tables. ``run`` writes
what a stage returns to the cluster's shared folder, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.llm.decontamination import drop_contaminated
from wardlake.llm.exact_dedup import drop_duplicates
from wardlake.llm.near_duplicates import drop_near_duplicates
from wardlake.llm.pieces import encode_pieces
from wardlake.llm.toxicity import drop_toxic, fit_toxicity
from wardlake.session import run_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the classifier, trained on the labelled ones, doesn't find toxic."""
    return drop_toxic(docs, fit_toxicity(docs, spark.read.parquet(f"{tables_dir}/labels.parquet")))


def remove_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of texts that are equal apart from white space."""
    return drop_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies: four fifths of their five-word runs are the same."""
    return drop_near_duplicates(docs, size=5, percent=80)


def remove_benchmark_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents of which less than a twentieth is benchmark text."""
    return drop_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document's two best segmentations in place of its text: ``ids`` and ``score`` of the best one, the next one in
    ``alternatives`` for training on varied segmentations, and whether the best one decodes to exactly the text."""
    model = f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    best = F.col("segmentations")[0]
    encoded = encode_pieces(docs, model, n_best=2).withColumns(
        {"ids": best["ids"], "score": best["score"], "alternatives": F.slice("segmentations", 2, 1)}
    )
    return encoded.drop("segmentations", "text")


STAGES = [
    ("toxicity", remove_toxic),
    ("exact dedup", remove_copies),
    ("near duplicates", remove_near_copies),
    ("decontamination", remove_benchmark_texts),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the encoded documents that are left."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        path = run_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
