"""Prepare a corpus of documents for training, stage by stage.

Each stage takes the session, the documents that the stage before kept and the
folder of tables, and returns documents.  Between stages they are written to the
shared folder, so a lost executor costs at most one stage's work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cambio.llm import exact_dedup, language, mixing, pieces, simhash
from cambio.llm.common import few_texts_at_once, free_name, persist, read
from cambio.llm.queries import archive_and_batch
from cambio.session import prepare


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose text is in some language: null texts and texts without a letter go."""
    few_texts_at_once(spark)
    net = language.fit(docs)
    if net is None:  # without any known language, no text can be told to be in none
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    guess = free_name(docs, "guess")
    guessed = docs.withColumn(guess, language.predict(net))
    return guessed.filter(F.col(guess)["lang"] != language.UNKNOWN).select(*docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    archive, batch = archive_and_batch(docs)
    return exact_dedup.keep_last(docs, exact_dedup.duplicates(batch, archive))


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    few_texts_at_once(spark)
    return simhash.keep_one_per_class(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the weights of their sources ask for."""
    return mixing.mix(docs)


def encoded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with their SentencePiece ids, and whether these decode to the text as it was."""
    few_texts_at_once(spark)
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with_ids = pieces.encode(docs, model)
    ids = with_ids.columns[-1]
    decoded = pieces.decode(with_ids, model, ids)
    return decoded.select(*docs.columns, F.col(ids), (F.col(decoded.columns[-1]) == F.col("text")).alias(free_name(with_ids, "restored")))


STAGES = [
    ("language identification", known_language),
    ("exact dedup", without_copies),
    ("near dedup", without_near_copies),
    ("source mix", mixed_sources),
    ("piece encoding", encoded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take ``documents`` under ``tables_dir`` through all stages."""
    docs = read(prepare(spark), tables_dir, "documents")
    for _, stage in STAGES:
        docs = persist(stage(spark, docs, tables_dir), "corpus_pipeline")
    return docs
