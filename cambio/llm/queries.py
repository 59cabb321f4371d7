"""Reports of the corpus operators over a folder of tables.

Each takes the session and the folder that holds ``documents`` and its
companions, runs one operator over the whole table, and returns its result in a
flat form.
"""

from __future__ import annotations

import os
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cambio.llm import (
    divergence,
    exact_dedup,
    hamming_index,
    importance,
    language,
    mixing,
    ngram_model,
    pieces,
    quality,
    simhash,
    token_files,
    toxicity,
    vector_scan,
)
from cambio.llm.common import persist, read
from cambio.session import prepare, run_folder


def held_out(parts: int, part: int) -> Column:
    """Whether a document is kept from training: one of ``parts`` by its id; always without an id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(True))


def labels(spark: SparkSession, tables_dir: str, column: str) -> DataFrame:
    """One ``label`` per doc_id; the larger if a document has two."""
    return read(spark, tables_dir, "labels").groupBy("doc_id").agg(F.max(column).alias("label"))


def archive_and_batch(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Documents as if those with even ids had been archived before the others came."""
    archived = F.coalesce(F.col("doc_id") % 2 == 0, F.lit(False))
    return docs.filter(archived), docs.filter(~archived)


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate class of every document."""
    found = simhash.near_duplicates(read(prepare(spark), tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of the sources by weight takes from every document."""
    mixed = mixing.copies(read(prepare(spark), tables_dir, "documents"))
    return mixed.select("doc_id", "source", "size", "source_size", "target", "copies", "taken")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of equal texts of every document, and whether it is the one that stays."""
    archive, batch = archive_and_batch(read(prepare(spark), tables_dir, "documents"))
    found = exact_dedup.duplicates(batch, archive)
    return found.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def piece_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and the text that they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read(prepare(spark), tables_dir, "documents").select("doc_id", "text")
    encoded = pieces.encode(docs, model).select("doc_id", "piece_ids")
    return pieces.decode(encoded, model).select("doc_id", "piece_ids", F.size("piece_ids").alias("n_pieces"), "decoded")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones that are not held out."""
    docs = persist(quality.described(read(prepare(spark), tables_dir, "documents")), "quality").withColumn("held_out", held_out(4, 2))
    model = quality.fit(docs.filter("not held_out").join(labels(spark, tables_dir, "quality"), "doc_id"))
    scored = docs.select("doc_id", "held_out", quality.score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document with its nearest examples, learned from labelled ones that are not held out."""
    docs = read(prepare(spark), tables_dir, "documents").select("doc_id", "text").withColumn("held_out", held_out(5, 0))
    examples = toxicity.fit(docs.filter("not held_out"), labels(spark, tables_dir, "toxic"))
    scored = docs.select("doc_id", "held_out", toxicity.score(examples).alias("judged"))
    return scored.select("doc_id", "held_out", "judged.*", (F.col("judged.score") >= 0.5).cast("int").alias("predicted"))


def document_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from those that are not held out."""
    docs = read(prepare(spark), tables_dir, "documents").withColumn("held_out", held_out(4, 2))
    net = language.fit(docs.filter("not held_out"))
    guessed = docs.select("doc_id", "held_out", language.predict(net).alias("guess"))
    return guessed.select("doc_id", "held_out", F.col("guess.lang").alias("lang_pred"), "guess.score")


def token_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place, length and checksum of every document's tokens, from token files written for all documents."""
    folder = run_folder(prepare(spark), "token_files")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write(read(spark, tables_dir, "documents"), folder, tokenizer, end_id=1)

    @F.arrow_udf("long")
    def checksum(lists: pa.Array) -> pa.Array:
        return pa.array([zlib.crc32(ids.values.to_numpy().astype("<u4").tobytes()) for ids in lists], pa.int64())

    rows = token_files.read(spark, folder).select("doc_id", "position", "n_tokens", checksum("tokens").alias("ids_crc32"))
    return token_files.with_start(rows).select("doc_id", "start", "n_tokens", "ids_crc32")


def text_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under a bigram model of those that are not held out."""
    docs = read(prepare(spark), tables_dir, "documents").withColumn("held_out", held_out(7, 2))
    return ngram_model.score(docs, "not held_out").withColumn("held_out", ~F.col("learned")).drop("learned")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = read(prepare(spark), tables_dir, "embeddings")
    return hamming_index.nearest(vectors, vectors.filter("vec_id % 20 = 0"), 20)


def source_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language are apart in their words, and the words that mark each source."""
    return divergence.audit(read(prepare(spark), tables_dir, "documents"))


def nearest_whole_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 nearest vectors of every fiftieth one, exactly, over components in whole 256ths."""
    vectors = read(prepare(spark), tables_dir, "embeddings")
    return vector_scan.nearest(vectors, vectors.filter("vec_id % 50 = 0"), 5)


def importance_draw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight of every document towards the benchmark's words, and the tenth of them that is drawn by it."""
    docs, target = (read(prepare(spark), tables_dir, name) for name in ("documents", "benchmark"))
    return importance.weighed(docs, target).select("doc_id", "n_features", "weight", "score", "rank")
