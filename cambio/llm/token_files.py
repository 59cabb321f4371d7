"""Token ids of a corpus in Parquet files that can be read in part.

A file row has a document's id, its position in the corpus order, its number of
tokens and the tokens as one list column.  Tokens are dictionary encoded and
ids, positions and lengths delta encoded; row groups are small and pages carry
an index, so a reader can take the lengths alone, or the tokens of a range of
documents, without touching the rest.
"""

from __future__ import annotations

import re
import string
import struct
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cambio.llm.common import Remembered

#: Words whose ids a worker remembers, in each of two generations.
REMEMBERED = 500_000
LAYOUT = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#position": "false",
    "parquet.enable.dictionary#n_tokens": "false",
    "parquet.block.size": str(32 << 20),
    "parquet.page.row.count.limit": "1000",
}


LETTERS = "".join(map(chr, [*range(0xC0, 0xD7), *range(0xD8, 0xF7), *range(0xF8, 0x100), *range(0x410, 0x450)])) + string.ascii_letters
#: Without the apostrophe, which may start a piece with letters in it.
MARKS = string.punctuation.replace("'", "")
#: Letters, then perhaps punctuation, as nearly all words are.
PLAIN = re.compile(f"([{LETTERS}]+)([{re.escape(MARKS)}]*)")


class Encoder:
    """A tokenizer that ignores case and never joins words across white space, asked once for each word.

    It must take a run of letters, or of punctuation, as one piece.  Plain words
    then go straight to its model, which takes a third of the time of a full call.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        normal, split = self.tokenizer.normalizer.normalize_str, self.tokenizer.pre_tokenizer.pre_tokenize_str
        #: How the model gets each character.
        self.spelt = {ord(c): "".join(piece for piece, _ in split(normal(c))) for c in LETTERS + MARKS}
        self.words = Remembered(self.ids, REMEMBERED)

    def ids(self, word: bytes) -> bytes:
        text = word.decode()
        if plain := PLAIN.fullmatch(text):
            found = [token.id for piece in plain.groups() if piece for token in self.model.tokenize(piece.translate(self.spelt))]
        else:
            found = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(found)}I", *found)

    def encode(self, text: str | None) -> bytes:
        """Ids of ``text``, as little-endian 32-bit numbers in a row."""
        data = (text or "").encode()
        # The names of special tokens are the one thing that depends on case.
        words = (data if b"<|" in data else data.lower()).split()
        return b"".join(map(self.words.__getitem__, words))


@lru_cache(1)
def load(path: str) -> Encoder:
    """The tokenizer of a file, kept by each worker."""
    return Encoder(path)


def write(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> None:
    """Write the tokens of each whole text (columns doc_id and text), with ``end_id`` after it, to ``folder``.

    ``tokenizer`` names the tokenizer file, at the same place on every machine.
    Documents are ordered by doc_id, nulls first, and equal ids by text.  Null
    texts count as empty and have the end id alone; repeated rows are all written.
    """

    @F.arrow_udf("array<int>")
    def tokens(texts: pa.Array) -> pa.Array:
        end = np.array([end_id], "<u4").tobytes()
        encode = load(tokenizer).encode
        found = [encode(t) + end for t in texts.to_pylist()]
        ends = np.cumsum([0, *(len(x) // 4 for x in found)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), "<i4")))

    (
        docs.select("doc_id", "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        # Grows with the partition and within it, so it has the order of the corpus.
        .select("doc_id", F.monotonically_increasing_id().alias("position"), tokens("text").alias("tokens"))
        .select("doc_id", "position", F.size("tokens").cast("long").alias("n_tokens"), "tokens")
        .write.options(**LAYOUT)
        .parquet(folder)
    )


def read(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, position, n_tokens and tokens of the files in ``folder``; columns not selected are not read."""
    return spark.read.parquet(folder)


def with_start(rows: DataFrame) -> DataFrame:
    """Add ``start``, the number of tokens in all documents before, to all rows of ``read``.

    The rows are sorted within the parts that they were written in, so leave the
    tokens out, or replace them by what is to be known of them, before.
    """
    rows = rows.withColumn("part", F.shiftright("position", 33))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    parts = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("part_start"))
    within = Window.partitionBy("part").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    start = F.col("part_start") + F.sum("n_tokens").over(within) - F.col("n_tokens")
    return rows.join(parts, "part").withColumn("start", start).drop("part", "part_start")
