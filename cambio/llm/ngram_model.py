"""Score texts with a bigram model over the whole corpus, kept in Elias-Fano tries.

Words and word pairs are far too many for one machine, so the model is cut into
shards by hash.  A batch of documents asks every shard once for its distinct
words and pairs, and says how often its training documents have them.  A shard
adds these up, builds its part of the trie and answers all batches; each batch
then scores its documents.  Frequent words are thus counted within a batch before
anything is shuffled, and no shard or batch grows with the corpus.

In a trie, contexts are a sorted list, and the words that follow a context are
sorted within it.  Both are monotone sequences in Elias-Fano form; counts are
kept as rounded logarithms.  The probability of a word after a context is the
share of the pair, smoothed with the word's overall probability.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cambio.llm.common import persist
from cambio.session import shuffle_files_dropped

TOKENS_PER_BATCH, TOKENS_PER_SHARD = 2_000_000, 2_000_000
#: How many occurrences of a context the word's overall probability counts for.
SMOOTHING = 500.0
#: Bits of a word's hash: alone, and as part of a pair within a shard.
WORD_BITS, PAIR_BITS = 56, 24
#: Steps of a rounded logarithm for each doubling of a count.
STEPS = 1000
END = b"\n"


class EliasFano:
    """A sorted list of distinct numbers: low bytes as they are, the rest as the gaps between ones in a bit map."""

    def __init__(self, low: np.ndarray, high: np.ndarray):
        self.low, self.high = low, high
        bits = np.unpackbits(high)
        zeros = np.flatnonzero(bits == 0)
        #: Number of elements below each value of the high part.
        self.below = np.concatenate([[0], zeros - np.arange(len(zeros))])

    @staticmethod
    def pack(values: np.ndarray, bits: int) -> bytes:
        """``values`` below 2^``bits`` as bytes."""
        n = len(values)
        width = max(0, -(-(bits - max(n, 1).bit_length() + 1) // 8))
        low = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]
        high = (values >> np.uint64(8 * width)).astype(np.int64)
        marks = np.zeros((int(high[-1]) if n else 0) + n + 1, np.uint8)
        marks[high + np.arange(n)] = 1
        return np.array([n, width], "<u4").tobytes() + low.tobytes() + np.packbits(marks).tobytes()

    @classmethod
    def view(cls, data: bytes) -> EliasFano:
        """The list in ``data``, which is not copied."""
        n, width = np.frombuffer(data, "<u4", 2).tolist()
        low = np.frombuffer(data, np.uint8, n * width, 8).reshape(n, width)
        return cls(low, np.frombuffer(data, np.uint8, offset=8 + n * width))

    def _lows(self, at: np.ndarray) -> np.ndarray:
        out = np.zeros(len(at), np.uint64)
        for i in range(self.low.shape[1]):
            out |= self.low[at, i].astype(np.uint64) << np.uint64(8 * i)
        return out

    def values(self) -> np.ndarray:
        """All numbers."""
        ones = np.flatnonzero(np.unpackbits(self.high))
        high = (ones - np.arange(len(ones))).astype(np.uint64)
        return (high << np.uint64(8 * self.low.shape[1])) | self._lows(np.arange(len(self.low)))

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """Place of each of ``wanted`` in the list, or -1.

        The high part gives a run of elements, whose low parts are halved until one is left.
        """
        shift = np.uint64(8 * self.low.shape[1])
        high = np.minimum(wanted >> shift, np.uint64(len(self.below) - 2)).astype(np.int64)
        at, end, low = self.below[high], self.below[high + 1], wanted & ((np.uint64(1) << shift) - np.uint64(1))
        last = end.copy()
        while (at < end).any():
            middle = (at + end) // 2
            # Where the search is over, nothing moves.
            less = (at < end) & (self._lows(np.minimum(middle, len(self.low) - 1)) < low)
            end = np.where(less | (at >= end), end, middle)
            at = np.where(less, middle + 1, at)
        hit = (at < last) & (high.astype(np.uint64) == wanted >> shift)
        hit[hit] = self._lows(at[hit]) == low[hit]
        return np.where(hit, at, -1)


class Trie:
    """Contexts and the words after them, from sorted pairs (context << PAIR_BITS | word) and their counts."""

    def __init__(self, pairs: np.ndarray, counts: np.ndarray):
        contexts, rank = np.unique(pairs >> np.uint64(PAIR_BITS), return_inverse=True)
        follower = (rank.astype(np.uint64) << np.uint64(PAIR_BITS)) | (pairs & np.uint64((1 << PAIR_BITS) - 1))
        self.contexts = EliasFano.view(EliasFano.pack(contexts, PAIR_BITS))
        self.followers = EliasFano.view(EliasFano.pack(follower, PAIR_BITS + max(len(contexts), 1).bit_length()))
        self.logs = np.rint(np.log2(counts) * STEPS).astype(np.uint16)

    def counts(self, pairs: np.ndarray) -> np.ndarray:
        """Rounded logarithm of each pair's count, plus one; zero if it has none."""
        rank = self.contexts.find(pairs >> np.uint64(PAIR_BITS))
        wanted = (np.maximum(rank, 0).astype(np.uint64) << np.uint64(PAIR_BITS)) | (pairs & np.uint64((1 << PAIR_BITS) - 1))
        at = np.where(rank >= 0, self.followers.find(wanted), -1)
        return np.where(at >= 0, self.logs[at] + 1 if len(self.logs) else 0, 0).astype("<u2")


def _spread(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One hash for two."""
    x = (a ^ (b >> np.uint64(29)) ^ (b << np.uint64(35))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(32))


def _questions(shard: np.ndarray, codes: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place of each code in the list of distinct codes by shard, that list, and where each shard begins in it."""
    order = np.lexsort((codes, shard))
    by_shard, listed = shard[order], codes[order]
    new = np.concatenate([[True], (np.diff(by_shard) != 0) | (listed[1:] != listed[:-1])])[: len(codes)]
    place = np.empty(len(codes), np.int64)
    place[order] = np.cumsum(new) - 1
    return place, listed[new], np.searchsorted(by_shard[new], np.arange(shards + 1))


class Batch:
    """The distinct words and pairs of some texts, in the order in which shards are asked for them."""

    def __init__(self, tokens: np.ndarray, hashes: np.ndarray, end: int, shards: int):
        size, by, cut = len(hashes), np.uint64(shards), np.uint64(64 - PAIR_BITS)
        self.before = np.concatenate([[end], tokens[:-1]]).astype(np.int64)
        pairs, self.pair_of = np.unique(self.before * size + tokens, return_inverse=True)
        first, second = hashes[pairs // size], hashes[pairs % size]
        self.word_at, self.words, self.word_starts = _questions((hashes % by).astype(np.int64), hashes >> np.uint64(64 - WORD_BITS), shards)
        codes = (first >> cut << np.uint64(PAIR_BITS)) | (second >> cut)
        self.pair_at, self.pairs, self.pair_starts = _questions((_spread(first, second) % by).astype(np.int64), codes, shards)


def _ask(batch: int, ids: list, learn: list, texts: list[np.ndarray], vocabulary: dict, shards: int) -> Iterator[dict]:
    """One row with the batch's documents, and one with its questions for each shard."""
    tokens, lengths = np.concatenate(texts), [len(t) for t in texts]
    hashes = np.array([xxhash.xxh64_intdigest(w) for w in vocabulary], np.uint64)
    asked, weight = Batch(tokens, hashes, vocabulary[END], shards), np.repeat(np.array(learn, float), lengths)
    word_counts = np.bincount(asked.word_at[tokens], weight, len(asked.words)).astype("<u4")
    pair_counts = np.bincount(asked.pair_at[asked.pair_of], weight, len(asked.pairs)).astype("<u4")
    known = [i is not None for i in ids]
    yield {
        "batch": batch,
        "shard": -1,
        "ids": np.array([i or 0 for i in ids], "<i8").tobytes(),
        "words": hashes.tobytes(),
        "counts": np.array([lengths, learn, known], "<u4").tobytes(),
        "pairs": tokens.astype("<u4").tobytes(),
        "pair_counts": np.array([vocabulary[END]], "<u4").tobytes(),
    }
    for s in range(shards):
        words, pairs = slice(*asked.word_starts[s : s + 2]), slice(*asked.pair_starts[s : s + 2])
        yield {
            "batch": batch,
            "shard": s,
            "ids": b"",
            "words": EliasFano.pack(asked.words[words], WORD_BITS),
            "counts": word_counts[words].tobytes(),
            "pairs": EliasFano.pack(asked.pairs[pairs], 2 * PAIR_BITS),
            "pair_counts": pair_counts[pairs].tobytes(),
        }


def _summed(lists: list[bytes], counts: list[bytes]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """The numbers of each list, all distinct ones that were counted, and their total counts."""
    values = [EliasFano.view(x).values() for x in lists]
    found, at = np.unique(np.concatenate(values), return_inverse=True)
    total = np.bincount(at, np.concatenate([np.frombuffer(c, "<u4") for c in counts]), len(found))
    return values, found[total > 0], total[total > 0].astype("<u8")


def _answer(questions: pa.Table) -> pa.Table:
    """Counts from one shard for every batch: exact ones of words, rounded ones of pairs."""
    q = questions.to_pydict()
    asked, words, counts = _summed(q["words"], q["counts"])
    asked_pairs, pairs, pair_counts = _summed(q["pairs"], q["pair_counts"])
    trie, rows = Trie(pairs, pair_counts), []
    for i, batch in enumerate(q["batch"]):
        at = np.searchsorted(words, asked[i])
        held = np.append(words, np.uint64(0))[at] == asked[i] if len(words) else np.zeros(len(asked[i]), bool)
        rows.append(
            {
                "batch": batch,
                "shard": q["shard"][i],
                "counts": np.where(held, np.append(counts, np.uint64(0))[at], 0).astype("<u8").tobytes(),
                "pair_counts": trie.counts(asked_pairs[i]).tobytes(),
                # What the shard holds is told once.
                "tokens": 0 if i else int(counts.sum()),
                "vocabulary": 0 if i else len(words),
            }
        )
    return pa.Table.from_pylist(rows)


_QUESTIONS = "batch long, shard long, ids binary, words binary, counts binary, pairs binary, pair_counts binary"
_ANSWERS = "batch long, shard long, counts binary, pair_counts binary, tokens long, vocabulary long"
_SCORES = "doc_id long, learned boolean, n_tokens long, n_known long, base_score double, score double"


def score(docs: DataFrame, learn: str = "true", smoothing: float = SMOOTHING) -> DataFrame:
    """Log10 probability of every whole text of ``docs`` (doc_id and text).

    The model learns from the rows for which the SQL condition ``learn`` holds.
    Tokens are words in lower case (A-Z only) and one end for each text; null
    texts count as empty.  Returns doc_id, learned, n_tokens, n_known (tokens
    that occur in learned texts), base_score (from the words' overall shares,
    with one added to each count), score (the pair model), train_tokens and
    train_words.  Repeated rows are scored and counted as often as they come.
    """
    rows = docs.select("doc_id", "text", F.coalesce(F.expr(learn), F.lit(False)).alias("learn"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = 1 + size // (6 * TOKENS_PER_SHARD)  # a token has about six bytes

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held = TaskContext.get().partitionId() << 32, 0
        ids, flags, texts, vocabulary = [], [], [], defaultdict()

        def flush() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist(list(_ask(number, ids, flags, texts, vocabulary, shards)))

        vocabulary.default_factory = vocabulary.__len__
        for batch in batches:
            for doc_id, text, flag in zip(*(c.to_pylist() for c in batch.columns)):
                words = (text or "").encode().lower().split()
                words.append(END)
                texts.append(np.fromiter(map(vocabulary.__getitem__, words), np.int64, len(words)))
                ids.append(doc_id)
                flags.append(flag)
                held += len(words)
                if held >= TOKENS_PER_BATCH:
                    yield flush()
                    number, held = number + 1, 0
                    for x in (ids, flags, texts, vocabulary):
                        x.clear()
        if ids:
            yield flush()

    asked = persist(rows.mapInArrow(ask, _QUESTIONS), "ngram_model")
    # The questions dealt to the shards are as large as the texts, and of no use once they are answered.
    with shuffle_files_dropped(docs.sparkSession):
        answers = persist(asked.filter("shard >= 0").groupBy("shard").applyInArrow(_answer, _ANSWERS), "ngram_model")
    known = answers.agg(F.sum("tokens").alias("tokens"), F.sum("vocabulary").alias("words")).first()
    tokens, distinct = known.tokens or 0, known.words or 0

    def finish(texts: pa.Table, answered: pa.Table) -> pa.Table:
        t = texts.to_pylist()[0]
        replies = answered.sort_by("shard")
        hashes, stream = np.frombuffer(t["words"], "<u8"), np.frombuffer(t["pairs"], "<u4").astype(np.int64)
        lengths, learned, has_id = np.frombuffer(t["counts"], "<u4").reshape(3, -1).astype(np.int64)
        batch = Batch(stream, hashes, int(np.frombuffer(t["pair_counts"], "<u4")[0]), shards)
        count = np.frombuffer(b"".join(replies["counts"].to_pylist()), "<u8")[batch.word_at].astype(float)
        logs = np.frombuffer(b"".join(replies["pair_counts"].to_pylist()), "<u2")[batch.pair_at[batch.pair_of]]
        share = (count[stream] + 1) / (tokens + distinct + 1)
        after = np.where(logs > 0, np.exp2((logs - 1.0) / STEPS), 0)
        smooth = (after + smoothing * share) / (count[batch.before] + smoothing)
        starts = np.cumsum(lengths) - lengths
        total = lambda x: np.add.reduceat(x, starts)
        ids = pa.array(np.frombuffer(t["ids"], "<i8"), mask=has_id == 0)
        columns = [ids, learned > 0, lengths, total((count[stream] > 0).astype(np.int64)), total(np.log10(share)), total(np.log10(smooth))]
        return pa.table([pa.array(c) for c in columns], ["doc_id", "learned", "n_tokens", "n_known", "base_score", "score"])

    scored = asked.filter("shard < 0").groupBy("batch").cogroup(answers.groupBy("batch")).applyInArrow(finish, _SCORES)
    return scored.withColumn("train_tokens", F.lit(tokens).cast("long")).withColumn("train_words", F.lit(distinct).cast("long"))
