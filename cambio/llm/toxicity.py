"""Score toxicity by the nearest labelled examples.

Examples and texts are compared by the exact cosine of their TF-IDF vectors over
all terms of the examples.  A term also weighs more the further its shares among
toxic and other examples are apart; without that, the subject of a long text
outweighs a few abusive words.  An inverted index keeps the examples' weights for
each term in blocks, with the largest weight in each block.  The largest weights
bound what any example of a block can reach, so only blocks that can still hold a
neighbour are scored.  Terms that many examples have are kept as a full table,
which is multiplied with many texts at once.  The neighbours vote with the square
of their cosine, and are returned as evidence.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cambio.llm.common import persist

#: Distinct labelled texts kept as examples, chosen by hash, give or take a few in a hundred.
EXAMPLES = 8000
NEIGHBOURS = 31
#: Examples in a block, and blocks that are scored before the others are ruled out.
BLOCK, FIRST = 64, 8
#: A term is common if at least one of this many examples has it.  Texts that are compared at once.
COMMON, TEXTS = 16, 64
_TERM = re.compile(r"\w+")


def terms(text: str | None) -> list[str]:
    """Lower-case words of ``text``, without punctuation."""
    return _TERM.findall((text or "").lower())


def _spans(starts: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All indices from ``starts[i]`` up to the next start, for each i in ``at``, and the place in ``at`` that each is from."""
    lengths = starts[at + 1] - starts[at]
    source = np.repeat(np.arange(len(at)), lengths)
    return np.arange(len(source)) + (starts[at] - np.cumsum(lengths) + lengths)[source], source


class Examples:
    """Labelled examples in a block-max inverted index.

    Common terms have a row each in ``table``.  The entries of the others (``column``
    of the example, ``weight``) are sorted by term and column, and those of one term
    in one block are a cell.
    """

    def __init__(self, vocabulary: list[str], counts: Iterable[Counter[str]], ids: list[int | None], labels: list[int]):
        self.place = {t: i for i, t in enumerate(vocabulary)}
        places, times, commonest = [], [], []
        for c in counts:
            places.append(np.fromiter(map(self.place.__getitem__, c), np.int32, len(c)))
            times.append(np.fromiter(c.values(), np.int32, len(c)))
            commonest.append(max(zip(c.values(), c), default=(0, "")))
        # Alike examples share blocks: by label, then by their commonest term.
        order = sorted(range(len(ids)), key=lambda i: (labels[i], commonest[i], ids[i] is None, ids[i] or 0))
        self.ids, self.labels = [ids[i] for i in order], np.array([labels[i] for i in order], float)
        self.prior = float(self.labels.mean()) if ids else 0.5
        self.blocks = -(-len(ids) // BLOCK)
        term = np.concatenate([np.zeros(0, np.int32), *(places[i] for i in order)])
        column = np.repeat(np.arange(len(ids), dtype=np.int32), [len(places[i]) for i in order])
        self.importance = self._importance(term, column)
        weight = (1 + np.log(np.concatenate([np.zeros(0, np.int32), *(times[i] for i in order)]))) * self.importance[term]
        del places, times
        weight /= np.sqrt(np.bincount(column, weight**2, len(ids)))[column]
        common = np.bincount(term, minlength=len(vocabulary)) * COMMON >= max(len(ids), 1)
        self.row = np.where(common, np.cumsum(common) - 1, -1)
        self.table, often = np.zeros((common.sum(), self.blocks * BLOCK)), common[term]
        self.table[self.row[term[often]], column[often]] = weight[often]
        term, column, weight = term[~often], column[~often], weight[~often]
        by_term = np.argsort(term, kind="stable")
        term, self.column, self.weight = term[by_term], column[by_term], weight[by_term]
        cell = term.astype(np.int64) * self.blocks + self.column // BLOCK
        starts = np.flatnonzero(np.diff(cell, prepend=-1))
        self.cell_starts, self.cell_block = np.append(starts, len(cell)).astype(np.int32), self.column[starts] // BLOCK
        self.term_starts = np.searchsorted(term[starts], np.arange(len(vocabulary) + 1)).astype(np.int32)
        self.largest = np.maximum.reduceat(self.weight, starts) if len(starts) else np.zeros(0)

    def _importance(self, term: np.ndarray, column: np.ndarray) -> np.ndarray:
        """Rarity of each term, times the standard deviations between its shares among toxic and other examples."""
        size, toxic = len(self.ids), self.labels.sum()
        spread, among_toxic = np.bincount(term, minlength=len(self.place)), np.bincount(term, self.labels[column], len(self.place))
        toxic, clean, share = max(toxic, 1), max(size - toxic, 1), spread / max(size, 1)
        apart = among_toxic / toxic - (spread - among_toxic) / clean
        deviation = np.sqrt(share * (1 - share) * (1 / toxic + 1 / clean) + 1e-12)
        # No term is without weight.
        return (np.log((1 + size) / (1 + spread)) + 1e-3) * (np.abs(apart) / deviation + 1e-3)

    @property
    def lists(self) -> np.ndarray:
        """The index written out: the weight of each term in each example, by block."""
        out = np.zeros((len(self.place), self.blocks * BLOCK))
        entries, term = _spans(self.cell_starts[self.term_starts], np.arange(len(self.place)))
        out[term, self.column[entries]] = self.weight[entries]
        out[self.row >= 0] = self.table
        return out.reshape(len(self.place), self.blocks, BLOCK)

    def vector(self, counts: Counter[str]) -> tuple[np.ndarray, np.ndarray]:
        """Places and weights, of length 1, of the known terms in ``counts``."""
        at = np.fromiter((self.place.get(t, -1) for t in counts), np.int64, len(counts))
        times = np.fromiter(counts.values(), float, len(counts))[at >= 0]
        at = at[at >= 0]
        weights = (1 + np.log(times)) * self.importance[at]
        return at, weights / (np.linalg.norm(weights) or 1)

    def _by_common_terms(self, vectors: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """What common terms add to the cosine of each vector with each example."""
        asked = np.zeros((len(vectors), len(self.table)))
        for line, (at, weights) in zip(asked, vectors):
            row = self.row[at]
            line[row[row >= 0]] = weights[row >= 0]
        return asked @ self.table

    def _nearest(self, at: np.ndarray, weights: np.ndarray, cosines: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """``nearest`` for a vector, given what common terms add to its ``cosines``."""
        if not self.ids:
            return np.zeros(0, int), np.zeros(0)
        cells, term = _spans(self.term_starts, at)
        block, weights = self.cell_block[cells], weights[term]
        bounds = cosines.reshape(-1, BLOCK).max(1) + np.bincount(block, self.largest[cells] * weights, self.blocks)
        order, least = np.argsort(-bounds, kind="stable"), 0.0
        for blocks in (order[:FIRST], order[FIRST:]):
            scored = np.zeros(self.blocks, bool)
            scored[blocks] = bounds[blocks] >= least - 1e-12
            some = np.flatnonzero(scored[block])
            entries, cell = _spans(self.cell_starts, cells[some])
            cosines = cosines + np.bincount(self.column[entries], self.weight[entries] * weights[some][cell], len(cosines))
            # Blocks not scored yet can only rise, so this many examples reach it in any case.
            least = float(np.partition(cosines, -k)[-k]) if len(cosines) > k else 0.0
        best = np.flatnonzero((cosines >= least) & (cosines > 0))
        best = best[np.argsort(-cosines[best], kind="stable")][:k]
        return best, cosines[best]

    def nearest(self, counts: Counter[str], k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples with the largest positive cosine, nearest first, ties in index order."""
        vector = self.vector(counts)
        return self._nearest(*vector, self._by_common_terms([vector])[0], k)

    def judge(self, text: str | None) -> tuple[float, list[int]]:
        """Score from 0 to 1, and the ids of the five nearest examples."""
        return self.judge_all([text])[0]

    def judge_all(self, texts: list[str | None]) -> list[tuple[float, list[int]]]:
        """``judge`` for each text.

        The labels' mean has a small vote, and the only one if no term is known.
        """
        judged, weak = [], 0.05
        for i in range(0, len(texts), TEXTS):
            vectors = [self.vector(Counter(terms(t))) for t in texts[i : i + TEXTS]]
            for vector, cosines in zip(vectors, self._by_common_terms(vectors)):
                near, cosines = self._nearest(*vector, cosines, NEIGHBOURS)
                votes = cosines**2
                score = (votes @ self.labels[near] + weak * self.prior) / (votes.sum() + weak)
                judged.append((float(score), [self.ids[i] for i in near[:5]]))
        return judged


def fit(docs: DataFrame, labels: DataFrame) -> Examples:
    """Examples from ``docs`` (doc_id, text) with a label 0 or 1 in ``labels`` (doc_id, label); others are left out.

    A text that comes many times is one example, toxic if any of its rows is.
    Examples are chosen by the hashes of their texts; only the texts chosen are
    fetched.
    """

    @F.arrow_udf("map<string,int>")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array([list(Counter(terms(t)).items()) for t in texts.to_pylist()], pa.map_(pa.string(), pa.int32()))

    hashed = docs.select("doc_id", F.xxhash64("text").alias("chance"))
    rows = persist(hashed.join(labels.filter("label in (0, 1)").select("doc_id", "label"), "doc_id"), "toxicity")
    # Hashes are spread evenly, so this share of them holds EXAMPLES texts but for chance.
    share = EXAMPLES / max(rows.select("chance").distinct().count(), 1)
    last = int(-(2**63) + min(share * 2**64, 2**64 - 2**11))
    # Of the rows with the larger label, the one with the smallest id stands for the text.
    row = F.struct((-F.col("label")).alias("less"), "doc_id")
    chosen = persist(rows.filter(F.col("chance") <= F.lit(last)).groupBy("chance").agg(F.min(row).alias("row")), "toxicity")
    # There are about EXAMPLES of them, whatever the size of the corpus.
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("chance"))
    texts = texts.join(F.broadcast(chosen.select("chance", "row.*")), ["doc_id", "chance"]).dropDuplicates(["chance"])
    found = texts.select("doc_id", (-F.col("less")).alias("label"), count("text").alias("counts")).toArrow()
    ids, marks, counts = found["doc_id"].to_pylist(), found["label"].to_pylist(), found["counts"].combine_chunks()
    del found
    keys, times, starts = counts.keys, counts.items.to_numpy(), counts.offsets.to_pylist()
    each = (Counter(dict(zip(keys[a:b].to_pylist(), times[a:b].tolist()))) for a, b in zip(starts, starts[1:]))
    return Examples(sorted(pc.unique(keys).to_pylist()), each, ids, marks)


def score(examples: Examples, text: str | Column = "text") -> Column:
    """Struct of score and evidence (ids of the nearest examples) for each whole text."""
    shared = examples

    @F.arrow_udf("struct<score:double,evidence:array<long>>")
    def judge(texts: pa.Array) -> pa.Array:
        found = shared.judge_all(texts.to_pylist())
        return pa.StructArray.from_arrays(
            [pa.array([s for s, _ in found], pa.float64()), pa.array([e for _, e in found], pa.list_(pa.int64()))], ["score", "evidence"]
        )

    return judge(text)
