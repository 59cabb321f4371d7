"""How the sources of a language differ in their choice of words.

A source gives each frequent term of its language a share, counted in
billionths.  The audit lists how far the shares of every two sources of a
language are apart, and which terms a source uses more than its language does.

Counting terms moves their digests alone.  Each task writes its counts by digest,
and once the text of each digest it met.  The smallest and largest text of each
frequent digest then tell whether different terms share it; such digests are
counted again by text.  Other terms get their text back only where the result
shows them.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cambio.llm.common import persist
from cambio.operators.sizing import broadcast_if_small

#: A term is kept if at least so many documents of the language have it.
LEAST_DOCUMENTS = 30
#: Added to every count before shares are taken.
PRIOR = 5
#: Terms listed per source.
TOP_TERMS = 50
#: Different terms that a task counts before it writes them out, and counts that one task compares.
TERMS_HELD, COUNTS_PER_BLOCK = 500_000, 300_000
DIGEST_BITS = 64

#: Terms are runs of ASCII letters and anything beyond ASCII; only A-Z are lower-cased.
_LETTERS = bytes(b | 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


_COUNTED = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()), ("n", pa.int64()), ("docs", pa.int64())])


def terms(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_LETTERS).split()


def term_counts(docs: DataFrame, digest_bits: int = DIGEST_BITS) -> tuple[DataFrame, DataFrame]:
    """What each task counted, and the texts that it met.

    The first table has lang, source, digest, n (occurrences) and docs (documents
    with the term), the second digest and term.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict = defaultdict(lambda: (Counter(), Counter()))

        def rows(size: int, **columns) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([columns.get(f.name, pa.nulls(size, f.type)) for f in _COUNTED], schema=_COUNTED)

        def counted() -> Iterator[pa.RecordBatch]:
            for (lang, source), (n, having) in held.items():
                yield rows(
                    len(n),
                    lang=pa.repeat(pa.scalar(lang, pa.string()), len(n)),
                    source=pa.repeat(pa.scalar(source, pa.string()), len(n)),
                    term=pa.array(n.keys(), pa.binary()).cast(pa.string()),
                    n=pa.array(n.values(), pa.int64()),
                    docs=pa.array(map(having.__getitem__, n), pa.int64()),
                )
            met = set().union(*(n for n, _ in held.values()))
            held.clear()
            yield rows(len(met), term=pa.array(met, pa.binary()).cast(pa.string()))

        for batch in batches:
            for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
                words, (n, having) = terms(text), held[lang, source]
                n.update(words)
                having.update(set(words))
            if sum(len(n) for n, _ in held.values()) > TERMS_HELD:
                yield from counted()
        yield from counted()

    texts = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")], F.col("text").cast("binary"))
    found = texts.mapInArrow(count, "lang string, source string, term string, n long, docs long")
    # Rows of counts keep the digest alone.
    text = F.when(F.col("lang").isNull(), F.col("term")).alias("term")
    found = persist(found.select("lang", "source", digest("term", digest_bits).alias("digest"), text, "n", "docs"), "divergence")
    return found.filter("term is null").drop("term"), found.filter("term is not null").select("digest", "term")


def digest(term: str, bits: int) -> Column:
    """A hash of ``bits`` bits; fewer than 64 make different terms share it."""
    return F.shiftrightunsigned(F.xxhash64(term), 64 - bits)


def frequent(counted: DataFrame, key: str, least_documents: int) -> DataFrame:
    """(lang, ``key``) that at least so many documents of the language have."""
    return counted.groupBy("lang", key).agg(F.sum("docs").alias("docs")).filter(F.col("docs") >= least_documents).select("lang", key)


def kept_terms(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, digest_bits: int = DIGEST_BITS) -> tuple[DataFrame, DataFrame]:
    """Occurrences of the kept terms of each language by source, and the texts of their digests.

    The first table has lang, source, digest, clash and n, where ``clash`` is
    null, or the term itself if different terms share the digest.  The second
    has digest and term, the first one of a digest that is shared.
    """
    counted, met = term_counts(docs, digest_bits)
    # Far fewer than all terms: unless they are very many, the counts need no shuffle to find theirs.
    often = persist(frequent(counted, "digest", least_documents), "divergence")
    texts = met.join(broadcast_if_small(often.select("digest").distinct()), "digest", "left_semi")
    texts = persist(texts.groupBy("digest").agg(F.min("term").alias("term"), F.max("term").alias("last")), "divergence")
    clashing = texts.filter("term < last").select("digest")
    kept = counted.join(broadcast_if_small(often), ["lang", "digest"], "left_semi").groupBy("lang", "source", "digest").agg(F.sum("n").alias("n"))
    kept = kept.join(clashing, "digest", "left_anti").withColumn("clash", F.lit(None).cast("string"))
    if not clashing.isEmpty():
        kept = kept.unionByName(counts_by_text(docs, clashing, least_documents, digest_bits))
    return kept, texts.select("digest", "term")


def counts_by_text(docs: DataFrame, clashing: DataFrame, least_documents: int, digest_bits: int) -> DataFrame:
    """The kept terms among those with a digest in ``clashing``, counted by their texts in another pass."""

    @F.arrow_udf("map<string,long>")
    def by_text(texts: pa.Array) -> pa.Array:
        found = [[(t.decode(), n) for t, n in Counter(terms(text)).items()] for text in texts.to_pylist()]
        return pa.array(found, pa.map_(pa.string(), pa.int64()))

    named = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")], F.explode(by_text(F.col("text").cast("binary"))).alias("term", "n"))
    shared = named.withColumn("digest", digest("term", digest_bits)).join(clashing, "digest", "left_semi").withColumn("docs", F.lit(1))
    summed = persist(shared.groupBy("lang", "source", "digest", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "divergence")
    kept = summed.join(frequent(summed, "term", least_documents), ["lang", "term"], "left_semi")
    return kept.select("lang", "source", "digest", "n", F.col("term").alias("clash"))


def share(n: Column | str, total: str = "total", terms_kept: str = "terms") -> Column:
    """Share of a term that occurs ``n`` times among ``total``, in billionths, never zero."""
    n, total, v = (F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(0)).cast("decimal(20,0)") for c in (n, total, terms_kept))
    whole = F.call_function("div", F.lit(1_000_000_000).cast("decimal(10,0)") * (n + PRIOR), total + v * PRIOR)
    return F.when(v > 0, 1 + whole)


def distances(shares: DataFrame, sources: DataFrame) -> DataFrame:
    """Summed difference of the shares of every two sources of a language: lang, source, item, value.

    ``shares`` has lang, source, digest, clash and p for terms that a source has,
    ``sources`` has lang, source and ``p0``, its share for terms that it lacks.
    Terms are dealt into blocks, and each task compares all sources over one block.
    """
    blocks = 1 + shares.count() // COUNTS_PER_BLOCK

    def compare(key, found: pa.Table, everyone: pa.Table) -> pa.Table:
        names = everyone["source"].to_pylist()
        place = {s: i for i, s in enumerate(names)}
        term = {t: i for i, t in enumerate(dict.fromkeys(zip(found["digest"].to_pylist(), found["clash"].to_pylist())))}
        p = np.repeat(everyone["p0"].to_numpy().astype(np.int64)[:, None], len(term), 1) if term else np.zeros((len(names), 0), np.int64)
        if term:
            at = [term[t] for t in zip(found["digest"].to_pylist(), found["clash"].to_pylist())]
            p[[place[s] for s in found["source"].to_pylist()], at] = found["p"].to_numpy()
        values = np.concatenate([np.abs(p - row).sum(1) for row in p]) if names else np.zeros(0, np.int64)
        pairs = [[a for a in names for _ in names], names * len(names)]
        out = [pa.array([key[0].as_py()] * len(values), pa.string()), *(pa.array(x, pa.string()) for x in pairs), pa.array(values, pa.int64())]
        return pa.table(out, ["lang", "source", "item", "value"])

    dealt = shares.withColumn("block", F.pmod(F.xxhash64("digest"), F.lit(blocks)).cast("int")).groupBy("lang", "block")
    everywhere = sources.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).groupBy("lang", "block")
    found = dealt.cogroup(everywhere).applyInArrow(compare, "lang string, source string, item string, value long")
    return found.filter("source <> item").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def audit(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS, digest_bits: int = DIGEST_BITS) -> DataFrame:
    """Differences between the sources of each language (columns text, lang and source of ``docs``).

    Returns lang, source, ``part``, item, value and rank, in two parts.  ``pair``:
    each other source of the language, with the summed difference of all shares
    (0 if the language keeps no term).  ``term``: up to ``top_terms`` terms that
    the source has and uses more than the language as a whole, with the
    difference.  Ranks go from 1 by falling value, ties by item in byte order.
    Null texts, languages and sources count as empty ones; repeated rows count
    each time; other columns are not read.
    """
    kept, texts = kept_terms(docs, least_documents, digest_bits)
    kept = persist(kept, "divergence")
    by_lang = kept.groupBy("lang", "digest", "clash").agg(F.sum("n").alias("n_lang"))
    of_lang = by_lang.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n_lang").alias("total_lang"))
    names = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
    totals = names.join(kept.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left").join(of_lang, "lang", "left")
    sources = persist(totals, "divergence")

    shares = persist(kept.join(sources, ["lang", "source"]).withColumn("p", share("n")), "divergence")
    pairs = distances(shares, sources.select("lang", "source", F.coalesce(share(F.lit(0)), F.lit(0)).alias("p0")))

    same_term = (F.col("a.lang") == F.col("b.lang")) & (F.col("a.digest") == F.col("b.digest")) & F.col("a.clash").eqNullSafe(F.col("b.clash"))
    q = share("n_lang", "total_lang")
    ahead = shares.alias("a").join(by_lang.alias("b"), same_term).select("a.*", (F.col("p") - q).alias("value")).filter("value > 0")
    falling = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    # Ties for the last place stay until their texts can be compared.
    shown = persist(ahead.withColumn("place", F.rank().over(falling)).filter(F.col("place") <= top_terms), "divergence")
    terms_shown = shown.join(texts, "digest").select("lang", "source", F.coalesce("clash", "term").alias("item"), "value")

    ranked = lambda df: df.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")))
    both = ranked(pairs).withColumn("part", F.lit("pair")).unionByName(ranked(terms_shown).filter(F.col("rank") <= top_terms).withColumn("part", F.lit("term")))
    return both.select("lang", "source", "part", "item", "value", "rank")
