import random
from itertools import combinations

import xxhash
from pyspark.sql import functions as F

from cambio.llm import simhash

SCHEMA = "doc_id long, text string, fp int, component_id string"


def slow_fingerprint(text):
    words = [w for w in "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


def slow_classes(prints, max_bits=3):
    """prints: (id, fingerprint) pairs; the smallest id that each can reach."""
    root = list(range(len(prints)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(prints)):
        for j in range(i):
            if (prints[i][1] ^ prints[j][1]).bit_count() <= max_bits:
                root[find(i)] = find(j)
    smallest = {}
    for i, (doc_id, _) in enumerate(prints):
        smallest[find(i)] = min(x for x in (smallest.get(find(i)), doc_id) if x is not None) if (doc_id is not None or smallest.get(find(i)) is not None) else None
    return [smallest[find(i)] for i in range(len(prints))]


def test_classes_match_all_pairs(spark):
    rng = random.Random(5)
    words = [f"w{i}é" for i in range(400)]
    texts = [None, "", "  \t\n", "One", "one", "Two words", "x" * 50_000, "Éa b c d"]
    for _ in range(25):
        base = [rng.choice(words) for _ in range(rng.choice([5, 60, 900]))]
        texts.append(" ".join(base))
        for _ in range(3):
            copy = list(base)
            copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append("  ".join(copy).upper() if rng.random() < 0.3 else " ".join(copy))
    rows = [(i * 7 % 1009, t, 1, "a") for i, t in enumerate(texts)] + [(None, "One", 1, "a"), (0, None, 1, "a")]
    found = simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    expected = slow_classes([(r[0], slow_fingerprint(r[1])) for r in rows])
    want = sorted((str(r[0]), slow_fingerprint(r[1]), str(c)) for r, c in zip(rows, expected))
    assert sorted((str(r.doc_id), r.fp % (1 << 64), str(r.component_id)) for r in found) == want
    assert len({c for _, _, c in want}) < len(texts) - 20


def test_pairs_with_enough_shared_bytes_meet_in_a_list():
    for shared in range(1, 9):
        lists = simhash.list_positions(shared)
        assert all(any(set(at) <= set(same) for at in lists) for same in combinations(range(8), shared))
    assert len(simhash.list_positions(5)) == 14


def test_chains_of_close_fingerprints_are_followed(spark):
    rng = random.Random(2)
    prints = []
    for _ in range(30):
        at = rng.getrandbits(64)
        for _ in range(12):
            prints.append(at)
            for bit in rng.sample(range(64), rng.choice([1, 3, 3, 4])):
                at ^= 1 << bit
    signed = sorted({p - (1 << 64) if p >> 63 else p for p in prints})
    links = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in signed], "fp long"))
    found = {r.node: r.root for r in simhash.components(links).collect()}
    expected = slow_classes([(p, p % (1 << 64)) for p in signed])
    assert [found.get(p, p) for p in signed] == expected


def test_one_document_of_each_class_stays(spark):
    rows = [(4, "a b c d e", 1, "x"), (2, "a b c d e", 2, "y"), (2, "a b c d e", 2, "y"), (None, "f g h i", 3, "z"), (9, None, 4, "n"), (8, "", 5, "e")]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = simhash.keep_one_per_class(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[1], rows[3], rows[5]], key=str)
    assert simhash.near_duplicates(docs.filter(F.lit(False))).count() == 0
