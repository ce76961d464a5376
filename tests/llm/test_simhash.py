import re

import numpy as np
import xxhash

from lakeloom.llm.graph import connected_components
from lakeloom.llm.simhash import drop_near_duplicates, fingerprint, linked, near_duplicates, near_links


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(links, nodes):
    parent = {n: n for n in nodes}

    def top(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = sorted((top(a), top(b)))
        parent[b] = a
    return {n: top(n) for n in nodes}


def test_fingerprint_matches_the_definition():
    rng = np.random.default_rng(1)
    texts = [None, "", " \n", "One", "a b c d", "É ß A\x0bb\x1fc d", "w " * 700]
    texts += [" ".join(f"w{k}" for k in rng.integers(0, 50, n)) for n in (5, 254 + 4, 900)]
    assert [fingerprint(t) for t in texts] == [plain_fingerprint(t) for t in texts]


def test_links_connect_what_all_pairs_connect(spark):
    rng = np.random.default_rng(2)
    centres = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    prints = []
    for c in centres:
        for _ in range(12):
            prints.append(int(c) ^ sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 6), replace=False)))
    prints = sorted(set(prints))
    expected = groups([(i, j) for i in range(len(prints)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 4],
                      range(len(prints)))
    assert groups(linked(np.array(prints, np.uint64), 4, tile=16), range(len(prints))) == expected
    rows = spark.createDataFrame([(i, int(np.uint64(p).astype(np.int64))) for i, p in enumerate(prints)],
                                 "doc_id bigint, fingerprint bigint")
    for radius in (0, 1):
        close = groups([(i, j) for i in range(len(prints)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= radius],
                       range(len(prints)))
        assert groups([tuple(r) for r in near_links(rows, radius).collect()], range(len(prints))) == close
    for most in (4096, 5):  # with large groups dealt out over parts as well
        assert groups([tuple(r) for r in near_links(rows, 4, most).collect()], range(len(prints))) == expected


def test_components_of_chains_stars_and_cycles(spark):
    pairs = [(i, i + 1) for i in range(1, 40)] + [(100, k) for k in range(101, 160)] + [(200, 201), (201, 202), (202, 200)]
    pairs += [(300, 300), (160, 100), (160, 100)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(pairs, "a bigint, b bigint")).collect()}
    expected = groups(pairs, {n for p in pairs for n in p})
    assert got == {n: c for n, c in expected.items() if n != 300}


def test_odd_rows(spark):
    long = " ".join(f"word{i}" for i in range(3000))
    docs = spark.createDataFrame(
        [(7, long, 1), (3, long + " more", 2), (3, long + " more", 2), (5, None, 3), (4, "", 4), (None, "alone here", 5),
         (9, "quite another text with words", 6)], "doc_id int, text string, fingerprint int")
    got = {(r.doc_id, r.component_id) for r in near_duplicates(docs).collect()}
    assert got == {(7, 3), (3, 3), (5, 4), (4, 4), (None, None), (9, 9)}
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r[2] for r in kept.collect()) == [2, 4, 5, 6]
    assert near_duplicates(docs.limit(0)).count() == 0
