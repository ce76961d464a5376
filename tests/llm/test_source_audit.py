import random
import re
from collections import Counter, defaultdict

from lakeloom.llm.source_audit import audit_sources

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def audit_plainly(rows, least_docs=10, most_terms=10):
    """The same result as audit_sources, counted text by text."""
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    result = set()
    for lang, held in docs.items():
        kept = [t for t, n in held.items() if n >= least_docs]
        groups = {s: c for (own, s), c in counts.items() if own == lang}

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10 ** 9 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}

        p, q = {s: shares(c) for s, c in groups.items()}, shares(sum(groups.values(), Counter()))
        far = lambda a, b: (a - b) ** 2 // (a + b)
        for s, count in groups.items():
            pairs = [(-sum(far(p[s][t], p[o][t]) for t in kept), o.encode()) for o in groups if o != s]
            terms = [(-far(p[s][t], q[t]), t.encode()) for t in kept if count[t] and p[s][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:most_terms])):
                result |= {(lang, s, part, item.decode(), -v, i + 1) for i, (v, item) in enumerate(found)}
    return result


def test_matches_a_plain_count(spark):
    rnd = random.Random(5)
    words = ["the", "The", "the,", "don't", "naïve", "Été", "été", "a-a", "x1y", "…", "ß", "word", "Word.", "(word)", "rare", "日本"]
    rows = [(" \t".join(rnd.choices(words, k=rnd.randrange(30))), rnd.choice(["en", "de", None]), rnd.choice("abcd"))
            for _ in range(120)]
    rows += [(None, "en", None), ("", "fr", "a"), ("12 !", "fr", "b"), ("the", "es", ""), ("the " * 20_000, "en", "a")] * 2
    docs = spark.createDataFrame([(t, s, lang, 1, "x") for t, lang, s in rows],
                                 "text string, source string, lang string, n int, term string")
    got = [tuple(r) for r in audit_sources(docs.repartition(5)).collect()]
    assert len(got) == len(set(got)) and set(got) == audit_plainly(rows)
    assert {tuple(r) for r in audit_sources(docs, least_docs=40, most_terms=2).collect()} == audit_plainly(rows, 40, 2)


def test_empty_table(spark):
    assert audit_sources(spark.createDataFrame([], "text string, lang string, source string")).isEmpty()
