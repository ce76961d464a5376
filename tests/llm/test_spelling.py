import random
import re
from collections import Counter, defaultdict

from lakeloom.llm.spelling import near_words, spelling_variants

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def variants_plainly(texts, least_length=5, least_uses=3):
    found = Counter(w.translate(LOWER) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in found.items() if len(w) >= least_length and n >= least_uses}
    near = defaultdict(list, {w: [o for o in counts if one_edit(w, o)] for w in counts})
    form = {}
    for w, n in counts.items():
        best = min(near[w], key=lambda o: (-counts[o], o), default=None)
        form[w] = best if best and counts[best] >= 2 * n else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def test_matches_comparing_every_two_words(spark):
    # words made up for the test
    rnd = random.Random(7)
    stems = ["".join(rnd.choices("abcéÀ÷", k=rnd.randrange(4, 9))) for _ in range(60)] + ["aaaaa", "aaaaaa", "aaaaaaa", "ababab"]
    texts = []
    for _ in range(900):
        word = rnd.choice(stems[:rnd.randrange(1, 65)])
        if rnd.random() < 0.4:
            at = rnd.randrange(len(word))
            word = word[:at] + rnd.choice(["", "a", "ab", "É"]) + word[at + 1:]
        texts.append(f"{word.upper() if rnd.random() < 0.1 and word.isascii() else word}, {rnd.choice(stems)}1x€{word}")
    texts += [None, "", "  12", *["x" * 50_000 + " " + "x" * 49_999] * 3, *["ﬁnal œuvre"] * 5]
    docs = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, n int, word string")
    got = [tuple(r) for r in spelling_variants(docs.repartition(4)).collect()]
    assert len(got) == len(set(got)) and set(got) == variants_plainly(texts)
    assert spelling_variants(docs.limit(0)).isEmpty()


def test_large_blocks_are_split_without_loss(spark):
    # words made up for the test
    rnd = random.Random(9)
    words = sorted({"".join(rnd.choices("ab", k=rnd.randrange(7, 10))) for _ in range(600)})
    counts = spark.createDataFrame([(w, rnd.randrange(3, 9)) for w in words], "word string, n bigint")
    got = {r.word: r.n_near for r in near_words(counts, 5, block_rows=8).collect()}
    assert got == {w: n for w in words if (n := sum(one_edit(w, o) for o in words))}
