import hashlib
import random
import re

from lakeloom.llm import personal_data
from lakeloom.llm.personal_data import KINDS, exact_spans, find_personal_data, personal_data_query, trusted_patterns


def luhn(number):
    total = 0
    for i, d in enumerate(reversed(number)):
        d = int(d) * (1 + i % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def spans_by_pattern(text):
    digits = lambda s: re.sub("[^0-9]", "", s)
    rules = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
             (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: max(map(int, s.split("."))) <= 255),
             (r"[0-9]([\x20-]?[0-9])+", lambda s: 12 <= len(digits(s)) <= 19 and luhn(digits(s))),
             (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15)]
    return sorted((m.start(), k, m.end()) for k, (pattern, right) in enumerate(rules)
                  for m in re.finditer(pattern, text) if right(m[0]))


def test_exact_spans_match_the_patterns():
    # identifiers made up for the test
    rnd = random.Random(8)
    parts = ["a", "b.c", "@", "@", "x-y", ".", ".com", " ", "\n", "+", "+1 (555) 010-9999", "4111 1111 1111 1111", "10.0.0.256",
             "192.168.0.1", "0", "7", "-", "é", "%", "(", ")", "4111-1111-1111-1112", "٣", "00001.2.3.4"]
    for _ in range(4000):
        text = "".join(rnd.choice(parts) for _ in range(rnd.randrange(12)))
        assert exact_spans(text) == spans_by_pattern(text), text


def test_each_kind_is_counted_by_itself(spark, scratch):
    # identifiers made up for the test
    texts = ["10.0.0.1 and 10.0.0.2, a@b.example", "a@b.example c@d.example e@f.example", "4111 1111 1111 1111",
             "+1 (555) 010-9999 or 10.0.0.3", "none", None]
    spark.createDataFrame([*enumerate(texts)], "doc_id bigint, text string").write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: r for r in personal_data_query(spark, scratch).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        spans = spans_by_pattern(text or "")
        listed = ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in spans)
        assert [got[i][f"n_{name}"] for name in KINDS] == [sum(k == at for _, k, _ in spans) for at in range(4)]
        assert got[i].base_sha256 == hashlib.sha256(listed.encode()).hexdigest()


def test_context_finds_identifiers_of_unknown_form(spark):
    # identifiers and contexts made up for the test
    rows = [(i, f"please call me at +1 (555) 010-{1000 + i} today", "x") for i in range(40)]
    rows += [(100, "so please call me at 555/0109 today", "x"), (101, "chapter 12b follows", "x"), (102, None, "x"),
             (102, None, "x"), (None, "", "x"), (103, "1" * 50000 + " a@" * 20000, "x")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, spans string")
    got = {r.doc_id: r for r in find_personal_data(docs).collect()}
    assert find_personal_data(docs).count() == len(rows)
    assert not got[100].exact and [(s.start, KINDS[s.kind], s.end) for s in got[100].spans] == [(21, "phone", 29)]
    assert not got[101].spans and not got[102].spans and not got[103].spans and len(got[5].spans) == 1
    assert find_personal_data(docs.limit(0)).count() == 0


def test_context_finds_identifiers_without_a_digit(spark):
    # addresses and contexts made up for the test
    names = [a + b for a in "abcdefgh" for b in "klmno"]
    rows = [(i, f"please write to {n}@corp.example today") for i, n in enumerate(names)]
    rows += [(100, "please write to jane@localhost today"), (101, "please write to jane(at)corp(dot)example today")]
    rows += [(200 + i, f"it was sent by {n}@corp.example again") for i, n in enumerate(names[:10])]
    rows += [(300 + i, f"it was sent by {n}{n} again") for i, n in enumerate(names)]
    got = {r.doc_id: [(s.start, KINDS[s.kind], s.end) for s in r.spans]
           for r in find_personal_data(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert got[100] == [(16, "email", 30)] and got[101] == [(16, "email", 40)]
    assert all(len(got[i]) == 1 for i in range(40)) and not any(got[300 + i] for i in range(40))


def test_long_numbers_hold_no_address_and_stay_cheap():
    long = "1" * 500_000
    assert [m.span() for m in personal_data.IP.finditer(f"{long} 1.2.3.4")] == [(500_001, 500_008)]


def test_patterns_are_trusted_as_far_as_their_values(spark):
    rnd = random.Random(4)
    kinds = {v: rnd.choice([0, 0, 1, None, None]) for v in range(60)}
    links = sorted({(p, v) for p in range(12) for v in rnd.sample(range(5 * p, 60 if p > 8 else 5 * p + 8), 5)})
    seeds = {(p, k) for p, v in links if (k := kinds[v]) is not None}
    values = lambda p: [v for q, v in links if q == p]
    count = lambda p, k: sum(kinds[v] == k for v in values(p))
    trust = {(p, k): count(p, k) / (len(values(p)) + 1) for p, k in seeds}
    for _ in range(3):
        belief = {(v, k): 0.6 * max(trust.get((p, k), 0) for p, u in links if u == v) for v in kinds for k in (0, 1) if kinds[v] is None
                  and any(u == v for _, u in links)}
        trust = {(p, k): (count(p, k) + sum(belief[v, k] for v in values(p) if kinds[v] is None)) / (len(values(p)) + 1) for p, k in seeds}
    rows = spark.createDataFrame([(p, v, kinds[v]) for p, v in links], "pattern bigint, value bigint, kind int")
    got = {(r.pattern, r.kind): round(r.trust, 9) for r in trusted_patterns(rows, trust=0.6).collect()}
    assert got and got == {key: round(t, 9) for key, t in trust.items() if t >= 0.6}


def test_ordinary_phrases_are_not_followed(spark):
    # addresses made up for the test
    mail = lambda i: f"u{i}@corp.example"
    rows = [(i, f"it is {mail(i)} and it is word{i} and it is other{i} and") for i in range(30)]
    got = find_personal_data(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert all(len(r.spans) == 1 for r in got)
