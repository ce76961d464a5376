import hashlib

from lakeloom.llm.credentials import candidates, find_secrets


def docs_with_keys(spark):
    # keys made up for the test
    rows, hexed = [], lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    for i in range(60):
        rows.append((i, f"the river is wide password={hexed(i)[:18]} and long", "a", "x"))
        rows.append((i + 100, f"order number 4000{10 ** 11 + i * 7919} was sent", "b", "x"))
    rows += [(900, f'my secret = "{hexed("z")}" here', "c", "x"), (901, None, None, "x"), (902, "", "a", "x"),
             (903, "extraordinarily long words without numbers", "a", "x"), (904, "see 2001-01-01-00000001", None, "x")]
    return spark.createDataFrame(rows, "doc_id int, text string, path string, length string")


def test_forest_tells_keys_from_numbers(spark):
    docs = docs_with_keys(spark)
    got = {r.doc_id: r for r in find_secrets(docs).collect()}
    assert all(got[i].is_secret and not got[i + 100].is_secret for i in range(60))
    assert got[900].is_secret and not got[904].is_secret and not {901, 902, 903} & got.keys()
    assert got[3].candidate == hashlib.sha1(b"3").hexdigest()[:18]


def test_odd_inputs(spark):
    docs = docs_with_keys(spark)
    assert find_secrets(docs.limit(0)).count() == 0
    same = docs.where("doc_id = 900")
    assert [r.secret_score for r in find_secrets(same.union(same)).collect()] == [1.0, 1.0]


def test_every_key_of_a_token_is_a_candidate(spark):
    # keys made up for the test
    keys = [hashlib.sha1(str(i).encode()).hexdigest() for i in range(300)]
    texts = [f'see {{"id":"order-20240101-0001","token":"{keys[0]}"}} there', ",".join(keys), f"{keys[1]} {keys[2]}"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, path string")
    got = [[r for r in candidates(docs).collect() if r.doc_id == i] for i in range(3)]
    assert [(r.candidate, r.before, r.after, r.assigned) for r in got[0]] == [
        ("order-20240101-0001", "id", "token", 0.0), (keys[0], "token", "there", 1.0)]
    assert [r.candidate for r in got[1]] == keys and got[1][5].before == keys[4] and got[1][5].after == keys[6]
    assert [(r.candidate, r.word) for r in got[2]] == [(keys[1], 0), (keys[2], 1)]


def test_every_assigned_value_is_a_candidate(spark):
    # passwords and keys made up for the test
    cases = {
        "so password=CorrectHorseBatteryStaple is": ["CorrectHorseBatteryStaple"], 'password = "Tr0ub4dor"': ["Tr0ub4dor"],
        "password=p@ssW0rd!2024x": ["p@ssW0rd!2024x"], 'a Secret: "correct horse battery", yes': ["correct horse battery"],
        "/in?token=a1&secret=b2&x=3": ["a1", "b2"], '{"passwd":"it\'s","n":1}': ["it's"], "(password: hunter2).": ["hunter2"],
        "password=$ab!0123456789abcdef": ["$ab!0123456789abcdef", "0123456789abcdef"], 'password=""': [], "no password here": [],
        r'{\"token\":\"xy\"}': ["xy"], "token = 0123456789abcdef,": ["0123456789abcdef"]}
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(cases)], "doc_id int, text string, path string")
    rows = candidates(docs).collect()
    got = {t: sorted(r.candidate for r in rows if r.doc_id == i) for i, t in enumerate(cases)}
    assert got == {t: sorted(c) for t, c in cases.items()}
    assert all(r.assigned for r in rows if r.candidate != "0123456789abcdef")
