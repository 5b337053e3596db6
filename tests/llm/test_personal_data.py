import hashlib
import random
import re

from feedsmith.llm import personal_data as pd

# All addresses and numbers here are made up for the test.
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = 0
    for k, c in enumerate(reversed(digits)):
        total += int(c) if k % 2 == 0 else sum(divmod(2 * int(c), 10))
    return total % 10 == 0


def valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    return {
        "email": True,
        "ip": kind == "ip" and all(int(p) <= 255 for p in value.split(".")),
        "card": 14 <= len(digits) <= 19 and luhn(digits),
        "phone": 10 <= len(digits) <= 15,
    }[kind]


def plain_spans(text):
    found = [(m.start(), rank, m.end(), kind) for rank, (kind, p) in enumerate(PLAIN.items()) for m in re.finditer(p, text or "") if valid(kind, m[0])]
    return [f"{k}:{a}:{b}" for a, _, b, k in sorted(found)]


def card(rng):
    while True:
        digits = "".join(rng.choice("0123456789") for _ in range(16))
        if luhn(digits):
            return digits


def texts():
    rng = random.Random(4)
    atoms = ["a@b.com", "x_", "@", ".", "-", " ", "é", "😀", "+1 (017) 555-7713", "+", "10.0.0.1", "300.1.2.3", "1.2.3.4.5.6.7.8", "007.08.255.256",
             "4111 1111 1111 1111", "4111111111111111", "12", "3", "\n", "mail", "%", "a@b", "--", "()", "0000", "  "]
    out = [None, "", "plain words", "a@b.com_x@y.org", "a@b.c.d.@e.f", "x" * 900, "1" * 900, "a." * 300 + "@b.c", "1.2.3.4 " * 300]
    return out + ["".join(rng.choice(atoms) for _ in range(rng.randrange(25))) for _ in range(400)]


def test_formats_match_plain_patterns(spark):
    rows = [(k, t, "clash") for k, t in enumerate(texts())] + [(0, "twice a@b.com", None), (None, "no id 1.2.3.4", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, place string").repartition(8)
    got = sorted((str(r.doc_id), r.base_sha256, r.n_email, r.n_ip, r.n_card, r.n_phone) for r in pd.personal_data_spans(df).collect())
    want = []
    for doc, text, _ in rows:
        spans = plain_spans(text)
        want.append((str(doc), hashlib.sha256(",".join(spans).encode()).hexdigest(), *(sum(s.startswith(k) for s in spans) for k in PLAIN)))
    assert got == sorted(want)


def test_time_follows_the_length_of_a_text(spark):
    rows = [(1, "x" * 2_000_000), (2, "1" * 2_000_000), (3, "a." * 500_000 + "@b.c"), (4, "1.2.3.4 " * 20_000), (5, "1 - " * 300_000 + "+1" * 300_000)]
    found = pd.personal_data_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_email, r.n_ip, r.n_card, r.n_phone) for r in found} == {
        1: (0, 0, 0, 0), 2: (0, 0, 0, 0), 3: (1, 0, 0, 0), 4: (0, 20_000, 0, 0), 5: (0, 0, 0, 0)}


def test_contexts_reveal_unseen_identifiers(spark):
    rng = random.Random(6)
    rows = [(k, f"words before {card(rng)} and after, version 3.11.2b or 20240101x") for k in range(60)]
    first, second = card(rng), card(rng)
    rows.append((100, f"two numbers {first} {second} stand together"))  # too many digits for one card
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in pd.personal_data_spans(df).collect()}
    assert found[100].n_card == 0
    assert found[100].spans == "card:12:28,card:29:45"
    assert all(found[k].spans.count(":") == 2 for k in range(60))


def test_word_before_reveals_numbers_of_new_shapes(spark):
    rng = random.Random(7)
    digits = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    rows = [(k, f"Please call +1 (555) {digits(3)}-{digits(4)} today") for k in range(100)]
    national = [f"555-{digits(3)}-{digits(4)}" for _ in range(10)] + [f"(030) {digits(4)} {digits(3)}" for _ in range(10)]
    rows += [(200 + k, f"or call {n}, on weekdays") for k, n in enumerate(national)]
    others = ["call 2024-05-17 a date", "call 17.05.2024", "release 3.11.20457 of it", "call v2.10.3000b", "order 555-123-4567", "call 12345"]
    rows += [(300 + k, t) for k, t in enumerate(others)]
    found = {r.doc_id: r.spans for r in pd.personal_data_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [found[200 + k] for k in range(20)] == [f"phone:8:{8 + len(n)}" for n in national]
    assert all(found[300 + k] == "" for k in range(len(others)))


def test_redaction(spark):
    rows = [(1, "mail é a@b.com, call +1 (017) 555-7713.", 5), (2, None, None), (3, "nothing 12 here", 15), (3, "nothing 12 here", 15), (4, "", 0), (5, "at 10.0.0.1 not 300.0.0.1", 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    clean = pd.redact_personal_data(df)
    assert clean.columns == df.columns
    assert sorted(map(tuple, clean.collect())) == [
        (1, "mail é <EMAIL>, call <PHONE>.", 29), (2, None, None), (3, "nothing 12 here", 15), (3, "nothing 12 here", 15), (4, "", 0), (5, "at <IP> not 300.0.0.1", 21)]


def test_overlapping_spans_are_replaced_as_one(spark):
    rows = [(1, "call +49.30.12.34.56.78 or"), (2, "+1.202.55.13.4567"), (3, "a@1.2.3.4 b"), (4, "é" * 2500 + " 1.2.3.4 " + "😀" * 999 + "x@y.org" + "z " * 700), (5, "1.2.3.4 " * 20_000)]
    clean = {r.doc_id: r.text for r in pd.redact_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert clean[1] == "call <PHONE> or" and clean[2] == "<PHONE>" and clean[3] == "<EMAIL> b"
    assert clean[4] == "é" * 2500 + " <IP> " + "😀" * 999 + "<EMAIL> " + "z " * 699 and clean[5] == "<IP> " * 20_000


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert pd.personal_data_spans(df).count() == 0
    assert pd.redact_personal_data(df).count() == 0
