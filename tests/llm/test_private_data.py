"""Personal data against a plain Python search, and revealing terms on made-up texts."""

import re
from hashlib import sha256

from pyspark.sql import functions as F

from cinelake.llm import jobs, private_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed([int(d) for d in digits])):
        total += d if i % 2 == 0 else d * 2 - 9 * (d > 4)
    return total % 10 == 0


def plain_spans(text):
    out = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if kind == "ip" and any(int(p) > 255 for p in m[0].split(".")):
                continue
            if kind == "card" and not (16 <= len(digits) <= 19 and luhn(digits)):
                continue
            if kind == "phone" and not 8 <= len(digits) <= 15:
                continue
            out.append(f"{kind}:{m.start()}:{m.end()}")
    return out


# Invented addresses and numbers.
ODD = [
    None, "", "🙂 a@b.co, x@y", "a@b.c_d@e.f..@g.h", "1.2.3.4.5.6.7.8 999.1.1.1 0001.2.3.4 00000300.1.1.1", "4111 1111 1111 1111 x4111-1111-1111-1112",
    "+1 (743) 555-3824. +12 +1 2345678 9 0123 4567 89 and +44 20 7946 0958", "9" * 9_000, "a" * 9_000, "a@" * 9_000, "%%@a-.b.c-", "é@b.com é.x@b.com", "+1234567\n890 1.1.1.1",
    "x@y.z " * 2_000, "0" * 16, "5.5.5.5@a.b",
]


def test_patterns_equal_plain_search(spark):
    rows = [(i % 9, t, "clash") for i, t in enumerate(ODD)] + [(None, "a@b.co", None)] * 2
    found = private_data.find_private_data(spark.createDataFrame(rows, "doc_id long, text string, base string"))
    out = found.select("doc_id", private_data.span_list(F.col("base")).alias("s")).collect()
    assert sorted((r.doc_id or -1, r.s) for r in out) == sorted((i or -1, ",".join(plain_spans(t))) for i, t, _ in rows)


def test_tables(spark, data_root):
    for folder in ("sf0.01", "odd"):
        texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_root}/{folder}/documents.parquet").collect()}
        rows = jobs.private_data_spans(spark, f"{data_root}/{folder}").collect()
        assert len(rows) == len(texts)
        for r in rows:
            base = plain_spans(texts[r.doc_id])
            assert r.base_sha256 == sha256(",".join(base).encode()).hexdigest()
            assert r.n_phone == sum(s.startswith("phone") for s in base)


def test_revealing_terms(spark):
    """A rare name that stands beside one address is removed everywhere, also if all its texts are copies; common words and single sightings are not."""
    texts = [f"word{i} talk to Zorblatt, at zb@example.org for more about{i} it" for i in range(4)]
    texts += ["they saw\tZorblatt. today", "talk to it for more"] + ["talk to it for more at"] * 9 + ["ask Quix at q@example.org now"] * 5
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = private_data.find_private_data(df).join(df, "doc_id")
    clean = {r.doc_id: r.t for r in found.select("doc_id", private_data.redact(F.col("text"), F.concat("base", "terms")).alias("t")).collect()}
    assert clean[0] == "word0 talk to [term], at [email] for more about0 it"
    assert clean[4] == "they saw\t[term]. today" and clean[5] == texts[5]
    assert clean[len(texts) - 1] == "[term] [term] at [email] [term]"


def test_terms_with_digits_seen_twice(spark):
    """Made-up user names and customer numbers reveal an address from the second sighting on."""
    texts = [f"on{i} it came from kim_77 number 480213 by k@example.org then" for i in range(2)] + ["it came from then by number"] * 9 + ["is 480213 here"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [t.value for t in r.terms] for r in private_data.find_private_data(df).collect()}
    assert found[0] == found[1] == ["kim_77", "480213"] and found[11] == ["480213"] and found[2] == []


def test_empty_table(spark):
    assert private_data.find_private_data(spark.createDataFrame([], "doc_id long, text string")).isEmpty()
