"""Pseudonyms: every format, links between documents, and text that must not change.

All names, numbers and secrets here are made up for the tests.
"""

import re
from datetime import date

from pyspark.sql import functions as F

from wattline.llm import pseudonyms

CARD = "4111111111111111"
SAMPLES = {
    "card": f"pay {CARD} now",
    "spaced card": "pay 4111 1111 1111 1111 now",
    "phone": "call +1 (017) 555-7713 today",
    "address": "from 97.51.17.173 came",
    "social": "number 123-45-6789 given",
    "date": "born 1987-02-28.",
    "slashes": "born 28/02/1987.",
    "email": "write dé.34@mail7.example.com soon",
    "secret": 'my token = "04dbebab91ab85687d33eeaaf9ac699e1188f962" end',
}


def luhn(number):
    digits = [int(c) for c in number if c.isdigit()][::-1]
    return sum(digits[::2]) + sum(2 * d - 9 * (d > 4) for d in digits[1::2])


def test_each_format_survives_and_the_value_goes(texts):
    docs = texts(list(SAMPLES.values()))
    got = [r.text for r in pseudonyms.pseudonymised(docs, "k").orderBy("doc_id").collect()]
    for before, after, name in zip(SAMPLES.values(), got, SAMPLES):
        assert after != before, name
        assert after.split()[0] == before.split()[0] and after.split()[-1][-1] == before.split()[-1][-1]
        if name not in ("email", "secret", "address"):
            assert re.sub(r"\d", "9", after) == re.sub(r"\d", "9", before)
    assert luhn(got[0].split()[1]) % 10 == 0
    assert luhn(got[1]) % 10 == 0
    assert all(0 <= int(x) < 256 for x in got[3].split()[1].split("."))
    assert re.fullmatch(r'my token = "[0-9a-f]{40}" end', got[8])


def test_secrets_of_letters_alone_are_hidden(texts):
    docs = texts(["my password: correct-horse-battery-staple", "secret=abcdefghijklmnopqrst end"])
    got = [r.text for r in pseudonyms.pseudonymised(docs, "k").orderBy("doc_id").collect()]
    assert re.fullmatch("my password: [0-9a-f]{28}", got[0])
    assert re.fullmatch("secret=[0-9a-f]{20} end", got[1])


def test_numbers_in_other_groups_and_old_dates_are_replaced(texts):
    rows = ["+442079460958", "+44 20 7946 0958", "+15551234567", "+1 555 123 4567", "3782 822463 10005", "3782-822463-10005", "1875-03-04",
            "04/03/1875", "0001-01-01", "9999-12-31", "2150-06-07", "+49 (30) 1234-5678", "+47 21 02 28 00", "+354 555 1234", "+33.1.99.00.12.34"]
    got = [r.text for r in pseudonyms.pseudonymised(texts([f"see {t}, ok" for t in rows]), "k").orderBy("doc_id").collect()]
    for before, after in zip(rows, got):
        assert after != f"see {before}, ok"
        assert re.sub(r"\d", "9", after) == re.sub(r"\d", "9", f"see {before}, ok")
    digits = [re.sub(r"\D", "", t) for t in got]
    assert digits[0] == digits[1] and digits[2] == digits[3] and digits[4] == digits[5]
    assert digits[0][:2] == "44" and digits[2][0] == "1" and luhn(got[4]) % 10 == 0
    assert got[6][4:14].split("-") == got[7][4:14].split("/")[::-1]


def test_neighbours_of_a_phone_number_are_replaced_on_their_own(texts):
    others = ["97.51.17.173", "9.8.7.6", "123-45-6789", "1987-02-28", "28/02/1987", CARD, "4111 1111 1111 1111", "(017) 555-7713"]
    phones = ["+47 21 02 28 00", "+4721022800", "+1 (017) 555-7713"]
    docs = texts([*others, *phones, *(f"{p} {o}" for p in phones for o in others), "+97.51.17.173"])
    got = [r.text for r in pseudonyms.pseudonymised(docs, "k").orderBy("doc_id").collect()]
    n, m = len(others), len(others) + len(phones)
    assert got[m:-1] == [f"{p} {o}" for p in got[n:m] for o in got[:n]]
    assert got[-1] == "+" + got[0]


def test_dates_are_permuted_within_their_span():
    days = [start for start, _, _ in pseudonyms.SPANS] + [date.max.toordinal()]
    assert [a * b for _, a, b in pseudonyms.SPANS] == [y - x for x, y in zip(days, days[1:])]


def test_equal_values_stay_linked_and_others_apart(texts):
    docs = texts([f"a {CARD}", f"{CARD} b", "c 4012888888881881", f"spaced {CARD[:4]} {CARD[4:8]} {CARD[8:12]} {CARD[12:]}"])
    got = [re.sub(r"\D", "", r.text) for r in pseudonyms.pseudonymised(docs, "k").orderBy("doc_id").collect()]
    assert got[0] == got[1] == got[3] != got[2]


def test_other_text_does_not_change(spark, texts):
    rows = ["", None, "no data", "4111111111111112", "300.1.1.1", "1987-02-30", "1.2.3.4.5", "000-12-1234", "x@y", "12345", "token = short",
            "word " * 30000, "7" * 40000, "a" * 40000 + "@", "a.b-" * 20000]
    docs = texts(rows)
    got = pseudonyms.pseudonymised(docs)
    assert got.schema.names == docs.columns
    assert [tuple(r) for r in got.orderBy("doc_id").collect()] == [
        tuple(r) for r in docs.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")).orderBy("doc_id").collect()]
    assert pseudonyms.pseudonymised(docs.limit(0)).count() == 0


def test_the_network_permutes_all_values(spark):
    numbers = spark.range(1000)
    image = numbers.select(pseudonyms.permuted_digits(F.lpad(F.col("id").cast("string"), 3, "0"), "k", "x").alias("d"))
    assert {r.d for r in image.collect()} == {f"{i:03d}" for i in range(1000)}
