import re
from datetime import date, timedelta

import pytest

from tabspark.llm.personal_data import KEY_CONF, KINDS, document_pseudonyms, permute, pseudonymise, replace_personal_data, session_key

KEY = b"key of this test"

# All values below are made up for the test.
VALUES = {
    "email": ["ann.b7@mail.example.com", "x@example.org"],
    "iban": ["GB82 WEST 1234 5698 7654 32", "DE89370400440532013000"],
    "date": ["1987-05-23", "23.05.1987", "05/23/1987"],
    "ip": ["10.1.200.7"],
    "ssn": ["123-45-6789"],
    "card": ["4111 1111 1111 1111", "4111111111111111", "4111-1111-1111-1111"],
    "phone": ["+1 (583) 555-8469", "+49 30 1234567", "(583) 555-8469"],
}


def shape(value):
    """The value with every digit and letter replaced by one of its kind."""
    return re.sub(r"[A-Z]", "A", re.sub(r"[a-z]", "a", re.sub(r"\d", "9", value)))


def test_permutation_covers_its_range():
    for size in (1, 2, 10, 97, 1000):
        assert sorted(permute(i, size, KEY) for i in range(size)) == list(range(size))


def test_every_kind_changes_within_its_format():
    for kind, values in VALUES.items():
        for value in values:
            new, counts = pseudonymise(f"é {value}, end", KEY)
            assert counts == {kind: 1}, (value, counts)
            inner = new[2:-5]
            assert inner != value and new.startswith("é ") and new.endswith(", end")
            if kind != "ip":
                assert shape(inner) == shape(value)
            assert pseudonymise(inner, KEY)[1] == {kind: 1}


def test_equal_values_stay_linked_and_differ_by_key():
    digits = {re.sub(r"\D", "", pseudonymise(v, KEY)[0]) for v in VALUES["card"]}
    assert len(digits) == 1
    a, b = (pseudonymise("mail ann@example.org or ann@example.org.", k)[0] for k in (KEY, b"another"))
    assert a != b and len(set(re.findall(r"\S+@example", a))) == 1


def test_invalid_values_and_other_text_stay():
    for text in ("4111111111111112", "2023-02-30", "999.1.1.1", "e3b3ed3cc8548923d6", "version 1.2.3", "12 apples, 7 pears", "", None, "no digits", "GB00 WEST 1234 5698 7654 32"):
        assert pseudonymise(text, KEY) == (text, {})


def test_values_beside_other_numbers_are_found():
    # Made-up values: cards with expiry dates, security codes and other numbers around them.
    for card in ("4111 1111 1111 1111", "5500-0000-0000-0004", "3782 822463 10005"):
        new = pseudonymise(card, KEY)[0]
        for text in ("{} 12/27", "{} 12 27", "{} 123", "{} 737", "12/27 {}", "{}-123", "AB12 {}", "{} 12/27 123"):
            if len(re.sub(r"\D", "", card)) == 16 or text in ("{} 12/27", "{} 123"):
                assert pseudonymise(text.format(card), KEY) == (text.format(new), {"card": 1}), (text, card)
    two = pseudonymise("555 123 4567 4111 1111 1111 1111", KEY)
    assert two[1] == {"phone": 1, "card": 1} and two[0].endswith(pseudonymise("4111 1111 1111 1111", KEY)[0])
    assert pseudonymise("BE68 5390 0754 7034 PAID", KEY) == (pseudonymise("BE68 5390 0754 7034", KEY)[0] + " PAID", {"iban": 1})


def test_dates_stay_linked_across_notations_and_apart_from_each_other():
    days = [date(1987, 1, 1) + timedelta(days=i) for i in range(400)]
    for notations in (("%Y-%m-%d", "%d.%m.%Y", "%d/%m/%Y"), ("%Y-%m-%d", "%m/%d/%Y")):
        for day in days:
            if day.day > 12:
                new = [pseudonymise(day.strftime(n), KEY)[0] for n in notations]
                assert len({re.sub(r"\D", "", n) for n in new}) > 1
                year, month, number = new[0].split("-")
                assert new == [n.replace("%Y", year).replace("%m", month).replace("%d", number) for n in notations]
    slashed = {d.strftime(n) for d in days for n in ("%d/%m/%Y", "%m/%d/%Y")}
    assert len({pseudonymise(s, KEY)[0] for s in slashed}) == len(slashed)
    new, counts = pseudonymise("born 1987-05-23T10:00", KEY)
    assert counts == {"date": 1} and new == f"born {pseudonymise('1987-05-23', KEY)[0]}T10:00"


def test_telephone_numbers_by_country_script_and_in_lists():
    # Made-up numbers.
    same = [pseudonymise(v, KEY)[0] for v in ("+49 30 1234567", "+49301234567", "+49 (30) 123-4567")]
    assert len({re.sub(r"\D", "", v) for v in same}) == 1 and all(v.startswith("+49") for v in same)
    assert pseudonymise("+353 20 912 3456", KEY)[0].startswith("+353 ")
    eastern = str.maketrans("0123456789", "٠١٢٣٤٥٦٧٨٩")
    new, counts = pseudonymise("+49 30 1234567".translate(eastern), KEY)
    assert counts == {"phone": 1} and new == same[0].translate(eastern)
    for text in ("pages 100 200 300 400", "100 200 300 400 500 600", "in 2019 2020 2021"):
        assert pseudonymise(text, KEY) == (text, {})
    assert pseudonymise("call 612 345 678 now", KEY)[1] == {"phone": 1}


def test_a_session_without_a_key_gets_a_random_one(spark):
    before = spark.conf.get(KEY_CONF, None)
    try:
        spark.conf.unset(KEY_CONF)
        with pytest.warns(UserWarning, match=KEY_CONF):
            key = session_key(spark)
        assert len(key) == 64 and session_key(spark) == key
        spark.conf.set(KEY_CONF, "own")
        assert session_key(spark) == "own"
    finally:
        spark.conf.set(KEY_CONF, before) if before else spark.conf.unset(KEY_CONF)


def test_rows_and_columns_stay(spark):
    rows = [(1, "call +1 (583) 555-8469", 22, "a"), (1, "call +1 (583) 555-8469", 22, "a"), (None, None, None, None), (2, "", 0, "b"), (3, "x " * 50000, 100000, "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, changed string")
    got = replace_personal_data(docs, "k")
    assert got.columns == docs.columns and got.dtypes == docs.dtypes
    got, want = (sorted(map(tuple, table), key=lambda r: str((r[0], r[3]))) for table in (got.collect(), rows))
    assert [(g[0], g[2], g[3]) for g in got] == [(w[0], w[2], w[3]) for w in want]
    assert [g[1] != w[1] for g, w in zip(got, want, strict=True)] == [w[0] == 1 for w in want]
    assert replace_personal_data(docs.limit(0), "k").count() == 0


def test_table_holds_no_old_value(spark, small):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    rows = document_pseudonyms(spark, small).collect()
    assert len(rows) == len(texts)
    for r in rows:
        old = texts[r.doc_id]
        found = re.findall(r"\S+@\S+\.com|\+1 \(\d{3}\) \d{3}-\d{4}|(?<!\S)\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}(?!\S)", old)
        assert not any(value in r.text for value in found)
        assert (r.text == old) == (sum(r[f"n_{k}"] for k in KINDS) == 0)
