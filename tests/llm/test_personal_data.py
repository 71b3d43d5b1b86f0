import hashlib
import re

import pytest

from linkstats.llm import personal_data as pd_
from tests.llm.rows import DOCUMENTS, documents

# made-up personal data
TEXTS = [
    "mail a.b@x-y.example.org_c@d.ef or x@y, then @z.com and a@b.c%d@e.f",
    "hosts 10.0.0.1 999.1.1.1 1.2.3.4.5.6.7.8.9 1..2.3.4 256.1.1.1",
    "cards 4111 1111 1111 1111, 4111-1111-1111-1112 and 4111111111111111",
    "call +1 (375) 555-4393 or +12 3 or ++49 30 1234567-",
    "", "a" * 5000 + "@" + "b" * 5000 + ".example", "1 2 3 4", "é😀 a@b.cd 10.0.0.1",
    "password=e3b3ed3cc8548923d6 and token = \"0641917ea4e9feb9cda83477b57ac2\"",
]


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def plain_spans(text):
    """The fixed kinds by their plain patterns, one scan each."""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    kinds = (
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    )
    found = [(m.start(), k, m.end(), kind) for k, (kind, pattern, fits) in enumerate(kinds) for m in re.finditer(pattern, text) if fits(m)]
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found))


@pytest.mark.parametrize("text", TEXTS)
def test_fixed_spans_equal_the_plain_patterns(text):
    assert pd_.joined(pd_.fixed_spans(text)) == plain_spans(text)


def test_every_value_of_a_run_is_judged():
    # made-up secrets
    long = "9f8aB7" * 50
    texts = {
        'token="QWxhZGRpbjpvcGVuIHNlc2FtZQ1==" set': ["QWxhZGRpbjpvcGVuIHNlc2FtZQ1=="],
        "see http://a.example/x7?api_key=9f8a7b6c5d4e3f2a&lang=en now": ["http://a.example/x7", "9f8a7b6c5d4e3f2a", "en"],
        '{"id":7,"key":"' + long + '","b":[1]}': ["7", long, "1"],
        "token = 'ab12' " + long: ["ab12", long],
        "at 00:1A:2b:3C:4D:5E": ["00:1A:2b:3C:4D:5E"],
    }
    for text, values in texts.items():
        found = [text[start:end] for start, end, _ in pd_.candidates(text, [])]
        assert [v for v in values if v not in found] == [], found
    assert [s[5] for _, _, s in pd_.candidates("?lang=e1&api_key=9f8a7b6c5d4e", [])] == ["-", "1"]
    assert [s[5:8:2] for _, _, s in pd_.candidates("password= 9f8a7b6c5d4e", [])] == ["11"]


def test_secrets_with_padding_and_in_queries_are_reported(spark):
    # made-up secrets
    secrets = [hashlib.sha256(str(i).encode()).hexdigest()[:24] for i in range(60)]
    forms = ['token="{}=="', "http://a.example/?api_key={}&lang=en", '{{"id":7,"token":"{}","more":"' + "x" * 200 + '"}}']
    texts = [f"On page {i} of 12 we saw " + forms[i % 3].format(s) for i, s in enumerate(secrets)]
    for row in pd_.find_personal_data(documents(spark, texts)).collect():
        text = texts[row["doc_id"]]
        assert any(secrets[row["doc_id"]] in text[s["start"] : s["end"]] for s in row["spans"]), text


def test_adjacent_card_numbers_are_both_reported(spark):
    # made-up numbers with valid check digits
    cards = ["4111111111111111", "5500 0000 0000 0004", "6011-0000-0000-0004", "4012888888881881"]
    texts = [f"On page {i} of 12 they paid with {cards[i % 4]} {cards[(i + 1) % 4]} and left" for i in range(40)]
    for row in pd_.find_personal_data(documents(spark, texts)).collect():
        text, i = texts[row["doc_id"]], row["doc_id"]
        assert row["n_card"] == 0 and {cards[i % 4], cards[(i + 1) % 4]} == {text[s["start"] : s["end"]] for s in row["spans"]}
    assert "4111" not in pd_.mask_personal_data(documents(spark, texts)).first()["text"]


def test_null_and_repeated_rows(spark):
    rows = pd_.find_personal_data(documents(spark, [*TEXTS, None, TEXTS[0]])).orderBy("doc_id").collect()
    assert [r["base_sha256"] for r in rows] == [hashlib.sha256(plain_spans(t or "").encode()).hexdigest() for t in [*TEXTS, None, TEXTS[0]]]
    assert rows[len(TEXTS)]["spans"] == []


def test_masking_keeps_columns_and_nulls(spark):
    rows = pd_.mask_personal_data(documents(spark, ["write to a@b.cd now", None, ""])).orderBy("doc_id").collect()
    assert [r["text"] for r in rows] == ["write to [email] now", None, ""]
    assert rows[0]["score"] == "x"


def test_empty_table(spark):
    assert pd_.find_personal_data(spark.createDataFrame([], DOCUMENTS)).count() == 0
