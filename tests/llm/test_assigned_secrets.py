import hashlib
import random
import re

import pytest

from linkstats.llm import assigned_secrets as secrets
from tests.llm.rows import DOCUMENTS, documents

# made-up secrets, all of them
FOUND = [
    ("AWS_SECRET_ACCESS_KEY=wJalr7UtnFEMI", ["wJalr7UtnFEMI"]),
    ('db_password: str = "hunter2 xY!"', ["hunter2 xY!"]),
    ('var pwd string = "aB3$dkfj"', ["aB3$dkfj"]),
    ('{"dbPassword": "p@ss,word1", "n": 3}', ["p@ss,word1"]),
    ("open postgres://joe:pa55w0rd!@db/x", ["pa55w0rd!"]),
    ("<password> h4ckm3now! </password>", ["h4ckm3now!"]),
    ("--passphrase S3cr?t99x now", ["S3cr?t99x"]),
    ('config["db"]["passphrase"] = "a b1!c2d3"', ["a b1!c2d3"]),
    ('- name: DB_PASSWORD\n  value: "k8s#secret1"', ["k8s#secret1"]),
    ("passwd = 'ab' + 'cd!ef9'", ["ab", "cd!ef9"]),
    # constants are followed to a sensitive name
    ('X = "s3cr3tValue!"\nAPI = X\nclient_secret = API', ["s3cr3tValue!"]),
    ('secret_a = b = "x9!kkkkkk22"', ["x9!kkkkkk22"]),
    # harmless names, placeholders, references and prose
    ("max_tokens = 4096000", []), ('public_key_file = "/etc/k3y.pem"', []), ("auth_token: ${TOKEN_VALUE}", []),
    ('pass_phrase = read("DB1!x")', []), ("The key: nothing here. Note: see below", []), ('X = "s3cr3tValue!"\nlabel = X', []), ("", []),
]


@pytest.mark.parametrize("text, values", FOUND)
def test_literals_of_sensitive_names(text, values):
    assert [text[s.start : s.end] for s in secrets.secrets_in(text) if s.kind == "literal"] == values


def plain_spans(text):
    """The fixed kinds by their plain patterns, one scan each."""
    kinds = (
        ("assign", r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 6),
        ("access", r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
        ("hex", r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
    )
    found = [(m.start(), k, m.end(), kind) for k, (kind, pattern, fits) in enumerate(kinds) for m in re.finditer(pattern, text) if fits(m)]
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found))


def test_fixed_spans_equal_the_plain_patterns():
    draw = random.Random(3)
    parts = ["token", "API_key", "apikey", "secret", "ſecret", "PassWord", "AKIA", "A1B2" * 4, "abc123" * 4, "abcde", "é", '"', "'", " ", "  ", ":", "=", "==", "\n", "x"]
    for _ in range(20000):
        text = "".join(draw.choices(parts, k=12))
        assert ",".join(f"{s.kind}:{s.start}:{s.end}" for s in secrets.secrets_in(text) if s.kind != "literal") == plain_spans(text), text


def test_table(spark, scratch):
    texts = ['😀 token = "0641917ea4e9feb9cda83477b57ac2"', "AKIA" + "B7" * 8, None, "", "x" * 2_000_000 + " password=abc1234 ", 'pwd = "aB3$dkfj"']
    rows = [*documents(spark, texts).collect(), *documents(spark, texts[:1]).collect(), (None, texts[0], "x", "y", "z")]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{scratch}/documents.parquet")
    found = secrets.secrets_of_documents(spark, scratch).collect()
    assert sorted(str(r["doc_id"]) for r in found) == sorted(["0", "0", "None", "1", "2", "3", "4", "5"])
    by_id = {r["doc_id"]: r for r in found}
    for i, text in enumerate(texts):
        fixed = plain_spans(text or "")
        assert by_id[i]["base_sha256"] == hashlib.sha256(fixed.encode()).hexdigest()
        assert by_id[i]["spans"] == (fixed or ("literal:7:15" if i == 5 else ""))
        assert [by_id[i][f"n_{k}"] for k in secrets.FIXED_KINDS] == [fixed.count(k) for k in secrets.FIXED_KINDS]
    assert secrets.find_secrets(spark.createDataFrame([], DOCUMENTS)).count() == 0
