"""Secrets here are made up for the tests."""

import re
import zlib

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from releval.llm.secrets import BASE62, SecretScanner, find_secrets, redacted, span_list

PLAIN = [
    ("assign", re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 1, 12),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile("[0-9a-f]+"), 0, 16),
]


def plain_search(text):
    found = [(m.start(), i, name, m.end()) for i, (name, pattern, group, least) in enumerate(PLAIN) for m in pattern.finditer(text) if len(m[group]) >= least]
    return [(name, a, b) for a, _, name, b in sorted(found)]


PIECES = st.sampled_from(["password", "TOKEN", "api_key", "apikey", "=", ": ", '"', "AKIA", "ABCDEFGH12345678", "0123456789abcdef", "é", "ſecret", "\n", " ", "tokentoken=", "x" * 12])


@settings(max_examples=300, deadline=None)
@given(st.lists(PIECES, max_size=12).map("".join))
def test_same_spans_as_searching_the_whole_text(text):
    assert SecretScanner()(text) == plain_search(text)


def token(prefix, body, valid=True):
    value, digits = zlib.crc32(body.encode()) + (not valid), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = chr(BASE62[digit]) + digits
    return prefix + body + digits


def test_checksum_decides_on_tokens():
    body = "Az" * 15
    assert SecretScanner()("é " + token("ghp_", body)) == [("github", 2, 42)]
    assert SecretScanner()(token("ghp_", body, valid=False)) == []
    assert SecretScanner()(token("npm_", body)) == [("npm", 0, 40)]


def test_columns_for_null_empty_and_long_texts(spark):
    long = "word " * 200_000 + "passwd=abcdefabcdef1234"
    rows = [(1, None, "a"), (2, "", "b"), (3, long, "c"), (3, long, "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, secrets string")
    found = find_secrets(docs).select("doc_id", span_list(F.col("secrets")), redacted("text")).collect()
    spans = "assign:1000000:1000023,hex:1000007:1000023"
    assert [tuple(r)[:2] for r in found] == [(1, ""), (2, ""), (3, spans), (3, spans)]
    assert found[0][2] is None and found[2][2].endswith("word [assign]")
    assert find_secrets(docs.limit(0)).count() == 0
