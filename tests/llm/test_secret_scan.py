"""Secrets in made-up source code and configuration. No credential here is real."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from pitchside.llm import secret_scan

from .conftest import ODD_TEXTS


def _found(text):
    return [(kind, text[start:end]) for kind, start, end, _ in secret_scan.find_secrets(text)]


def test_fixed_shapes():
    assert _found("Api_Key: 'abc123' and é PASSWORD=abc") == [("assign", "Api_Key: 'abc123")]
    key = "AKIA" + "MADEUP0123456789"
    assert _found(f"{key} {key[:-1]} xx{key}YZ") == [("access", key), ("access", key + "YZ")]
    assert _found("g" + "0a1b" * 6 + "g" + "0a1b" * 5) == [("hex", "0a1b" * 6)]
    assert _found("token=abc:token=abcdefgh") == [("assign", "token=abcdefgh")]


def test_literals_are_followed_to_sensitive_names():
    code = 'first = "Zx81-Qwerty-Plm7"\nsecond = first\ndb.credentials = second\ncolour = "Zx81-Other-Plm77"\n'
    assert _found(code) == [("literal", "Zx81-Qwerty-Plm7")]
    assert _found('{"client_credentials": "n0t-A-real-0ne-99", "credentials_path": "n0t-A-real-0ne-98"}') == [("literal", "n0t-A-real-0ne-99")]


def test_long_values_wide_blanks_and_types():
    made_up = "n0t-A-real-0ne-99"
    long = "MadeUp0123+/" * 140
    assert _found(f'private_key = "{long}"') == _found(f"private_key: {long}\n") == [("literal", long)]
    for code in (f'db_credentials{" " * 20}= "{made_up}"', f'db_credentials ={" " * 20}"{made_up}"', f'db_credentials\t:{" " * 90}{made_up}',
                 f'db_credentials: str = "{made_up}"', f'db_credentials: dict[str, str] | None = "{made_up}"',
                 f'const DB_CREDENTIALS: &\'static str = "{made_up}";', f'db_credentials{" " * 90}= "{made_up}"'):
        assert _found(code) == [("literal", made_up)], code
    assert _found(f'colour: str = "{made_up}"\ndef connect(credentials: str): ...') == []


def test_quotes_inside_literals():
    """Values made up for the test."""
    assert _found("""credentials = "n0t-A-r'eal-0ne-99"\n""") == [("literal", "n0t-A-r'eal-0ne-99")]
    assert _found(r"""credentials = "n0t-A-r\"eal-0ne-99";""") == [("literal", r"n0t-A-r\"eal-0ne-99")]


def test_literals_inside_fixed_shapes_are_not_repeated():
    text = "".join(f'auth_token = "Made-Up-{i:05}-Zx"\ndb.credentials = "Made-Up-{i:05}-Qy"\n' for i in range(4000))
    spans = secret_scan.find_secrets(text)
    assert [k for k, *_ in spans] == ["assign", "literal"] * 4000


def test_prose_and_placeholders_are_left_alone():
    for text in ("The key: patience. Note: auth = good manners.", "credentials = changeme", "auth_token_count = 1234567890",
                 "He said: the password is long forgotten.", "private_key_path: /etc/keys/Server-0123.pem"):
        assert _found(text) == []


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(["token", "=", ":", '"', "'", " ", "AKIA", "0123456789abcdef", "abcdef", "XYZ0123456789", "é", "\n", "ſecret", "apiKey"]), max_size=30).map("".join))
def test_fixed_shapes_by_their_definition(text):
    """Matches of the open patterns, of which the short ones are dropped afterwards."""
    import re
    expected = [("access", m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    expected += [("hex", m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    expected += [("assign", m.span()) for m in secret_scan.ASSIGN.finditer(text) if len(m[2]) >= 6]
    got = [(k, (a, b)) for k, a, b, _ in secret_scan.find_secrets(text) if k != "literal"]
    assert sorted(got) == sorted(expected)


def test_odd_rows(odd_docs, no_docs):
    rows = secret_scan.scan(odd_docs).collect()
    assert len(rows) == len(ODD_TEXTS) and not any(r.secrets for r in rows)
    assert secret_scan.scan(no_docs).count() == 0
