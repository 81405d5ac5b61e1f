"""Find secrets in texts: known shapes, and literals assigned to sensitive names.

Texts are lexed for assignments as source code and configuration files write
them (``name = "literal"``, ``"name": "literal"``, ``name: literal``,
``name := other_name``, ``name: type = "literal"``). Literals are remembered by name, so that a literal which
reaches a sensitive name through other names is found where it stands. A literal
counts when its target's name and its own look score high enough together.
Fixed shapes (assignments to a few well-known names, access keys, long
hexadecimal runs) are always reported.

Null texts count as empty. Positions count code points; ends are exclusive.
"""

from __future__ import annotations

import re
import string
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.llm.columns import as_texts

#: The order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "literal")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

SEPARATOR = re.compile(r"[=:]")
NAME_CHARACTERS = string.ascii_letters + string.digits + "_.-"
#: What may stand between a colon and the value of a declaration: ``str =``, ``dict[str, str] | None =``, ``&'static str =``.
TYPE = re.compile(r"""[ \t]*+(?:&(?:'\w++[ \t]++)?)?[A-Za-z_][\w.]*+(?>[\[<][^=:;\n]*[\]>])?\??+(?:[ \t]*+\|[ \t]*+[A-Za-z_][\w.]*+)*+[ \t]*+=(?!=)""")
#: What stands behind a separator: a quoted literal, or a bare word to the end of its line or statement. Nothing is
#: tried twice, so that values and blanks can have any length.
VALUE = re.compile(r"""[=:>]{0,2}+[ \t]*+(?:(["'`])(?P<quoted>(?:\\.|(?!\1)[^\\\n])++)\1|(?P<bare>[A-Za-z0-9_+/.\-]++=*+)[ \t]*+(?=[;,)}\r\n]|$))""")
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[0-9]+")
#: How strongly the words of a name say that its value is secret.
SENSITIVE = {"password": 1.0, "passwd": 1.0, "pwd": 0.9, "passphrase": 1.0, "secret": 1.0, "credential": 0.9,
             "credentials": 0.9, "token": 0.8, "apikey": 1.0, "key": 0.4, "auth": 0.5, "api": 0.3, "private": 0.4,
             "access": 0.3, "signing": 0.4, "encryption": 0.4, "bearer": 0.7}
#: Words by which a name says that its value is about a secret but isn't one.
HARMLESS = {"public", "id", "name", "path", "file", "url", "length", "type", "count", "limit", "max", "min", "hash", "field"}
PLACEHOLDER = re.compile(r"(?i)^(?:x+|\*+|\.+|changeme|change_me|example|placeholder|password|secret|token|none|null|true|false|todo|your.*|.*example.*)$")
MIN_SCORE = 0.6


def name_score(name: str) -> float:
    """How likely a name's value is secret, from 0 to 1."""
    parts = [p.lower() for p in NAME_PARTS.findall(name)]
    return 0.0 if HARMLESS & set(parts) else min(1.0, sum(SENSITIVE.get(p, 0.0) for p in parts))


def literal_score(value: str) -> float:
    """How much a literal looks like a secret, from 0 to 1."""
    if len(value) < 8 or " " in value or PLACEHOLDER.match(value):
        return 0.0
    kinds = sum(any(test(c) for c in value) for test in (str.islower, str.isupper, str.isdigit, lambda c: not c.isalnum()))
    variety = len(set(value)) / min(len(value), 16)
    return min(1.0, 0.35 + 0.25 * (kinds - 1) + 0.2 * (len(value) >= 16)) * min(1.0, variety * 1.5)


def target_name(before: str) -> str:
    """The name that ends what stands before a separator, maybe quoted, maybe with its owner in front; or nothing."""
    before = before.rstrip(" \t").removesuffix("]")
    if before.endswith(("'", '"')):
        before = before[:-1]
    return before[len(before.rstrip(NAME_CHARACTERS)):].lstrip(string.digits + ".-")


def assigned_literals(text: str) -> list[tuple[int, int, float]]:
    """(start, end, score) of each literal that reaches a sensitive name, itself or through other names."""
    literals: dict[str, tuple[int, int, str]] = {}
    found: dict[tuple[int, int], float] = {}
    last = 0
    for separator in SEPARATOR.finditer(text):
        at = separator.start()
        if at < last:  # the one behind a type
            continue
        name, last = target_name(text[last:at]), at + 1
        if not name:
            continue
        if text[at] == ":" and (declared := TYPE.match(text, last)):
            last = declared.end()
        value = VALUE.match(text, last)
        if not value:
            continue
        if value["quoted"] is not None:
            literal = value.start("quoted"), value.end("quoted"), value["quoted"]
        else:  # another name stands for what it was given
            literal = literals.get(value["bare"], (value.start("bare"), value.end("bare"), value["bare"]))
        literals[name] = literal
        start, end, content = literal
        if (score := name_score(name) and name_score(name) * literal_score(content)) >= MIN_SCORE:
            found[start, end] = max(score, found.get((start, end), 0.0))
    return [(start, end, score) for (start, end), score in found.items()]


def find_secrets(text: str) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, score) of each secret, by start and then in the order of ``KINDS``."""
    lowered = text.lower()
    spans = []
    if any(word in lowered for word in ASSIGN_WORDS):
        spans += [("assign", m.start(), m.end(), 1.0) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [("access", m.start(), m.end(), 1.0) for m in ACCESS.finditer(text)]
    spans += [("hex", m.start(), m.end(), 1.0) for m in HEX.finditer(text)]
    # Of the spans that start up to a literal, the one that reaches farthest tells whether any covers it.
    covered = sorted((start, end) for _, start, end, _ in spans)
    starts, reach = [start for start, _ in covered], [0, *accumulate((end for _, end in covered), max)]
    spans += [("literal", start, end, score) for start, end, score in assigned_literals(text)
              if reach[bisect_right(starts, start)] < end]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def scan(docs: DataFrame, text: str = "text", secrets: str = "secrets") -> DataFrame:
    """Add each text's secrets: an array of (kind, start, end, score); a column named ``secrets`` is replaced."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))

    @F.arrow_udf("array<struct<kind string, start int, end int, score double>>")
    def to_secrets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([[dict(zip(("kind", "start", "end", "score"), s)) for s in find_secrets(x)] for x in as_texts(texts)], kind)

    return docs.withColumn(secrets, to_secrets(text))
