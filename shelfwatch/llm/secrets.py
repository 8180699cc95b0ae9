"""Secrets in text: credential patterns, and literals assigned to sensitive names.

Three fixed patterns find keys that look like keys.  Beyond them, a small lexer
reads assignments of source code and configuration files as name-literal pairs,
follows constants through later assignments, and scores each literal by the
names it ends up under.
"""

from __future__ import annotations

import re
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "named")
SPAN_TYPE = "array<struct<kind:string,start:int,end:int,score:double>>"

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                    r"([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
# Maps hexadecimal digits to 0 and other bytes to a blank; finds texts with long runs fast.
HEX_MASK = bytes(48 if chr(b) in "0123456789abcdef" else 32 for b in range(256))
ASSIGN_WORDS = ("passw", "secret", "token", "api")
MIN_SECRET = 6

# name = literal, name: literal, name := other_name, "name" => 'literal' + "literal"
_TERM = r"""(?:"(?:[^"\\\n]|\\.)*+"|'(?:[^'\\\n]|\\.)*+'|[^\s"'+,;(){}\[\]<>]++)"""
PAIR = re.compile(r"""(?<![\w.-])([A-Za-z_][\w.-]*+)["'\]]*+[ \t]*+(?::=|=>|==?|:)[ \t]*+"""
                  rf"({_TERM}(?:[ \t]*+\+[ \t]*+{_TERM})*+)", re.ASCII)
TERM = re.compile(_TERM)
# Values that stand for a secret kept elsewhere: whole references to variables ($NAME, ${name},
# %NAME%, {{ name }}, $(command)), not values that only begin like one, as crypt hashes do.
PLACEHOLDER = re.compile(r"""(?ix)true|false|null|none|nil|change_?me|example|placeholder|your[_-].*|x+|\*+|https?:.*
                         |<[^<>]*>|\$\(.*\)|\$?\{\{[^{}]*\}\}|[$\#%]?\{\ *[\w.\[\]'"]*\ *\}
                         |\$+[a-z_]\w*(?:(?:::?|\.|->)\w+)*-?|%\w+%|%\(\w+\)[a-z]""")
# Weight of the words in a target's name; a name scores its heaviest word.
NAME_WEIGHTS = {
    "password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "secret": 1.0, "token": 1.0,
    "apikey": 1.0, "api_key": 1.0, "private_key": 1.0, "access_key": 1.0, "credential": 0.9,
    "auth": 0.6, "signing": 0.6, "session": 0.5, "salt": 0.5,
}
# Names that end in one of these words tell of a secret without holding it: password_file, token_count.
HARMLESS = re.compile(r"(?:^|[_.])(?:(?:file|path|url|field|label|length|count|type|name)s?"
                      r"|expir[a-z]*(?:_(?:at|in|on))?|public_(?:api_|access_)?key)$")
AUTHOR = re.compile(r"author(?!i[sz])")
NAMED_SCORE = 0.5
CHARACTER_KINDS = tuple(re.compile(kind) for kind in ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]"))
# Longer values are no placeholders; from so many different characters on, a value scores highest.
PLACEHOLDER_CHARS = 1000
MANY_SIGNS = 60


def name_score(name: str) -> float:
    """How sensitive a target name is, from 0 to 1."""
    plain = re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", name).replace("-", "_").lower()
    plain = AUTHOR.sub("writer", plain)
    score = max((w for word, w in NAME_WEIGHTS.items() if word in plain), default=0.0)
    return score * (0.4 if HARMLESS.search(plain) else 1.0)


class Value(NamedTuple):
    """What is known of an assigned value, which may be put together from many literals.

    ``text`` is None beyond PLACEHOLDER_CHARS; ``signs`` holds up to MANY_SIGNS different
    characters, more of which don't raise the score; ``kinds`` says which of CHARACTER_KINDS occur.
    """

    text: str | None
    length: int
    signs: frozenset[str]
    kinds: int

    @classmethod
    def of(cls, text: str) -> Value:
        kinds = sum(1 << k for k, kind in enumerate(CHARACTER_KINDS) if kind.search(text))
        return cls(text if len(text) <= PLACEHOLDER_CHARS else None, len(text),
                   frozenset(islice(dict.fromkeys(text), MANY_SIGNS)), kinds)

    def __add__(self, other: Value) -> Value:
        length = self.length + other.length
        return Value(self.text + other.text if length <= PLACEHOLDER_CHARS else None, length,
                     self.signs if len(self.signs) >= MANY_SIGNS else self.signs | other.signs,
                     self.kinds | other.kinds)

    def score(self) -> float:
        """How much the value looks like a secret, from 0 to 1."""
        if self.length < MIN_SECRET or self.text is not None and PLACEHOLDER.fullmatch(self.text):
            return 0.0
        return min(1.0, 0.4 + 0.2 * self.kinds.bit_count() + 0.01 * len(self.signs))


def named_literals(text: str) -> list[tuple[int, int, float]]:
    """Spans of literals that reach a sensitive name, with their scores.

    A bare word that names an earlier target stands for that target's value, so
    ``k = "…"; password = k`` reports the literal of the first assignment.  Assignments keep
    links to earlier ones; scores follow the links back in one pass, however long the chains.
    """
    latest: dict[str, int] = {}
    values: list[Value] = []
    links: list[list[int]] = []
    spans: dict[int, tuple[int, int]] = {}
    scores: list[float] = []

    def add(value: Value, parts: list[int], score: float) -> int:
        values.append(value)
        links.append(parts)
        scores.append(score)
        return len(values) - 1

    for pair in PAIR.finditer(text):
        parts = []
        for term in TERM.finditer(text, pair.start(2), pair.end(2)):
            word, quoted = term[0], int(term[0][0] in "\"'")
            if not quoted and word in latest:
                parts.append(latest[word])
            else:
                start, end = term.start() + quoted, term.end() - quoted
                parts.append(add(Value.of(text[start:end]), [], 0.0))
                spans[parts[-1]] = start, end
        value = values[parts[0]]
        for part in parts[1:]:
            value += values[part]
        sensitive = name_score(pair[1])
        latest[pair[1]] = add(value, parts, sensitive and sensitive * value.score())
    found = []
    for k in range(len(values) - 1, -1, -1):
        if scores[k] >= NAMED_SCORE:
            for part in links[k]:
                scores[part] = max(scores[part], scores[k])
            if k in spans and spans[k][0] < spans[k][1]:
                found.append((*spans[k], scores[k]))
    return found


def scan(text: str | None) -> list[dict]:
    """All spans of a text, sorted by start and kind; positions in code points."""
    if not text:
        return []
    spans = [("access", m.start(), m.end(), 1.0) for m in ACCESS.finditer(text)]
    if b"0" * 24 in text.encode("utf-8", "surrogatepass").translate(HEX_MASK):
        spans += [("hex", m.start(), m.end(), 1.0) for m in HEX.finditer(text)]
    if "=" in text or ":" in text:
        lower = text.lower()
        if any(word in lower for word in ASSIGN_WORDS):
            spans += [("assign", m.start(), m.end(), name_score(m[1])) for m in ASSIGN.finditer(text)
                      if len(m[2]) >= MIN_SECRET]
        spans += [("named", *found) for found in named_literals(text)]
    spans.sort(key=lambda s: (s[1], KINDS.index(s[0]), s[2]))
    return [dict(zip(("kind", "start", "end", "score"), s)) for s in spans]


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``secrets``: the spans found in each whole text, with kind and score.

    Kinds: assign (a value given to a password, secret, token or API key), access
    (cloud access key ids), hex (24 or more hexadecimal digits) and named (a literal that
    reaches a sensitive name).  Null and empty texts have none.  A column named
    ``secrets`` is replaced.
    """
    struct = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()),
                                 ("end", pa.int32()), ("score", pa.float64())]))

    @F.arrow_udf(SPAN_TYPE)
    def spans(texts: pa.Array) -> pa.Array:
        return pa.array([scan(t.as_py()) for t in texts], struct)

    return docs.withColumn("secrets", spans(F.col(text)))
