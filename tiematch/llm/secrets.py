"""Find secrets in texts: known formats, and literals assigned to sensitive names.

Three plain patterns find labelled secrets, access keys and long hexadecimal
strings. Beside them, a small lexer reads assignments in source code and
configuration (``name = "x"``, ``"name": "x"``, ``cfg["name"] = a + "x"``, ``--name=x``),
follows constants to the names they are assigned to, and scores each literal by
how sensitive its target's name is and how random it looks. People choose passwords,
so quoted values of names for them may also be phrases or plain words.

Spans are in code points, the end exclusive. NULL and empty texts have none;
repeated rows are each reported; other columns are ignored.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiematch.session import read_table

KINDS = ("assign", "access", "hex", "literal")
ASSIGN = re.compile(
    r"(?ia)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")

# Words in a name that mark its value as secret, and last words that mark it as something about a secret.
SENSITIVE = {
    "auth", "credential", "credentials", "pass", "passphrase", "passwd", "password", "pin", "pwd", "secret", "token",
    "apikey", "privatekey", "accesskey", "signingkey", "encryptionkey", "masterkey", "clientkey",
}
ABOUT = {"count", "expiry", "field", "file", "hint", "id", "length", "limit", "max", "min", "name", "path", "policy", "type", "url"}
# Names that end so hold values chosen by people.
CHOSEN = {"pass", "passphrase", "passwd", "password", "pwd", "secret"}

# Forms of values that stand for another one; each must be the whole value.
REFERENCE = re.compile(
    r"(?:(?i:bearer|basic|token)\s+)?(?:\$?\{\{[^{}]*\}\}|\$\{[^{}]*\}|\$\([^()]*\)|\{[\w .:-]*\}|<[\w .:/-]*>|%\w+%|\$[A-Z_][A-Z\d_]*)+"
)
MASK = re.compile(r"[*.#_\u2022-]+|[xX]+")
VARIABLE = re.compile(r"[$*]+[A-Za-z_]\w*(?:(?:\.|->|::)\w+)*|[A-Za-z_][\w.]*<[\w.<>]*")  # only without quotes
STAND_IN = "change|example|placeholder|sample|dummy|your|redacted|none|null|true|false"
_ABOUT_SECRETS = (
    "me|my|the|this|here|it|to|is|be|must|not|and|or|enter|insert|please|forgot|reset|confirm|new|old|current|invalid|wrong|"
    "incorrect|required|match|value|string|db|user|admin|api|access|client|private|auth|key|token|secret|credentials?|"
    "passphrase|password|passwd|pwd"
)
WORDS_ABOUT = re.compile(rf"(?i)(?:[\W_]*(?:{STAND_IN}|{_ABOUT_SECRETS}))+[\W\d_]*")

_SEPARATOR = re.compile(r":=|=>|[:=]")
# A name before its separator, read backwards from there.
_EMAN = re.compile(r"""[ \t]*\]?["']?([\w$]+(?:[.-][\w$]+)*)""")
_NAME_START = re.compile("[A-Za-z_$]")
_TERM = re.compile(r"""[ \t]*(?:"([^"\n]*)"|'([^'\n]*)'|`([^`\n]*)`|([^\s"'`,;(){}\[\]+]+))""")
_PLUS = re.compile(r"[ \t]*\+")
_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|\d+")

Literal = tuple[int, int, str]
# What a name is assigned: literals, and the values of the constants it refers to.
Value = list["Literal | Value"]


def is_sensitive(name: str) -> bool:
    """Whether a target's name says that its value is secret."""
    words = [w.lower() for w in _WORD.findall(name)]
    pairs = {a + b for a, b in zip(words, words[1:])}
    return bool(SENSITIVE & ({*words} | pairs)) and words[-1] not in ABOUT


def is_chosen(name: str) -> bool:
    """Whether a target's name says that people choose its value."""
    words = [w.lower() for w in _WORD.findall(name) if not w.isdigit()]
    return bool(words) and words[-1] in CHOSEN


def is_placeholder(value: str, quoted: bool = True) -> bool:
    """Whether all of a value is a reference, a mask or words about secrets; ``password1`` is none."""
    if REFERENCE.fullmatch(value) or MASK.fullmatch(value) or not quoted and VARIABLE.fullmatch(value):
        return True
    return bool(WORDS_ABOUT.fullmatch(value)) and bool(not re.search(r"\d", value) or re.search(f"(?i){STAND_IN}", value))


def looks_secret(value: str, quoted: bool = True, chosen: bool = False) -> bool:
    """At least eight characters, no placeholder, and more variety than a plain word.

    Quoted values that people choose only need a few different characters. Without
    quotes, a plain word may as well be a variable.
    """
    if len(value) < 8 or is_placeholder(value, quoted):
        return False
    n = len(value)
    entropy = -sum(c / n * math.log2(c / n) for c in Counter(value).values())
    if quoted and chosen:
        return entropy >= 2
    if re.search(r"\s", value):
        return False
    kinds = sum(bool(re.search(p, value)) for p in ("[a-z]", "[A-Z]", r"\d", r"[^\w\s]"))
    return entropy >= 2.5 and kinds >= 2


def assignments(text: str) -> Iterator[tuple[str, Value]]:
    """Names with the values assigned to them; constants are referred to, not copied."""
    constants: dict[str, Value] = {}
    backwards = text[::-1]
    end = 0
    for sep in _SEPARATOR.finditer(text):
        if sep.start() < end:  # inside the literal before
            continue
        before = _EMAN.match(backwards, len(text) - sep.start())
        letters = before and before[1][::-1]
        if not letters or not (start := _NAME_START.search(letters)):
            continue
        name, value, at = letters[start.start() :], [], sep.end()
        while term := _TERM.match(text, at):
            k = term.lastindex
            at = term.end()
            if k == 4 and term[4] in constants:
                value.append(constants[term[4]])
            else:
                value.append((term.start(k), term.end(k), term[k]))
                if k < 4:
                    end = at
            if not (plus := _PLUS.match(text, at)):
                break
            at = plus.end()
        if value:
            constants[name] = value
            yield name, value


def literals_of(value: Value) -> list[Literal]:
    """The literals in a value, each once and in order, however often constants repeat them."""
    found, seen, left = [], set(), [value]
    while left:
        part = left.pop()
        if isinstance(part, tuple):
            found.append(part)
        elif id(part) not in seen:
            seen.add(id(part))
            left += reversed(part)
    return list(dict.fromkeys(found))


def secret_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of every secret, by start and then kind."""
    found = [("hex", *m.span()) for m in HEX.finditer(text)]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    if ":" in text or "=" in text:
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
        covered = [(a, b) for _, a, b in found]
        extra = set()
        for name, value in assignments(text):
            if not is_sensitive(name):
                continue
            literals = literals_of(value)
            quoted = all(text[a - 1] in "\"'`" for a, _, _ in literals)
            if looks_secret("".join(v for _, _, v in literals), quoted, is_chosen(name)):
                extra |= {(a, b) for a, b, _ in literals if a < b}
        found += [("literal", a, b) for a, b in extra if not any(c <= a and b <= d for c, d in covered)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans``: an array of kind, start and end."""
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [
                [dict(zip(("kind", "start", "end"), s)) for s in secret_spans(t.as_py() or "")]
                for t in batch.column("text")
            ]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, pa.list_(span))], ["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id bigint, spans array<struct<kind: string, start: bigint, end: bigint>>"
    )


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's secrets: counts by plain pattern, their digest, and all spans."""
    found = find_secrets(read_table(spark, data_dir, "documents"))
    plain = F.filter("spans", lambda s: s["kind"] != "literal")
    kinds = F.transform("spans", lambda s: s["kind"])
    numbers = {k: F.size(kinds) - F.size(F.array_remove(kinds, k)) for k in KINDS[:3]}
    counts = [n.cast("bigint").alias(f"n_{k}") for k, n in numbers.items()]
    return found.select(
        "doc_id", *counts, F.sha2(_listed(plain), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans")
    )
