"""Personal data in texts: anchors found by one automaton, spans grown around them.

An Aho-Corasick automaton passes over each text once and stops at anchors: at-signs,
digits, plus signs before digits, address schemes and identifier cues. At each anchor a small
parser grows the span to its boundaries and checks it. Text without anchors costs nothing else.

Kinds and checks:

- `email`: local part, at-sign and a domain with a dot;
- `ip`: four numbers up to 255;
- `card`: 13 to 19 digits, single spaces or hyphens between them, with a valid check digit;
- `phone`: plus sign and 9 to 15 digits;
- `login`: the user and password before an at-sign in an address with a scheme;
- `account`: an account, passport or insurance number after its cue; an IBAN must have valid check digits;
- `secret`: a quoted value of at least 16 characters assigned to a key, token, secret or password.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from string import ascii_letters, digits

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.llm.ragged import slices

KINDS = ("email", "ip", "card", "phone", "login", "account", "secret")
ACCOUNT_CUES = ("iban", "account", "acct", "passport", "ssn")
SECRET_CUES = ("key", "token", "secret", "password", "passwd")

_LOCAL = ascii_letters + digits + "._%+-"
_NAME = ascii_letters + digits + "_"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_DIGITS = re.compile(r"[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# A login or secret may be of any length. Its characters exclude what starts the next one, so no two scans overlap.
_LOGIN = re.compile(r"://([^\s/:@?#]++:[^\s/@?#]++)@")
_ACCOUNT = re.compile(r"(?i:\s?(?:number|no|nr)\b\.?)?\s?[:=#]?\s?([A-Z0-9]+(?:[ -][A-Z0-9]+){0,8})(?![A-Za-z0-9])")
_SECRET = re.compile(r"['\"]?\s?[:=]\s?(['\"])([^\s'\"]{16,}+)\1")


def check_digit_holds(number: str) -> bool:
    """Whether a digit string passes the Luhn check."""
    total = 0
    for place, digit in enumerate(map(int, reversed(number))):
        digit *= 1 + place % 2
        total += digit - 9 * (digit > 9)
    return total % 10 == 0


def _iban_end(text: str, start: int, end: int) -> int | None:
    """Where the longest valid IBAN from `start` ends, at `end` or the end of an earlier group of characters."""
    while end > start:
        value = text[start:end].replace(" ", "").replace("-", "")
        if 15 <= len(value) <= 34 and int("".join(str(int(c, 36)) for c in value[4:] + value[:4])) % 97 == 1:
            return end
        end = max(text.rfind(" ", start, end), text.rfind("-", start, end))
    return None


@lru_cache(maxsize=1)
def _anchors():
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for kind, texts in {
        "email": ["@"],
        "login": ["://"],
        "phone": [f"+{digit}" for digit in digits],
        "digit": list(digits),
        "account": [form for cue in ACCOUNT_CUES for form in (cue, cue.title(), cue.upper())],
        "secret": [form for cue in SECRET_CUES for form in (cue, cue.title(), cue.upper())],
    }.items():
        for text in texts:
            automaton.add_word(text, (kind, len(text)))
    automaton.make_automaton()
    return automaton


def _run_start(text: str, stop: int, low: int, chars: str) -> int:
    """Where the run of `chars` that ends before `stop` begins, `low` at the earliest."""
    at = stop
    while at > low:
        part = text[max(low, at - 64) : at]
        left = len(part.rstrip(chars))
        at -= len(part) - left
        if left:
            break
    return at


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """All spans as (kind, start, end) in code points, by kind and start. Spans of a kind don't overlap."""
    found: dict[str, list[tuple[str, int, int]]] = {kind: [] for kind in KINDS}
    after = dict.fromkeys(KINDS, 0)
    for end, (kind, size) in _anchors().iter(text):
        at = end + 1 - size
        if kind == "digit":
            if at >= after["ip"]:
                if match := _IP.match(text, at):
                    after["ip"] = match.end()
                    if all(len(part) <= 3 and int(part or 0) <= 255 for part in (x.lstrip("0") for x in match[0].split("."))):
                        found["ip"].append(("ip", at, match.end()))
                else:  # no later digit of this number begins an address either
                    after["ip"] = _DIGITS.match(text, at).end()
            if at >= after["card"] and (match := _CARD.match(text, at)):
                after["card"] = match.end()
                number = match[0].replace(" ", "").replace("-", "")
                if 13 <= len(number) <= 19 and check_digit_holds(number):
                    found["card"].append(("card", at, match.end()))
        elif kind == "email":
            start = _run_start(text, at, after["email"], _LOCAL)
            if start < at and (match := _DOMAIN.match(text, at + 1)):
                found["email"].append(("email", start, match.end()))
                after["email"] = match.end()
        elif kind == "phone":
            if at >= after["phone"] and (match := _PHONE.match(text, at)):
                after["phone"] = match.end()
                if 9 <= sum(char in digits for char in match[0]) <= 15:
                    found["phone"].append(("phone", at, match.end()))
        elif kind == "login":
            if match := _LOGIN.match(text, at):
                found["login"].append(("login", *match.span(1)))
        elif kind == "account":
            whole_word = (at == 0 or text[at - 1] not in _NAME) and text[end + 1 : end + 2] not in {*_NAME}
            if whole_word and end >= after["account"] and (match := _ACCOUNT.match(text, end + 1)):
                begin, stop = match.span(1)
                if text[at : end + 1].lower() == "iban":
                    stop = _iban_end(text, begin, stop)
                else:
                    value = match[1].replace(" ", "").replace("-", "")
                    numeric = sum(char in digits for char in value)
                    stop = stop if 6 <= len(value) <= 20 and 2 * numeric > len(value) else None
                if stop:
                    found["account"].append(("account", begin, stop))
                    after["account"] = stop
        elif (match := _SECRET.match(text, end + 1)) and end >= after["secret"]:
            found["secret"].append(("secret", *match.span(2)))
            after["secret"] = match.end()
    return [span for kind in KINDS for span in found[kind]]


_SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))


def with_spans(docs: DataFrame, text: str = "text", spans: str = "spans", keep_text: bool = True) -> DataFrame:
    """Add column `spans`: the personal data in each whole text as an array of kind, start and end.

    Positions count code points, ends exclusive, ordered by kind as listed and start. NULL
    and empty texts have an empty array. A column of the same name is replaced; rows and
    other columns stay as they are.
    """
    kept = [name for name in docs.columns if name != spans]
    returned = [name for name in kept if keep_text or name != text]
    schema = T.StructType([*docs.select(*returned).schema.fields, T.StructField(spans, _SPANS)])
    values = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            found = [[dict(zip(("kind", "start", "end"), span)) for span in find_spans(value or "")] for value in part.column(text).to_pylist()]
            yield pa.RecordBatch.from_arrays([*(part.column(name) for name in returned), pa.array(found, values)], names=[*returned, spans])

    return docs.select(*kept).mapInArrow(find, schema)


def redact(text: str, spans: list[tuple[str, int, int]]) -> str:
    """Replace each span by its kind in brackets; overlapping spans become one, named for the first."""
    parts, done = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= done:
            parts += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def redact_documents(docs: DataFrame) -> DataFrame:
    """The documents with personal data replaced in `text`; texts without any, and NULL ones, stay as they are."""

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            texts = [value and redact(value, find_spans(value)) for value in part.column("text").to_pylist()]
            place = part.schema.get_field_index("text")
            yield part.set_column(place, "text", pa.array(texts, pa.string()))

    return docs.mapInArrow(clean, docs.schema)


def span_text(spans: str = "spans", kinds: tuple[str, ...] = KINDS):
    """The spans of `kinds` as one string `kind:start:end,...`."""
    chosen = F.filter(spans, lambda span: span.kind.isin(*kinds))
    return F.array_join(F.transform(chosen, lambda span: F.concat_ws(":", span.kind, span.start.cast("string"), span.end.cast("string"))), ",")
