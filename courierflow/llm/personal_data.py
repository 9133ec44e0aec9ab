"""Find personal data in texts, disguised or not, at exact source positions.

Identifiers written plainly are found in the text as it is.  Disguised ones
("ann (at) mail dot org", spelled digits, look-alike letters) are found in a
normalised copy of the text that knows for each of its characters which source
characters it came from, so every finding is reported where it stands.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from courierflow.llm.words import blocks, text_bytes
from courierflow.llm.workers import prepare_workers, thrifty

KINDS = ("email", "ip", "card", "phone")

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only begin where its run of digits begins, so runs are taken whole: long ones stay cheap.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]")

_DIGITS = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6",
           "seven": "7", "eight": "8", "nine": "9"}
# Letters of other scripts that look like Latin ones, in the order of the Latin letters beside them.
_LOOK_ALIKES = dict(zip("авсԁеһіјӏтпорԛѕхуАВЕНІЈКМОРЅТХУαορυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
                        "abcdehijltnopqsxyABEHIJKMOPSTXYaopuABEZHIKMNOPTYX"))
_LOOK_ALIKES |= {chr(c): chr(c - 0xFEE0) for c in range(0xFF01, 0xFF5F)}  # full-width forms
_LOOK_ALIKES |= {"\u2010": "-", "\u2011": "-", "\u2013": "-", "\u2024": ".", "\u3002": ".", "\xa0": " "}
# Soft hyphen, zero-width characters and byte-order mark.
_HIDDEN = "\xad\u200b\u200c\u200d\u2060\ufeff"

_SPELLED = "|".join(_DIGITS)
_ALIKE = re.escape("".join(_LOOK_ALIKES))
_BARE_AT = r"(?<=\w)\s++at\s++(?=[\w-]++\s++dot\s++\w)"
# White space before a bracket is taken from its first character only, so long runs of it are read once.
_BRACKET = r"(?:(?<!\s)\s++)?[\[({<]\s*+"
# Ends of domains that aren't also everyday words: what tells an address from "look at this dot here".
_TOP_LEVEL = set("com org net edu gov mil info biz io ai app dev co uk de fr es nl eu ca au ch br cn jp kr mx pl pt "
                 "ru se fi dk cz ie nz za".split())
# Case counts for look-alikes, and only ASCII letters spell digits: each match must be a key of its table.
_TOKEN = re.compile(
    rf"(?P<hidden>[{_HIDDEN}]+)|(?P<alike>(?-i:[{_ALIKE}]))"
    rf"|(?P<at>{_BRACKET}(?:at|@)\s*+[\])}}>]\s*+|{_BARE_AT})"
    rf"|(?P<dot>{_BRACKET}(?:dot|\.)\s*+[\])}}>]\s*+|(?<=\w)\s++dot\s++(?=\w))"
    rf"|(?P<plus>\bplus\s++(?=(?:{_SPELLED}|[0-9])\b))"
    rf"|\b(?P<digit>(?a:{_SPELLED}))\b(?P<gap>[\s,-]*(?=(?:{_SPELLED}|[0-9])\b))?", re.I)
_SPOKEN_AT = re.compile(r"\w\s+at\s+\w(?!.*[\[({<])", re.I | re.S)
_SPACE = r"[\s\x0b\x1c-\x1f\x85\pZ]*"
#: Texts without any of these need no normalised copy: it holds for every text in which ``_TOKEN`` is found.
_DISGUISE = (rf"[{_HIDDEN}{_ALIKE}]|(?i:[\[({{<]{_SPACE}(?:at|@|dot|\.){_SPACE}[\])}}>]"
             rf"|\b(?:dot|plus|{_SPELLED})\b)")


def _luhn(digits: str) -> bool:
    doubled = sum(int(d) * 2 - 9 * (d > "4") for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def plain_spans(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of the identifiers written plainly, by start, then kind."""
    found = []
    taken = at = 0
    while (at := text.find("@", at)) >= 0:
        start = taken + len(text[taken:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        taken = at = domain.end() if domain else at + 1
        if domain:
            found.append((start, domain.end(), "email"))
    for match in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in match[0].split(".")):
            found.append((*match.span(), "ip"))
    for match in _CARD.finditer(text):
        if len(match[0]) >= 14 and 14 <= len(digits := _NOT_DIGIT.sub("", match[0])) <= 19 and _luhn(digits):
            found.append((*match.span(), "card"))
    for match in _PHONE.finditer(text):
        if 10 <= len(_NOT_DIGIT.sub("", match[0])) <= 15:
            found.append((*match.span(), "phone"))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def normalised(text: str) -> tuple[str, list[int], list[int]]:
    """The text with disguises undone, and the source start and end of each of its characters."""
    out, starts, ends, at = [], [], [], 0

    def keep(until: int) -> None:
        out.append(text[at:until])
        starts.extend(range(at, until))
        ends.extend(range(at + 1, until + 1))

    for match in _TOKEN.finditer(text):
        keep(match.start())
        at = match.end()
        kind = match.lastgroup if match["digit"] is None else "digit"
        if kind != "hidden":
            out.append({"at": "@", "dot": ".", "plus": "+"}.get(kind) or _LOOK_ALIKES.get(match[0])
                       or _DIGITS[match["digit"].lower()])
            starts.append(match.start())
            ends.append(match.end("digit") if kind == "digit" else at)
    keep(len(text))
    return "".join(out), starts, ends


def disguised_spans(text: str, plain: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """Source spans of identifiers that only the normalised text shows; none touches a plain one."""
    clean, starts, ends = normalised(text)
    found = []
    for start, end, kind in plain_spans(clean):
        span = (starts[start], ends[end - 1], kind)
        source = text[span[0]:span[1]]
        if kind == "email" and _SPOKEN_AT.search(source) and clean[:end].rpartition(".")[2].lower() not in _TOP_LEVEL:
            continue
        if source != clean[start:end] and all(b <= span[0] or a >= span[1] for a, b, _ in plain):
            found.append(span)
    return found


_WORTH_A_LOOK = np.isin(np.arange(256), list(b"0123456789@"))


def _spans(texts: pa.Array) -> dict[int, list[tuple[int, int, str, bool]]]:
    """Findings by text number, ``(start, end, kind, disguised)``, for the texts that have any."""
    content, offsets = text_bytes(texts)
    seen = np.concatenate([[0], np.cumsum(_WORTH_A_LOOK[content])])[offsets]
    plainly = np.diff(seen) > 0
    hidden = pc.fill_null(pc.match_substring_regex(texts, _DISGUISE), False).to_numpy(zero_copy_only=False)
    found = {}
    for row in np.flatnonzero(plainly | hidden).tolist():
        text = texts[row].as_py()
        plain = plain_spans(text)
        extra = disguised_spans(text, plain) if hidden[row] else []
        if plain or extra:
            found[row] = sorted([(*s, False) for s in plain] + [(*s, True) for s in extra],
                                key=lambda s: (s[0], KINDS.index(s[2])))
    return found


_SPAN = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
                      T.StructField("end", T.IntegerType()), T.StructField("disguised", T.BooleanType())])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Replace ``text`` by ``spans``: kind, start, end (code points, end exclusive) and ``disguised``.

    Spans are ordered by start, then kind.  Null and empty texts have none.  All
    other columns stay; a column ``spans`` of the input is replaced.
    """
    prepare_workers(docs.sparkSession)
    docs = docs.select(*(c for c in docs.columns if c not in ("text", "spans")), "text")
    schema = T.StructType([*docs.schema.fields[:-1], T.StructField("spans", T.ArrayType(_SPAN))])
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                               ("disguised", pa.bool_())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in blocks(batch.column("text")):
                part = batch.slice(begin, end - begin)
                found = _spans(part.column("text"))
                spans = [[{"kind": k, "start": a, "end": b, "disguised": d} for a, b, k, d in found.get(row, ())]
                         for row in range(len(part))]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(spans, kind)], names=schema.names)

    return docs.mapInArrow(thrifty(run), schema)


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Replace each finding in ``text`` by its kind in brackets, such as ``[EMAIL]``; all else stays."""
    prepare_workers(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.schema.get_field_index("text")
            for begin, end in blocks(batch.column(place)):
                part = batch.slice(begin, end - begin)
                texts = part.column(place)
                if found := _spans(texts):
                    values = texts.to_pylist()
                    for row, spans in found.items():
                        values[row] = _masked(values[row], spans)
                    texts = pa.array(values, texts.type)
                yield pa.RecordBatch.from_arrays([texts if i == place else c for i, c in enumerate(part.columns)],
                                                 names=part.schema.names)

    return docs.mapInArrow(thrifty(run), docs.schema)


def _masked(text: str, spans: list[tuple[int, int, str, bool]]) -> str:
    """Overlapping findings become one placeholder, of the first one's kind."""
    out, at = [], 0
    for start, end, kind, _ in spans:
        if start >= at:
            out += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])
