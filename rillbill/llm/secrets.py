"""Passwords, tokens and keys in texts, with credentials whose parts stand apart.

Some patterns are secrets on their own. Others, such as a bare random string, an account name or a server address,
are common in harmless text. Those weak candidates are reported only where complementary parts of one credential
meet: intervals of text around each part are joined, and a candidate counts if its partners lie inside. An interval
spans the braces, the section and the paragraph that the part stands in.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Span = tuple[int, int]

#: Kinds of spans in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "identifier", "secret", "endpoint")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
IDENTIFIER = re.compile(r"""(?:client|account|app|user|access_?key)_?(?:id|name)["']?\x20*[:=]\x20*["']?[\w.@-]{4,}""",
                        re.ASCII | re.IGNORECASE)
#: A long run with a digit and letters of both cases.
SECRET = re.compile(r"(?<![\w+/])(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])(?=[A-Za-z+/]*[0-9])[A-Za-z0-9+/]{32,}={0,2}")
ENDPOINT = re.compile(r"""\b(?:https?|postgres|postgresql|mysql|mongodb|redis|amqp|ftp)://[^\s"'<>]+""", re.IGNORECASE)
#: The same with underscores and hyphens, as in tokens that start with the name of their service.
TOKEN = re.compile(r"(?<![\w+/-])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{32,}={0,2}")
#: A whole key, with headers and the short last line.
PRIVATE_KEY = re.compile(r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----(?:[^-]|-(?!----))+-----END [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----")
#: Characters between two parts that belong to one credential wherever they stand.
REACH = 200
BRACE = re.compile(r"[{}]")
#: The first line of a section: a name in square brackets or a heading after number signs.
HEADING = re.compile(r"^[^\S\n]*(?:\[[^\]\n]+\][^\S\n]*$|#{1,6}[^\S\n])", re.MULTILINE)
#: What parts paragraphs: an empty line or a gap as wide as a line.
GAP = re.compile(r"\n[^\S\n]*\n|[^\S\n]{80,}")


def _meets(part: Span, others: list[Span]) -> bool:
    """Whether the part overlaps or touches one of the sorted, disjoint spans."""
    after = bisect_right(others, (part[1], float("inf")))
    return after > 0 and others[after - 1][1] >= part[0]


class _Scopes:
    """The intervals of a text in which the parts of one credential may stand."""

    def __init__(self, text: str):
        self.size = len(text)
        self.headings = [match.start() for match in HEADING.finditer(text)]
        self.gaps = [match.span() for match in GAP.finditer(text)]
        self.braces, self.inside = self._braces(text)

    @staticmethod
    def _braces(text: str) -> tuple[list[int], list[Span | None]]:
        """Where braces stand, and the innermost closed pair that the text after each of them is in."""
        places, opened, parents, ends, latest = [], [], {}, {}, []
        for match in BRACE.finditer(text):
            place = match.start()
            if match[0] == "{":
                parents[place] = opened[-1] if opened else None
                opened.append(place)
            elif opened:
                ends[opened.pop()] = place + 1
            places.append(place)
            latest.append(opened[-1] if opened else None)
        pairs: dict[int | None, Span | None] = {None: None}
        for start, parent in parents.items():
            pairs[start] = (start, ends[start]) if start in ends else pairs[parent]
        return places, [pairs[start] for start in latest]

    def around(self, part: Span) -> Span:
        """The interval that a part's partners may stand in."""
        start, end = part
        gap, next_gap = bisect_right(self.gaps, part), bisect_right(self.gaps, (end, 0))
        heading, next_heading = bisect_right(self.headings, start), bisect_right(self.headings, end)
        brace = bisect_right(self.braces, start)
        starts = [start - REACH, self.gaps[gap - 1][1] if gap else 0]
        ends = [end + REACH, self.gaps[next_gap][0] if next_gap < len(self.gaps) else self.size]
        if heading:
            starts.append(self.headings[heading - 1])
            ends.append(self.headings[next_heading] - 1 if next_heading < len(self.headings) else self.size)
        if brace and self.inside[brace - 1]:
            starts.append(self.inside[brace - 1][0])
            ends.append(self.inside[brace - 1][1])
        return min(starts), max(ends)

    def partnered(self, parts: list[Span], others: list[Span]) -> list[Span]:
        """The parts that stand in the interval of one of the others or have one of them in their own."""
        reached = _merged([self.around(other) for other in others])
        return [part for part in parts if _meets(part, reached) or _meets(self.around(part), others)]


def _apart(found: Iterator[re.Match], taken: list[Span]) -> list[Span]:
    """Spans that overlap none of the sorted spans `taken`, whose ends are sorted too."""
    spans = []
    for match in found:
        start, end = match.span()
        before = bisect_right(taken, (end - 1, float("inf")))
        if not before or taken[before - 1][1] <= start:
            spans.append((start, end))
    return spans


def _merged(*groups: list[Span]) -> list[Span]:
    """All spans in order, with overlapping ones joined."""
    joined: list[Span] = []
    for start, end in sorted(span for group in groups for span in group):
        if joined and start < joined[-1][1]:
            joined[-1] = (joined[-1][0], max(end, joined[-1][1]))
        else:
            joined.append((start, end))
    return joined


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret in the whole text, by start and then in the order of KINDS.

    Positions count characters; the end is exclusive. A weak secret needs an identifier nearby, a weak
    identifier needs a secret, and an endpoint needs both. Nearby means in the same braces, section or paragraph, or
    within REACH characters. A null or empty text has none.
    """
    if not text:
        return []
    lowered = text.lower()
    assign = ([match.span() for match in ASSIGN.finditer(text) if len(match[2]) >= 6]
              if any(word in lowered for word in ("passw", "secret", "token", "api")) else [])
    access = [match.span() for match in ACCESS.finditer(text)] if "AKIA" in text else []
    hexadecimal = [match.span() for match in HEX.finditer(text)]
    strong = _merged(assign, access, hexadecimal)

    named = (_apart(IDENTIFIER.finditer(text), strong)
             if any(word in lowered for word in ("id", "name")) and ("=" in text or ":" in text) else [])
    identifiers = _merged(access, named)
    taken = _merged(strong, named)
    bare = _merged(*(_apart(pattern.finditer(text), taken) for pattern in (SECRET, TOKEN, PRIVATE_KEY))) if identifiers else []
    scopes = _Scopes(text) if identifiers and (assign or hexadecimal or bare) else None
    bare = scopes.partnered(bare, identifiers) if scopes else []
    secrets = _merged(assign, hexadecimal, bare)
    named = scopes.partnered(named, secrets) if scopes else []
    identifiers = _merged(access, named)
    endpoints = (scopes.partnered(scopes.partnered(_apart(ENDPOINT.finditer(text), _merged(strong, named, bare)), identifiers), secrets)
                 if identifiers and secrets else [])
    groups = zip(range(len(KINDS)), (assign, access, hexadecimal, named, bare, endpoints))
    return [(KINDS[kind], start, end) for start, kind, end
            in sorted((start, kind, end) for kind, spans in groups for start, end in spans)]


def secret_spans(texts: DataFrame) -> DataFrame:
    """`doc_id` and `spans` (array of kind, start, end) for every input row.

    Texts without secrets, null and empty ones too, have an empty array. Repeated rows each get their spans;
    other columns are ignored.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[{"kind": name, "start": start, "end": end} for name, start, end in find_secrets(text.as_py())]
                     for text in batch["text"]]
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "spans": pa.array(found, kind)})

    rows = texts.select("doc_id", "text")
    return rows.mapInArrow(find, f"doc_id {dict(rows.dtypes)['doc_id']}, "
                                 "spans array<struct<kind: string, start: int, end: int>>")


def redacted(text: Column) -> Column:
    """The text with each secret replaced by its kind in brackets; null stays null."""
    @F.pandas_udf("string")
    def redact(texts: pd.Series) -> pd.Series:
        return texts.map(_redact, na_action="ignore")

    return redact(text)


def _redact(text: str) -> str:
    pieces, after = [], 0
    for kind, start, end in find_secrets(text):
        if start >= after:
            pieces += [text[after:start], f"[{kind}]"]
        after = max(after, end)
    return "".join([*pieces, text[after:]])
