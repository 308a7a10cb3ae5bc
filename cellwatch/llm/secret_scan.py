"""Credentials in texts, by pattern and by the cost of guessing them.

Three patterns find assigned credentials, access keys and long hexadecimal
keys.  Other values that stand where a credential is expected are judged by how
many guesses they would take: dynamic programming finds the cheapest way to
split a value into common words, dates, repeats, keyboard walks and spans that
only trying all characters finds.  Placeholders are cheap to guess and are left
alone, and so are plain words, addresses and code, however long they are.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cellwatch.llm.text import text_slices
from cellwatch.llm.word_list import WORDS

KINDS = ("assign", "access", "hex", "guess")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]+")
# A whole value, of which the pattern above may take only the first part.
_VALUE = re.compile(r"""[^\s"'<>,;]+""")
# Places where a credential is expected, with names that the pattern above does not know.
# Names count inside longer ones (DB_PASSWORD_2, clientSecret), but not inside other words
# (secretary, compass).  The value is only looked at, so one that names a credential is a place too.
_CONTEXT = re.compile(
    r"""(?:
        (?:
            (?:password|passwd|passphrase|passcode|pwd|secret|token|credential|(?:private|access|api)[ _-]?key)s?
            | (?-i:(?<![A-Za-z])|(?<=[a-z])(?=[A-Z])) (?:pass|auth|authorization|bearer|pin)
        )
        (?-i:(?![A-Za-z])|(?<=[a-z])(?=[A-Z])) [\w.-]{0,64} ["']?
        (?:\x20*[:=]\x20*|\x20+is\x20+) ["']? (?:(?:bearer|basic)\x20+)?
        | (?<![A-Za-z])bearer\x20+
    )
    (?=([^\s"'<>,;]{6,}))""",
    re.IGNORECASE | re.ASCII | re.VERBOSE,
)
_MAYBE = {
    "assign": r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]",
    "access": r"AKIA[A-Z0-9]{12}",
    "hex": r"[0-9a-f]{32}",
    "guess": r"(?i)(pass|pwd|secret|token|credential|auth|bearer|key|pin)[\w.-]*[\"']?(\x20*[:=]|\x20+is\x20)|bearer\x20",
}

# Words that guessers try first, most common ones first; those of ordinary texts follow.
COMMON_WORDS = (
    "password pass admin user test secret login welcome changeme default example sample dummy token key root guest master demo "
    "hello love dragon monkey summer winter spring autumn football baseball sunshine princess shadow letmein qwerty abc "
    "monday friday january march april june july august october december your my the this here value none null true false xxx"
).split()
_WORD_COST = {word: math.log10(rank + 2) for rank, word in enumerate(dict.fromkeys([*COMMON_WORDS, *WORDS]))}
_LONGEST_WORD = max(map(len, _WORD_COST))
_KEYBOARD = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")
_STEPS = {pair for row in _KEYBOARD for line in (row, row[::-1]) for pair in zip(line, line[1:])}
_DATE = re.compile(r"(?:19|20)\d\d(?:[-/._]?(?:0[1-9]|1[0-2])(?:[-/._]?(?:0[1-9]|[12]\d|3[01]))?)?|(?:0[1-9]|[12]\d|3[01])[-/._]?(?:0[1-9]|1[0-2])[-/._]?(?:19|20)\d\d")


def _character_cost(c: str) -> float:
    return 1.0 if c.isdigit() else math.log10(26) if c.isalpha() else math.log10(33)


def guess_cost(value: str) -> float:
    """Logarithm to base 10 of the guesses that the cheapest segmentation of a value takes; 0 if it is empty."""
    lower, n = value.lower(), len(value)
    cost = [0.0] + [math.inf] * n
    repeat = walk = 0  # where the current run of one character, or of neighbouring keys, starts
    dates: dict[int, list[int]] = {}
    for start in range(n):
        if lower[start].isdigit() and (m := _DATE.match(lower, start)):
            dates.setdefault(m.end(), []).append(start)
    for end in range(1, n + 1):
        i = end - 1
        case = 0.0 if value[i] == lower[i] else math.log10(2)
        best = cost[i] + _character_cost(lower[i]) + case
        if i and lower[i] != lower[i - 1]:
            repeat = i
        if i and (lower[i - 1], lower[i]) not in _STEPS:
            walk = i
        if end - repeat >= 3:
            best = min(best, cost[repeat] + _character_cost(lower[i]) + math.log10(end - repeat))
        if end - walk >= 3:
            best = min(best, cost[walk] + math.log10(40 * (end - walk)))
        for size in range(2, min(_LONGEST_WORD, end) + 1):
            word = lower[end - size : end]
            if word in _WORD_COST:
                best = min(best, cost[end - size] + _WORD_COST[word] + (0 if value[end - size : end] == word else math.log10(2)))
        for start in dates.get(end, ()):
            best = min(best, cost[start] + math.log10(365 * 120))
        cost[end] = best
    return cost[n]


# Characters of words, addresses and program code; credentials made up of them show in their parts.
_PLAIN = re.compile(r"[A-Za-z0-9._/:()\[\]{}#?=&%+-]+")


def is_ordinary(value: str) -> bool:
    """True for plain words, addresses and code, whose guess cost grows with their length alone.

    Every part between punctuation must read like a word.  Letters typed at random take
    nearly as many guesses as trying them all; words take fewer for each letter.  Parts with
    digits (``v2``, ``b64encode``) are ordinary only in addresses and calls.
    """
    if not _PLAIN.fullmatch(value):
        return False
    expression = any(c in value for c in ":([/")
    for part in re.findall("[A-Za-z0-9]+", value):
        if not (part.isalpha() or expression) or (len(part) >= 8 and guess_cost(part) >= 1.1 * len(part)):
            return False
    return True


def find_secrets(text: str, min_cost: float = 9.0, kinds: tuple[str, ...] = KINDS) -> list[tuple[int, int, str, float]]:
    """Secrets of a text as (start, end, kind, guess cost), by start and then kind.

    Positions count code points; the end is exclusive.  Pattern matches may
    overlap across kinds.  A ``guess`` is a whole value that no pattern covers in
    full, that is no ordinary text (see :func:`is_ordinary`), and that takes at least
    ``10 ** min_cost`` guesses or that a pattern covers in part.
    """
    found = []
    if "assign" in kinds:
        found += [(*m.span(), 0, guess_cost(m[2])) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "access" in kinds:
        found += [(*m.span(), 1, guess_cost(m[0])) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    if "hex" in kinds:
        found += [(*m.span(), 2, guess_cost(m[0])) for m in _HEX.finditer(text) if len(m[0]) >= 32]
    if "guess" in kinds:
        base, judged = list(found), 0
        for m in _CONTEXT.finditer(text):
            start, end = m.span(1)
            if start < judged or any(a <= start and end <= b for a, b, _, _ in base):
                continue
            cost = guess_cost(m[1])
            if (cost >= min_cost or any(a < end and start < b for a, b, _, _ in base)) and not is_ordinary(m[1]):
                found.append((start, end, 3, cost))
                judged = end
    return [(a, b, KINDS[kind], cost) for a, b, kind, cost in sorted(found, key=lambda s: (s[0], s[2]))]


def _texts_with_secrets(part: pa.RecordBatch, min_cost: float) -> Iterator[tuple[int, str, list]]:
    """Row number, text and secrets of the rows that hold any; a quick search picks the rows and kinds to look at."""
    texts = pc.fill_null(part.column("text"), "")
    maybe = {kind: pc.match_substring_regex(texts, pattern).to_pylist() for kind, pattern in _MAYBE.items()}
    for i in range(len(texts)):
        kinds = tuple(kind for kind in KINDS if maybe[kind][i])
        if kinds:
            # What patterns cover decides which values are left to judge.
            text = texts[i].as_py()
            if secrets := find_secrets(text, min_cost, kinds):
                yield i, text, secrets


_SECRETS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string()), ("guess_cost", pa.float64())]))


def scan(docs: DataFrame, min_cost: float = 9.0) -> DataFrame:
    """List the secrets of every whole text: ``doc_id`` and ``secrets``, an array of spans.

    A null or empty text has an empty list.  Other columns are ignored; one row
    is returned per row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                spans: list[list] = [[] for _ in range(part.num_rows)]
                for i, _, secrets in _texts_with_secrets(part, min_cost):
                    spans[i] = [dict(zip(("start", "end", "kind", "guess_cost"), s)) for s in secrets]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(spans, _SECRETS)], names=["doc_id", "secrets"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, secrets array<struct<start: long, end: long, kind: string, guess_cost: double>>")


def redact(docs: DataFrame, placeholder: str = "[SECRET]", min_cost: float = 9.0) -> DataFrame:
    """Replace every secret in ``text`` by a placeholder; all rows and columns stay.

    Of assigned values, those that are ordinary text (see :func:`is_ordinary`) stay as well:
    ``token = self.tokenizer.encode(text)`` holds no secret.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                texts = part.column("text").to_pylist()
                for i, text, secrets in _texts_with_secrets(part, min_cost):
                    pieces, last = [], 0
                    for start, end, kind, _ in secrets:
                        if kind == "assign" and is_ordinary(_VALUE.match(text, _ASSIGN.match(text, start, end).start(2))[0]):
                            continue
                        if start >= last:
                            pieces += [text[last:start], placeholder]
                        last = max(last, end)
                    texts[i] = "".join([*pieces, text[last:]])
                at = part.schema.get_field_index("text")
                yield part.set_column(at, part.schema.field(at), pa.array(texts, part.schema.field(at).type))

    return docs.mapInArrow(run, docs.schema)
