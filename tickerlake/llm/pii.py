"""Personal data: exact patterns, and a semi-Markov conditional random field for the rest.

Patterns find email addresses, IP addresses, card and phone numbers. Around
every digit, at sign, assigned password and spelled dot the field then scores whole candidate segments of a few
words, by what the segment looks like as one piece, and picks boundaries and
kinds together. It adds phone numbers written without a country code, spelled
or spaced addresses, and credentials such as access keys and passwords.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import accumulate
from math import exp

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from tickerlake.llm.columns import add_columns, texts_of

KINDS = ("email", "ip", "card", "phone", "secret")
SPANS = "spans array<struct<kind:string, start:int, end:int, pattern:boolean>>"
#: Words in one segment at most.
SEGMENT = 5

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_domain = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+").match
#: Whatever can hold an IP address, card or phone number: each such run is searched alone.
_numbers = re.compile(r"\+?[0-9][\x20().0-9-]*").finditer
#: Only tried where a run of digits starts: a later start could not match either.
_ip = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}").finditer
_card = re.compile(r"[0-9](?:[\x20-]?[0-9])+").finditer
_phone = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]").match


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]+", "", text)


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the exact patterns: leftmost matches of each kind that pass its test, in the order of KINDS."""
    found: dict[str, list] = {k: [] for k in KINDS}
    free = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = start < at and _domain(text, at + 1)
        if domain:
            free = domain.end()
            found["email"].append((start, free))
        at = text.find("@", at + 1)
    for run in _numbers(text):
        a, b = run.span()
        if b - a < 7:
            continue
        for m in _ip(text, a, b):
            if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in m.group().split(".")):
                found["ip"].append(m.span())
        for m in _card(text, a, b):
            digits = _digits(m.group())
            if 13 <= len(digits) <= 19 and _luhn(digits):
                found["card"].append(m.span())
        phone = _phone(text, a, b)
        if phone and 9 <= len(_digits(phone.group())) <= 15:
            found["phone"].append(phone.span())
    return [(k, a, b) for k in KINDS for a, b in found[k]]


#: What a word looks like that may belong to personal data: a digit, an at sign, an assigned credential, a spelled dot.
_sign = re.compile(r"[0-9@]|(?i:(?:pass(?:word|wd)?|pwd|token|secret|api_?key)[=:]|(?<=\s)[(\[]?dot[)\]]?(?=\s))").search
_word = re.compile(r"\S+").match


def _before(text: str, end: int, floor: int) -> tuple[int, int] | None:
    """The word that ends before ``end``, if one space parts them and it starts at ``floor`` or later."""
    high = end - 1
    if high <= floor or not text[high].isspace() or text[high - 1].isspace():
        return None
    low = high
    while low > floor and not text[low - 1].isspace():
        low -= 1
    return low, high


def islands(text: str) -> Iterator[list[tuple[int, int]]]:
    """Runs of whole words around every sign of personal data: up to three words before it and one after."""
    words: list[tuple[int, int]] = []
    at = 0
    while sign := _sign(text, at):
        done = words[-1][1] if words else 0
        low = sign.start()
        while low > done and not text[low - 1].isspace():
            low -= 1
        near = [(low, _word(text, low).end())]
        while len(near) < 4 and (word := _before(text, near[0][0], done)):
            near.insert(0, word)
        at = near[-1][1]
        after = _word(text, at + 1)
        if after and not _sign(text, at, after.end()):
            near.append(after.span())
        if words and near[0][0] - done > 1:
            yield words
            words = []
        words += near
        at = near[-1][1]
    if words:
        yield words


def features(segment: str, before: str) -> list[str]:
    """What a candidate segment looks like as a whole, and the word before it."""
    digits = len(_digits(segment))
    core = segment.strip(".,;:!?\"'()")
    shape = re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]+", "9", core))
    return [
        f"shape {shape[:24]}", f"digits {min(digits, 20)}", f"words {segment.count(' ')}",
        f"credential {next((name for name, test in _CREDENTIALS.items() if test(core)), None)}",
        f"address {next((name for name, test in _ADDRESSES.items() if test(core)), None)}",
        f"at {'@' in core} {'.' in core}", f"card {13 <= digits <= 19 and _luhn(_digits(segment))}",
        f"ip {core.count('.') == 3 and core.replace('.', '').isdigit()}",
        f"before {re.sub(r'[0-9]+', '9', before.lower())[-12:] if before.lower().strip(':=') in _CUES else '-'}",
    ]


_CREDENTIALS = {
    "assigned": re.compile(r"(?i)(pass(word|wd)?|token|secret|api_?key|pwd)(\s*=|:)\s?\S").match,
    "key": re.compile(r"(?=[A-Z]*[0-9])(?=[0-9]*[A-Z])[A-Z0-9]{16,}").fullmatch,
    "hex": re.compile(r"(?=[0-9]*[a-f])(?=[a-f]*[0-9])[0-9a-f]{16,}").fullmatch,
}
_ADDRESSES = {
    "spelled": re.compile(r"(?i)[\w.+-]++ [(\[]?at[)\]]? [\w-]++ [(\[]?dot[)\]]? [a-z]+").fullmatch,
    "spaced": re.compile(r"[\w.+-]++ ?@ ?[\w-]++(?:\.[\w-]++)+").fullmatch,
}
#: Words that announce personal data or a credential.
_CUES = frozenset("= phone tel call mobile fax card visa ip host email mail password token secret key version".split())


@cache
def example_lines(count: int = 600) -> list[tuple[list[str], list[tuple[int, int, str]]]]:
    """Made-up lines to learn from: words, and the labelled segments in them."""
    r = random.Random(4)
    number = lambda n: "".join(r.choice("0123456789") for _ in range(n))
    hexa = lambda n: "".join(r.choice("0123456789abcdef") for _ in range(n))
    word = lambda: "".join(r.choice("aeinorstlmdu") for _ in range(r.randint(2, 9)))

    def card() -> str:
        digits = "4" + number(14)
        return next(digits + c for c in "0123456789" if _luhn(digits + c))

    make = [
        ("phone", lambda: r.choice(["({}) {}-{}", "{}-{}-{}", "{} {} {}", "+1 ({}) {}-{}"]).format(number(3), number(3), number(4))),
        ("email", lambda: r.choice(["{}.{}@{}.example.com", "{}{} @ {}.org", "{}{}@{}.net"]).format(word(), number(2), word())),
        ("email", lambda: r.choice(["{} @ {}.org", "{} at {} dot org", "{} (at) {} (dot) com"]).format(word(), word())),
        ("ip", lambda: ".".join(str(r.randint(1, 255)) for _ in range(4))),
        ("card", lambda: r.choice([card(), " ".join(re.findall("....", card()))])),
        ("secret", lambda: r.choice(["AKIA" + "".join(r.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567") for _ in range(16)), "password=" + hexa(18), "password=" + word() + word(), "pwd:" + word(), f'token = "{hexa(40)}"', "api_key: " + hexa(32)])),
        ("", lambda: r.choice([number(r.randint(1, 6)), number(1) + "." + number(1) + ".", number(4) + ",", f"{number(2)}:{number(2)}", f"{number(4)}-{number(2)}-{number(2)}", f"{number(3)},{number(3)}", word() + number(2), "$" + number(3), number(2) + "%", f"{number(1)}.{number(1)}.{number(1)}", number(10)])),
        ("", lambda: r.choice(["the dot on", "password: " + word(), "a dot of", "@ " + word(), "token: the"])),
    ]
    lines = []
    for _ in range(count):
        words, labels = [word(), r.choice([word(), "call", "version", "ip", "phone"])], []
        for kind, made in r.choices(make, [2, 2, 1, 1, 1, 3, 5, 2], k=r.randint(1, 2)):
            parts = (made() + r.choice(["", "", ".", ","])).split(" ")
            if kind:
                labels.append((len(words), len(words) + len(parts), kind))
            words += parts
            if r.random() < 0.5:
                words.append(word())
        lines.append((words, labels))
    return lines


class SegmentField:
    """Weights of segment features for every kind; segments of no kind are single words, and score zero."""

    def __init__(self, weights: dict[tuple[str, str], float] | None = None):
        self.weights = weights or {}

    def candidates(self, words: list[str]) -> Iterator[tuple[int, int, list[str]]]:
        for end in range(1, len(words) + 1):
            for start in range(max(0, end - SEGMENT), end):
                yield start, end, features(" ".join(words[start:end]), words[start - 1] if start else "")

    def _scored(self, candidates: Iterable[tuple[int, int, list[str]]]) -> Iterator[tuple[int, int, str, list[str], float]]:
        get = self.weights.get
        for a, b, seen in candidates:
            if b - a == 1:
                yield a, b, "", [], 0.0
            for kind in KINDS:
                yield a, b, kind, seen, sum(get((f, kind), 0.0) for f in seen)

    def learn(self, lines, rounds: int = 8, rate: float = 0.5) -> SegmentField:
        """Raise the likelihood of the labelled segmentations, a line at a time."""
        lines = [(words, labels, list(self.candidates(words))) for words, labels in lines]
        for step in range(rounds):
            for words, labels, candidates in lines:
                scored = list(self._scored(candidates))
                forward, backward = [1.0] + [0.0] * len(words), [0.0] * len(words) + [1.0]
                for a, b, _, _, s in scored:
                    forward[b] += forward[a] * exp(s)
                for a, b, _, _, s in sorted(scored, key=lambda x: -x[0]):
                    backward[a] += exp(s) * backward[b]
                truth = set(labels) | {(i, i + 1, "") for i in range(len(words)) if not any(a <= i < b for a, b, _ in labels)}
                for a, b, kind, seen, s in scored:
                    change = ((a, b, kind) in truth) - forward[a] * exp(s) * backward[b] / forward[-1]
                    if abs(change) > 1e-4:
                        for f in seen:
                            self.weights[f, kind] = max(-9.0, min(9.0, self.weights.get((f, kind), 0.0) + rate / (1 + step) * change))
        return self

    def best(self, words: list[str]) -> list[tuple[int, int, str]]:
        """The most likely segmentation, without its segments of no kind."""
        best: list = [(0.0, None)] + [(float("-inf"), None)] * len(words)
        for a, b, kind, _, s in self._scored(self.candidates(words)):
            if best[a][0] + s > best[b][0]:
                best[b] = (best[a][0] + s, (a, b, kind))
        segments, end = [], len(words)
        while end:
            segments.append(best[end][1])
            end = segments[-1][0]
        return [s for s in segments[::-1] if s[2]]


def all_spans(text: str, field: SegmentField) -> list[dict]:
    """Pattern spans, and those of the field that touch none of them, by kind and start."""
    known = pattern_spans(text)
    spans = [(k, a, b, True) for k, a, b in known]
    taken = sorted((a, b) for _, a, b in known)
    ends = list(accumulate((b for _, b in taken), max))
    for words in islands(text):
        for i, j, kind in field.best([text[a:b] for a, b in words]):
            low, high = words[i][0], words[j - 1][1]
            while high > low and text[high - 1] in ".,;:!?":
                high -= 1
            earlier = bisect_left(taken, (high,))  # patterns that start before the segment ends
            if not earlier or ends[earlier - 1] <= low:
                spans.append((kind, low, high, False))
    spans.sort(key=lambda s: (KINDS.index(s[0]), s[1]))
    return [{"kind": k, "start": a, "end": b, "pattern": p} for k, a, b, p in spans]


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Append ``spans`` of personal data to every whole text, as code point offsets with the end left out.

    ``pattern`` tells spans of the exact patterns from those of the field. A null
    or empty text has none; repeated rows are searched alike; a column already
    named ``spans`` is replaced.
    """
    field = docs.sparkSession.sparkContext.broadcast(SegmentField().learn(example_lines()).weights)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("pattern", pa.bool_())]))
    fields: list[StructField] = StructType.fromDDL(SPANS).fields

    def prepare():
        known = SegmentField(field.value)
        return lambda column: [pa.array([all_spans(t, known) for t in texts_of(column)], kind)]

    return add_columns(docs, text, fields, prepare)
