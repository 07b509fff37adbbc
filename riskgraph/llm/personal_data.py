"""Personal data in texts: rules for the plain forms, boosted trees for the rest.

Plain e-mail addresses, IP addresses, card numbers and international phone
numbers are found by their format alone.  For other forms, generators propose
many spans that may overlap, and gradient-boosted trees judge each by its format
and the words before it.  The score a span needs is calibrated per kind on
examples that the trees have not seen.
"""

from __future__ import annotations

import math
import random
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import islice

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskgraph.llm.arrow_batches import map_texts, sent_to_tasks
from riskgraph.llm.boosting import BoostedTrees

KINDS = ("email", "ip", "card", "phone", "secret")
BASE_KINDS = KINDS[:4]
# Labelled examples that are made to fit and to calibrate the trees.
EXAMPLES = 6000
# Share of the selected spans of each kind that must be right when calibrating.
PRECISION = 0.98

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Every number of the kinds below lies within one such run.
_NUMERIC = re.compile(r"[0-9+][\x20()+.0-9-]*")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGIT = re.compile("[^0-9]+")

# What the generators propose, by kind.
_SPELLED = re.compile(r"(?<![A-Za-z0-9._-])[A-Za-z0-9._-]++(?: at | ?[\[(]at[\])] ?)[A-Za-z0-9-]{1,63}"
                      r"(?:(?: dot | ?[\[(]dot[\])] ?|\.)[A-Za-z]{2,12}){1,3}")
_DIGIT_RUN = re.compile(r"\(?[0-9]++(?:[\x20()./-]{1,2}[0-9]++)*+")
_DIGITS = re.compile(r"\(?[0-9]+")
# Digits of the numbers that are proposed, by kind.
_LENGTHS = {"phone": (7, 15), "card": (12, 19)}
_FEWEST, _MOST = 7, 19
# Spans that are judged at a time, so that tables of numbers need no more memory than other texts.
_AT_ONCE = 10_000
_COLONS = re.compile(r"(?<![0-9A-Za-z:])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){3,7}(?![0-9A-Za-z:])")
_TOKEN = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+={0,2}")

# Words before a span that tell what it is; the last list speaks against personal data.
_HINTS = [re.compile(rf"\b(?:{words})\b", re.I) for words in (
    "e-?mail|mail|write|contact|reach|address", "ip|host|server|client|login|peer",
    "card|visa|mastercard|credit|debit|account|iban|paid with",
    "phone|tel|telephone|call|mobile|cell|fax|ring|whatsapp",
    "token|key|secret|password|passwd|pwd|api|bearer|credential|auth",
    "order|invoice|isbn|issn|version|release|page|part|model|item|date|year|since|commit|checksum|sha1|sha256|md5|"
    "population|total|sum|doi|figure|table|section")]
_CONTEXT = 32


def luhn(digits: str) -> bool:
    """Whether a digit string has a valid Luhn check digit."""
    twice = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (twice + sum(map(int, digits[::-2]))) % 10 == 0


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of the plain forms, leftmost first and without overlaps within a kind."""
    found = []
    at, free = text.find("@"), 0
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            free = domain.end()
            found.append(("email", start, free))
        at = text.find("@", max(at + 1, free))
    for run in _NUMERIC.finditer(text):
        if run.end() - run.start() < 7:
            continue
        part, offset = run[0], run.start()
        if part.count(".") > 2:
            found += [("ip", offset + m.start(), offset + m.end()) for m in _IP.finditer(part)
                      if all(len(x := p.lstrip("0")) < 4 and int(x or 0) < 256 for p in m[0].split("."))]
        found += [("card", offset + m.start(), offset + m.end()) for m in _CARD.finditer(part)
                  if 12 <= len(digits := _NOT_DIGIT.sub("", m[0])) <= 19 and luhn(digits)]
        if "+" in part:
            found += [("phone", offset + m.start(), offset + m.end()) for m in _PHONE.finditer(part)
                      if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _numbers(text: str) -> Iterator[tuple[str, int, int]]:
    """Every span of whole digit groups within a run that is grouped as phone or card numbers are.

    Phone numbers have up to five groups of two digits or more after the first, as in
    ``1 202 555 0147``; in card numbers, only the last may have fewer than four.
    """
    for run in _DIGIT_RUN.finditer(text):
        if run.end() - run.start() < _FEWEST:
            continue
        groups = [m.span() for m in _DIGITS.finditer(text, *run.span())]
        sizes = [end - start - (text[start] == "(") for start, end in groups]
        first = 1 if run.start() and (text[run.start() - 1] == "." or text[run.start() - 1].isalnum()) else 0
        last = len(groups) - (run.end() < len(text) and text[run.end()].isalnum())
        for k in range(first, last):
            digits, card = 0, True
            for n in range(k, last):
                card = card and (n == k or sizes[n - 1] >= 4)
                phone = n - k <= 5 and (n == k or sizes[n] > 1)
                digits += sizes[n]
                if digits > _MOST or not (card or phone):
                    break
                for kind, fits in (("phone", phone), ("card", card)):
                    if fits and _LENGTHS[kind][0] <= digits <= _LENGTHS[kind][1]:
                        yield kind, groups[k][0], groups[n][1]


def proposals(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans that may be personal data, of high recall; they may overlap."""
    if "dot" in text or " at " in text or "at)" in text or "at]" in text:
        yield from (("email", *m.span()) for m in _SPELLED.finditer(text))
    if re.search("[0-9]", text):
        yield from _numbers(text)
        if ":" in text:
            yield from (("ip", *m.span()) for m in _COLONS.finditer(text))
        yield from (("secret", *m.span()) for m in _TOKEN.finditer(text) if re.search("[0-9]", m[0]))


def _goes_on(span: str, beside: str) -> int:
    """Whether digits follow next to a span: 2 behind a separator that the span has too, 1 behind another."""
    return 0 if not any(map(str.isdigit, beside)) else 2 if beside[0] in span else 1


def _hints(text: str, start: int) -> list[bool]:
    """Which lists have a word before a span."""
    before = text[max(0, start - _CONTEXT):start]
    return [bool(h.search(before)) for h in _HINTS]


def features(text: str, kind: str, start: int, end: int, hints: list[bool] | None = None) -> list[float]:
    """Numbers that describe a span's format, the words before it and whether digits go on around it."""
    span, before = text[start:end], text[max(0, start - _CONTEXT):start]
    digits = _NOT_DIGIT.sub("", span)
    groups = [len(g) for g in re.findall("[0-9]+", span)]
    letters = sum(map(str.isalpha, span))
    spread = -sum(n / len(span) * math.log2(n / len(span)) for n in Counter(span).values())
    return [KINDS.index(kind), len(span), len(digits), letters, len(span) - letters - len(digits),
            len(groups), max(groups, default=0), min(groups, default=0), spread,
            luhn(digits) if digits else 0, int(digits[:1] or -1), span.count("("), span.count("/"),
            span.count(":"), "dot" in span, any(c.isupper() for c in span) and any(c.islower() for c in span),
            before[-1:] in ('"', "'", "=", ":"), _goes_on(span, before[:-3:-1]),
            _goes_on(span, text[end:end + 2]), groups[0] if groups else 0, groups[-1] if groups else 0, *(hints or _hints(text, start))]


def made_examples(count: int, seed: int) -> list[tuple[str, str, int, int, int]]:
    """Made-up labelled spans ``(text, kind, start, end, label)``; no real data."""
    rnd = random.Random(seed)
    word = lambda: "".join(rnd.choice("aeioulnrst") + rnd.choice("bcdfghklmnprst") for _ in range(rnd.randint(1, 4)))
    number = lambda n: "".join(rnd.choice("0123456789") for _ in range(n))
    mixed = lambda n, letters: "".join(rnd.choice(letters) for _ in range(n))
    full = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    at, dot = (lambda: rnd.choice([" at ", " (at) ", "[at]", "(at)"])), (lambda: rnd.choice([" dot ", "(dot)", "[dot]", " [dot] "]))
    forms = [
        ("email", 1, ["contact", "mail", "write to", ""], lambda: f"{word()}{at()}{word()}{dot()}{rnd.choice(['com', 'org', 'net', 'de'])}"),
        ("email", 0, ["we met", "he looked", ""], lambda: f"{word()} at {word()}.{rnd.choice(['The', 'And', 'It', word()])}"),
        ("ip", 1, ["host", "from", "login", ""], lambda: ":".join(mixed(4, "0123456789abcdef") for _ in range(8))),
        ("ip", 0, ["at", "time", "score"], lambda: ":".join(number(2) for _ in range(4))),
        ("phone", 1, ["call", "tel", "phone", "mobile", "fax", ""], lambda: f"({number(3)}) {number(3)}-{number(4)}"),
        ("phone", 1, ["call", "tel", "phone", "mobile", "fax"], lambda: f"0{number(3)} {number(7)}"),
        ("phone", 1, ["call", "phone", ""], lambda: f"{number(3)}-{number(3)}-{number(4)}"),
        ("phone", 0, ["order", "invoice", "isbn", "total", "item", ""], lambda: number(rnd.randint(7, 19))),
        ("phone", 0, ["since", "date", "on", ""], lambda: f"{rnd.randint(1900, 2030)}-{number(2)}-{number(2)}"),
        ("phone", 0, ["since", "date", "on", ""], lambda: f"{number(2)}/{number(2)}/{rnd.randint(1900, 2030)}"),
        ("phone", 0, ["card", "account", ""], lambda: " ".join(number(4) for _ in range(4))),
        ("card", 1, ["card", "visa", "account", "paid with", ""], lambda: rnd.choice("3456") + number(15)),
        ("card", 1, ["card", "visa", "account", ""], lambda: f"{rnd.choice('3456')}{number(3)}/{number(4)}/{number(4)}/{number(4)}"),
        ("card", 0, ["order", "invoice", "isbn", "total", "item", ""], lambda: number(rnd.choice([7, 8, 9, 10, 11, 12, 13, 20, 22]))),
        ("card", 0, ["call", "tel", "since", ""], lambda: f"{number(3)} {number(3)} {number(4)}"),
        ("secret", 1, ["token =", "key:", "api key", "password =", "secret ="], lambda: mixed(rnd.choice([20, 32, 40, 64]), rnd.choice(["0123456789abcdef", full]))),
        ("secret", 1, ["", "use"], lambda: rnd.choice(["sk-", "ghp_", "AKIA"]) + mixed(rnd.choice([24, 32, 36]), full)),
        ("secret", 0, ["commit", "sha1", "checksum", "md5"], lambda: mixed(rnd.choice([32, 40, 64]), "0123456789abcdef")),
        ("secret", 0, ["", "see", "page"], lambda: "-".join([word(), word(), word(), number(rnd.randint(1, 4)), word()])),
        ("secret", 0, ["", "see", "page"], lambda: "/".join([word(), word(), number(rnd.randint(1, 4)), word(), word()])),
    ]
    out = []
    for _ in range(count):
        kind, label, hints, form = rnd.choice(forms)
        hint, quote = rnd.choice(hints), rnd.choice(["", '"'])
        lead = " ".join([*(word() for _ in range(rnd.randint(2, 5))), *([hint] if hint else [])])
        span = form()
        start = len(lead) + 1 + len(quote)
        after = word()
        if label and kind in ("phone", "card") and rnd.random() < 0.6:
            # Other numbers follow or precede: only the span itself is right.
            quote, start = "", len(lead) + 1
            other = rnd.choice([form, lambda: number(rnd.randint(1, 4))])()
            if rnd.random() < 0.3:
                span, start, own = f"{other} {span}", start + len(other) + 1, len(span)
            else:
                span, own = f"{span} {other}", len(span)
            text = f"{lead} {span} {after}"
            if rnd.random() < 0.5:
                wrong = [(a, b) for _, a, b in _numbers(text) if (a, b) != (start, start + own)
                         and a < start + own and b > start]
                if wrong:
                    out.append((text, kind, *rnd.choice(wrong), 0))
                    continue
            out.append((text, kind, start, start + own, 1))
            continue
        out.append((f"{lead} {quote}{span}{quote} {after}", kind, start, start + len(span), label))
    return out


class SpanJudge:
    """Boosted trees over proposed spans, with the log-odds that each kind must reach."""

    def __init__(self, examples: int = EXAMPLES, seed: int = 7):
        made = made_examples(examples, seed)
        x = np.array([features(t, k, s, e) for t, k, s, e, _ in made], dtype=float)
        y = np.array([label for *_, label in made])
        fit = np.arange(len(made)) % 4 > 0
        self.model = BoostedTrees().fit(x[fit], y[fit])
        scores = self.model.log_odds(x[~fit])
        self.least = {kind: self._threshold(scores[x[~fit, 0] == k], y[~fit][x[~fit, 0] == k])
                      for k, kind in enumerate(KINDS)}

    @staticmethod
    def _threshold(scores: np.ndarray, labels: np.ndarray) -> float:
        """The lowest score from which on enough spans are right."""
        order = np.argsort(-scores)
        right = np.cumsum(labels[order]) / np.arange(1, len(order) + 1)
        last = np.r_[np.diff(scores[order]) != 0, True]  # equal scores are selected together
        good = np.flatnonzero((right >= PRECISION) & last)
        return float(scores[order][good[-1]]) if len(good) else math.inf

    def select(self, text: str, taken: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
        """Proposed spans that reach their kind's score; of overlapping ones the best stays."""
        proposed, good = proposals(text), []
        while spans := list(islice(proposed, _AT_ONCE)):
            hints = {start: _hints(text, start) for _, start, _ in spans}
            scores = self.model.log_odds(np.array([features(text, *s, hints[s[1]]) for s in spans], dtype=float))
            good += [(-score, s[1] - s[2], s[1], s[2], s[0]) for s, score in zip(spans, scores) if score >= self.least[s[0]]]
        good.sort()
        # The best first, of equal ones the longest; what overlaps a span already there goes.
        places, chosen = _separate((s, e) for _, s, e in taken), []
        for _, _, start, end, kind in good:
            k = bisect_left(places, (start, end))
            if (k < len(places) and places[k][0] < end) or (k and places[k - 1][1] > start):
                continue
            places.insert(k, (start, end))
            chosen.append((kind, start, end))
        return sorted(chosen, key=lambda s: s[1])


def _separate(spans) -> list[tuple[int, int]]:
    """The spans in order, overlapping ones joined."""
    joined: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if joined and start < joined[-1][1]:
            joined[-1] = (joined[-1][0], max(end, joined[-1][1]))
        else:
            joined.append((start, end))
    return joined


_SPANS = "array<struct<kind:string,start:int,end:int>>"


def find_personal_data(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``base_spans`` (plain forms) and ``spans`` (those and the ones the trees select).

    Spans are ``(kind, start, end)`` in characters, end exclusive, ordered by start.
    Null and empty texts have none; whole texts are searched.
    """
    judge = sent_to_tasks(docs.sparkSession, SpanJudge())  # a fixed number of small trees

    def find(value: str | None) -> tuple:
        base = base_spans(value or "")
        every = sorted(base + judge().select(value or "", base), key=lambda s: (s[1], KINDS.index(s[0])))
        return tuple([dict(zip(("kind", "start", "end"), s)) for s in spans] for spans in (base, every))

    return map_texts(docs, text, lambda: find, f"base_spans {_SPANS}, spans {_SPANS}", keep)


def redacted(text: str, spans: str) -> Column:
    """The text with each span replaced by its kind, as in ``<EMAIL>``; overlapping spans become one."""
    step = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def replace(done: Column, span: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        mark = F.when(span["start"] >= done["at"], F.concat(gap, F.lit("<"), F.upper(span["kind"]), F.lit(">")))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                        F.concat(done["out"], F.coalesce(mark, F.lit(""))).alias("out"))

    return F.when(F.size(spans) > 0, F.aggregate(
        spans, step, replace, lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))
    ).otherwise(F.col(text))
