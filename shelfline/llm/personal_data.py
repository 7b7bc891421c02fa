"""Personal data and secrets in text.

Patterns find the well-formed cases: e-mail and IP addresses, card numbers and
phone numbers.  A semi-Markov conditional random field adds what they miss.
It works on runs of pieces (stretches without white space) that hold a digit
or an ``@``; all other text is outside by definition, so leaving it out
changes no result.  Every segment of up to ``MAX_PIECES`` pieces is scored by
features of the whole segment for each kind, and dynamic programming chooses
boundaries and kinds together.  The field is trained on what the patterns
find in a bounded number of texts, partly rewritten in looser forms.  These are
the texts of lowest hash in the whole corpus, with a share for each kind, so
that neither their order nor a kind's rarity keeps it from being learnt.

A NULL text is empty and has no spans.  Spans are ``kind:start:end`` in code
points, the end exclusive, by kind and then by start.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

KINDS = ["email", "ip", "card", "phone", "secret"]
OUTSIDE = "outside"
MAX_PIECES = 4
#: Texts with digits that training runs are taken from, and the most runs used.
MAX_TRAINING_TEXTS, MAX_TRAINING_RUNS = 1500, 1500
#: Texts that are added for each kind, and the runs of each kind that are used before any others.
KIND_TEXTS, KIND_RUNS = 200, 150
EPOCHS, RATE = 8, 0.5

_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SECRET = re.compile(r"\b(?:token|secret|password|api_key) ?[=:] ?\"?([0-9A-Za-z+/_-]{16,})")
#: What a text with each kind holds, for Spark's regular expressions.
_HINTS = {"email": r"@[A-Za-z0-9-]++\.[A-Za-z0-9-]", "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", "card": r"[0-9](?:[ -]?[0-9]){15}",
          "phone": r"\+[0-9][ ().0-9-]{6}", "secret": _SECRET.pattern}
_DIGITS = re.compile(r"[0-9]")
_TRIGGER = re.compile(r"[0-9@]")
_SPACE = re.compile(r"\s")
_EDGES = "\"'.,;:!?<>[]{}|*#$%&="

Span = tuple[int, int]


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def emails(text: str) -> list[Span]:
    found, end = [], 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            found.append((start, m.end()))
            end = m.end()
    return found


def ips(text: str) -> list[Span]:
    small = lambda part: len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255
    return [m.span() for m in _IP.finditer(text) if all(map(small, m.groups()))]


def cards(text: str) -> list[Span]:
    out = []
    for m in _CARD.finditer(text):
        if 16 <= m.end() - m.start() <= 37:
            digits = "".join(_DIGITS.findall(m[0]))
            if 16 <= len(digits) <= 19 and luhn(digits):
                out.append(m.span())
    return out


def phones(text: str) -> list[Span]:
    return [m.span() for m in _PHONE.finditer(text) if 8 <= len(_DIGITS.findall(m[0])) <= 15]


def pattern_spans(text: str) -> dict[str, list[Span]]:
    """What the patterns find, for the four kinds that have one."""
    if not _TRIGGER.search(text):
        return {k: [] for k in KINDS[:4]}
    return {"email": emails(text), "ip": ips(text), "card": cards(text), "phone": phones(text)}


def runs(text: str) -> Iterator[list[Span]]:
    """The spans of pieces with a digit or ``@``, neighbours together."""
    run: list[Span] = []
    at = 0
    while hit := _TRIGGER.search(text, at):
        start = hit.start()
        while start > at and not text[start - 1].isspace():
            start -= 1
        stop = _SPACE.search(text, hit.end())
        end = stop.start() if stop else len(text)
        if run and start - run[-1][1] != 1:
            yield run
            run = []
        run.append((start, end))
        at = end
    if run:
        yield run


def features(text: str, start: int, end: int, pieces: int) -> tuple[str, ...]:
    """What is true of a whole segment."""
    s = text[start:end].strip(_EDGES)
    digits = _DIGITS.findall(s)
    n, letters = len(digits), sum(c.isalpha() for c in s[:200])
    before = text[max(0, start - 12):start].lower()
    found = [f"pieces={pieces}", f"digits={n if n < 20 else 20}", f"letters={min(3, letters.bit_length())}"]
    checks = {
        "at": s.count("@") == 1, "address": s.count("@") == 1 and "." in s.partition("@")[2].strip("."),
        "plus": s.startswith("+"), "dots": s.count(".") == 3 and n + 3 == len(s), "phone length": not letters and 8 <= n <= 15,
        "grouped": not letters and pieces > 1, "brackets": "(" in s, "card length": not letters and 16 <= n <= 19,
        "luhn": not letters and 16 <= n <= 19 and luhn("".join(digits)),
        "octets": s.count(".") == 3 and all(p.isdigit() and len(p) < 4 and int(p) < 256 for p in s.split(".")),
        "mixed long": letters > 3 and n > 3 and len(s) >= 24 and s.isalnum(), "assigned": before.rstrip(' "').endswith(("=", ":"))}
    return (*found, *[k for k, v in checks.items() if v], "any")


class SegmentField:
    """Weights of a semi-Markov conditional random field over runs of pieces."""

    def __init__(self, weights: dict[tuple[str, str], float] | None = None):
        self.weights = weights or {}

    def segments(self, text: str, run: list[Span]) -> list[list[tuple[int, tuple[str, ...]]]]:
        """For each end, the starts of possible segments and their features."""
        return [[(i, features(text, run[i][0], run[j][1], j - i + 1)) for i in range(max(0, j - MAX_PIECES + 1), j + 1)] for j in range(len(run))]

    def scores(self, found: tuple[str, ...], single: bool) -> dict[str, float]:
        """A segment's score by kind; only single pieces are outside, at zero."""
        out = {k: sum(self.weights.get((k, f), 0.0) for f in found) for k in KINDS}
        return {OUTSIDE: 0.0, **out} if single else out

    def decode(self, text: str, run: list[Span]) -> list[tuple[str, int, int]]:
        """The best kinds and first and last pieces of the entities in a run."""
        best, back = [0.0], [None]
        for j, options in enumerate(self.segments(text, run)):
            score, _, *step = max((best[i] + s, k == OUTSIDE, i, k) for i, found in options for k, s in self.scores(found, i == j).items())
            best.append(score)
            back.append(step)
        out, j = [], len(run)
        while j:
            i, kind = back[j]
            if kind != OUTSIDE:
                out.append((kind, i, j - 1))
            j = i
        return out[::-1]

    def train(self, examples: list[tuple[str, list[Span], dict[Span, str]]]) -> "SegmentField":
        """Raise the likelihood of the given entities (by first and last piece), by gradient steps of shrinking size."""
        prepared = [(self.segments(text, run), gold) for text, run, gold in examples]
        squares: dict[tuple[str, str], float] = {}
        for _ in range(EPOCHS):
            for ends, gold in prepared:
                scored = [[(i, found, self.scores(found, i == j)) for i, found in options] for j, options in enumerate(ends)]
                n = len(ends)
                forward = [0.0] + [-math.inf] * n
                for j, options in enumerate(scored):
                    forward[j + 1] = _log_sum([forward[i] + s for i, _, by in options for s in by.values()])
                backward = [-math.inf] * n + [0.0]
                terms: list[list[float]] = [[] for _ in range(n + 1)]
                for j in range(n - 1, -1, -1):
                    backward[j + 1] = _log_sum(terms[j + 1]) if j + 1 < n else 0.0
                    for i, _, by in scored[j]:
                        terms[i] += [s + backward[j + 1] for s in by.values()]
                step: dict[tuple[str, str], float] = {}
                for j, options in enumerate(scored):
                    for i, found, by in options:
                        for k, s in by.items():
                            if k != OUTSIDE:
                                off = (gold.get((i, j)) == k) - math.exp(min(0.0, forward[i] + s + backward[j + 1] - forward[n]))
                                if abs(off) > 1e-4:
                                    for f in found:
                                        step[k, f] = step.get((k, f), 0.0) + off
                for key, g in step.items():
                    squares[key] = squares.get(key, 1.0) + g * g
                    self.weights[key] = self.weights.get(key, 0.0) + RATE * g / math.sqrt(squares[key])
        return self


def _log_sum(values: list[float]) -> float:
    most = max(values)
    return most if most == -math.inf else most + math.log(sum(math.exp(v - most) for v in values))


def _example(text: str, run: list[Span]) -> tuple[str, list[Span], dict[Span, str]]:
    """A run cut out with what is before it, and the entities that the patterns find there."""
    shift = max(0, run[0][0] - 12)
    text, run = text[shift:run[-1][1]], [(a - shift, b - shift) for a, b in run]
    spans = [(k, s) for k, found in pattern_spans(text).items() for s in found] + [("secret", m.span(1)) for m in _SECRET.finditer(text)]
    gold: dict[Span, str] = {}
    taken: set[int] = set()
    for kind, (start, end) in spans:
        inside = [i for i, (a, b) in enumerate(run) if a < end and b > start]
        if inside and len(inside) <= MAX_PIECES and not taken & set(inside):
            gold[inside[0], inside[-1]] = kind
            taken |= set(inside)
    return text, run, gold


def _looser(example: tuple[str, list[Span], dict[Span, str]]) -> tuple[str, list[Span], dict[Span, str]] | None:
    """The same phone number without its plus sign, or the same card number in groups of four."""
    text, run, gold = example
    if len(gold) != 1 or len(run) > MAX_PIECES:
        return None
    ((first, last), kind), = gold.items()
    if (first, last) != (0, len(run) - 1):
        return None
    start, body = run[0][0], text[run[0][0]:]
    if kind == "phone":
        body = body.replace("+", "", 1)
    elif kind == "card" and len(run) == 1:
        body = " ".join(body[i:i + 4] for i in range(0, 16, 4)) + body[16:]
    else:
        return None
    text = text[:start] + body
    found = next(runs(text[start:]), [])
    if not 0 < len(found) <= MAX_PIECES:
        return None
    return text, [(a + start, b + start) for a, b in found], {(0, len(found) - 1): kind}


def training_texts(docs: DataFrame) -> DataFrame:
    """The ``text`` of lowest hash among all with a digit or ``@``, and among those that seem to hold each kind."""
    text = F.col("text")
    kinds = F.array_compact(F.array(F.lit(OUTSIDE), *[F.when(text.rlike(hint), k) for k, hint in _HINTS.items()]))
    some = docs.filter(text.rlike("[0-9@]")).select("text", F.xxhash64("text").alias("hash"))
    rank = F.row_number().over(Window.partitionBy("kind").orderBy("hash"))
    chosen = (some.select("hash", F.explode(kinds).alias("kind")).distinct().withColumn("rank", rank)
              .filter(F.col("rank") <= max(MAX_TRAINING_TEXTS, KIND_TEXTS))
              .filter(F.col("rank") <= F.when(F.col("kind") == OUTSIDE, MAX_TRAINING_TEXTS).otherwise(KIND_TEXTS)))
    return some.join(F.broadcast(chosen.select("hash").distinct()), "hash", "left_semi").select("text")


def train_field(docs: DataFrame) -> SegmentField:
    """A field trained on runs of a bounded sample of all texts."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[str] = set()
        for batch in batches:
            kept = []
            for text in set(batch.column(0).to_pylist()) - seen:
                seen.add(text)
                held = dict.fromkeys([OUTSIDE, *KINDS], 0)
                for number, run in enumerate(r for r in runs(text) if len(r) <= 12 and r[-1][1] - r[0][0] < 400):
                    kinds = set(_example(text, run)[2].values())
                    if number < 8 or any(held[k] < 8 for k in kinds):
                        kept.append(text[max(0, run[0][0] - 12):run[-1][1]])
                    for k in kinds:
                        held[k] += 1
            yield pa.RecordBatch.from_arrays([pa.array(kept, pa.string())], ["run"])
    examples = []
    for text, in sorted(training_texts(docs).mapInArrow(cut, "run string").distinct().collect()):
        for run in runs(text):
            examples.append(_example(text, run))
    examples.sort(key=lambda e: hashlib.md5(e[0].encode()).digest())
    first = {i for k in KINDS for i in [i for i, e in enumerate(examples) if k in e[2].values()][:KIND_RUNS]}
    order = sorted(range(len(examples)), key=lambda i: i not in first)[:MAX_TRAINING_RUNS]
    examples = [examples[i] for i in sorted(order)]
    return SegmentField().train(examples + [x for x in map(_looser, examples[::2]) if x])


def field_spans(text: str, field: SegmentField, known: dict[str, list[Span]]) -> dict[str, list[Span]]:
    """The field's spans that touch none of the ``known`` ones."""
    taken: list[Span] = []  # without overlaps, so that few of them can touch a span
    for start, end in sorted(s for spans in known.values() for s in spans):
        if taken and start < taken[-1][1]:
            taken[-1] = (taken[-1][0], max(end, taken[-1][1]))
        else:
            taken.append((start, end))
    out: dict[str, list[Span]] = {}
    at = 0
    for run in runs(text):
        while at < len(taken) and taken[at][1] <= run[0][0]:
            at += 1
        if at < len(taken) and taken[at][0] <= run[0][0] + 1 and taken[at][1] >= run[-1][1] - 1:
            continue
        for kind, first, last in field.decode(text, run):
            start, end = run[first][0], run[last][1]
            while start < end and text[start] in _EDGES:
                start += 1
            while end > start and text[end - 1] in _EDGES:
                end -= 1
            after = bisect_left(taken, (end,))
            if start < end and not (after and taken[after - 1][1] > start):
                out.setdefault(kind, []).append((start, end))
    return out


def _joined(spans: dict[str, list[Span]]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k in KINDS for a, b in sorted(spans.get(k, ())))


def all_spans(text: str, field: SegmentField) -> tuple[dict[str, list[Span]], dict[str, list[Span]]]:
    """The patterns' spans, and these with the field's."""
    base = pattern_spans(text)
    if not _TRIGGER.search(text):
        return base, base
    more = field_spans(text, field, base)
    return base, {k: base.get(k, []) + more.get(k, []) for k in KINDS}


@lru_cache(maxsize=4)
def _field(weights: tuple) -> SegmentField:
    return SegmentField(dict(weights))


def find_personal_data(docs: DataFrame, field: SegmentField | None = None) -> DataFrame:
    """One row per document: how much the patterns find of each kind, a digest of it, and all spans."""
    weights = tuple((field or train_field(docs)).weights.items())
    names = ["doc_id", *[f"n_{k}" for k in KINDS[:4]], "base_sha256", "spans"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trained = _field(weights)
        for batch in batches:
            rows = []
            for text in batch.column(1):
                base, every = all_spans(text.as_py() or "", trained)
                rows.append((*[len(base[k]) for k in KINDS[:4]], hashlib.sha256(_joined(base).encode()).hexdigest(), _joined(every)))
            columns = list(zip(*rows)) or [[]] * 6
            yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(c, pa.int64()) for c in columns[:4]],
                                              *[pa.array(c, pa.string()) for c in columns[4:]]], names)
    kind = "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(find, kind)


def mask(text: str, spans: dict[str, list[Span]]) -> str:
    """The text with each span, or stretch of overlapping spans, replaced by its kind in brackets."""
    out, at = [], 0
    for start, end, kind in sorted((a, b, k) for k, found in spans.items() for a, b in found):
        if start >= at:
            out += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def mask_personal_data(docs: DataFrame, field: SegmentField | None = None) -> DataFrame:
    """``docs`` with personal data masked in ``text`` and ``n_chars`` set anew; other columns and NULL texts stay."""
    weights = tuple((field or train_field(docs)).weights.items())
    place = docs.columns.index("text")

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trained = _field(weights)
        for batch in batches:
            texts = [None if t is None else mask(t, all_spans(t, trained)[1]) if _TRIGGER.search(t) else t for t in batch.column(place).to_pylist()]
            yield batch.set_column(place, batch.schema.field(place), pa.array(texts, batch.schema.field(place).type))
    masked = docs.mapInArrow(rewrite, docs.schema)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked
