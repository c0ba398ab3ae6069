"""Personal data in texts: mail and IP addresses, card and phone numbers.

Fixed patterns find what is written in full.  A skip-chain conditional random
field finds what they miss: each long number or address of a text is a token,
neighbours form a chain, and tokens with the same digits or the same mail name
are tied by skip edges.  A number that is given in full once is then known
wherever it is repeated in another form.  Loopy message passing weighs all
tokens of a text together; a token whose likeliest label is a kind of personal
data becomes a span, unless a pattern found it already.

The field's weights are fitted to invented sentences by pseudo-likelihood, in
well under a second.  Null and empty texts have no spans.  Positions count code
points, the end is exclusive.
"""

from __future__ import annotations

import hashlib
import random
import re
from dataclasses import dataclass
from functools import cache
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
OTHER = len(KINDS)  # the label of tokens that are no personal data
SWEEPS = 30  # of message passing; texts have settled long before

_MAYBE = re.compile(r"@|[0-9][0-9 .()-]{5,}[0-9]")
_NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBER = re.compile(
    r"(?<![0-9A-Za-z])(?:(?:\+[0-9]{1,3}[ .-]?)?\([0-9]{2,4}\)[ .-]?[0-9]{3,4}[ .-]?[0-9]{3,4}"
    r"|[0-9]{4}(?: [0-9]{4}){3}|\+?[0-9]++(?:[.-][0-9]++)*+)(?![0-9A-Za-z])"
)
_CUES = (
    re.compile(r"(?:mail|write to)\W*$", re.I),
    re.compile(r"(?:\bip|host|server|address)\W*$", re.I),
    re.compile(r"(?:card|visa|credit|paid with)\W*$", re.I),
    re.compile(r"(?:phone|call|tel|fax|mobile|number is)\W*$", re.I),
    re.compile(r"(?:order|invoice|version|id|no\.|ref|isbn|#|[$€£])\W*$", re.I),
)


def luhn(digits: str) -> bool:
    """Whether the last digit checks the others."""
    twice = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in twice)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of what the fixed patterns find, by kind and start."""
    spans, floor, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > floor and text[start - 1] in _NAME:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            spans.append((0, start, domain.end()))
        floor = domain.end() if domain else at + 1
        at = text.find("@", floor)
    spans += [(1, *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m.groups())]
    for found in _CARD.finditer(text):
        if found.end() - found.start() >= 13 and 13 <= len(digits := _digits(found[0])) <= 19 and luhn(digits):
            spans.append((2, *found.span()))
    if "+" in text:
        spans += [(3, *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return spans


@dataclass
class Token:
    """A long number or an address, what it looks like, and what it repeats."""

    start: int
    end: int
    features: list[float]
    key: str


def tokens_of(text: str, spans: list[tuple[int, int, int]]) -> list[Token]:
    """The tokens of a text in order; ``spans`` are those of the fixed patterns."""
    pieces = [(s, e) for kind, s, e in spans if kind == 0]
    pieces += [m.span() for m in _NUMBER.finditer(text) if m.end() - m.start() >= 7]
    out, sure = [], sorted((s, e, kind) for kind, s, e in spans)
    k = 0
    for start, end in sorted(pieces):
        body = text[start:end]
        digits = _digits(body)
        if "@" not in body and len(digits) < 4:
            continue
        while k < len(sure) and sure[k][1] <= start:
            k += 1
        known = {kind for s, e, kind in sure[k : k + 8] if s < end and start < e}
        before = text[max(0, start - 16) : start]
        count = len(digits)
        features = [1.0, *(kind in known for kind in range(len(KINDS)))]
        features += ["(" in body, body.count(".") == 3, body.count("-") == 1 and count in (7, 10), 7 <= count <= 8, 9 <= count <= 12, 13 <= count <= 19 and luhn(digits), count >= 13]
        features += [cue.search(before) is not None for cue in _CUES]
        key = body.split("@")[0].lower() if "@" in body else digits[-7:] if count >= 7 else body
        out.append(Token(start, end, [float(f) for f in features], key))
    return out


def _edges(texts: list[list[Token]]) -> np.ndarray:
    """(token, token, type) over the tokens of all texts: 0 next to each other, 1 alike."""
    edges, base = [], 0
    for tokens in texts:
        last: dict[str, int] = {}
        for i, token in enumerate(tokens, base):
            if i > base:
                edges.append((i - 1, i, 0))
            if token.key in last:
                edges.append((last[token.key], i, 1))
            last[token.key] = i
        base += len(tokens)
    return np.array(edges, dtype=np.int64).reshape(-1, 3)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=-1, keepdims=True))
    return x / x.sum(axis=-1, keepdims=True)


@dataclass
class Field:
    """Weights of the random field: per feature, and per edge type and label pair."""

    unary: np.ndarray
    pair: np.ndarray

    def labels(self, texts: list[list[Token]]) -> np.ndarray:
        """The likeliest label of each token after loopy message passing."""
        own = np.array([t.features for tokens in texts for t in tokens]) @ self.unary
        edges = _edges(texts)
        source = np.concatenate([edges[:, 0], edges[:, 1]])
        target = np.concatenate([edges[:, 1], edges[:, 0]])
        factor = np.exp(np.concatenate([self.pair[edges[:, 2]], self.pair[edges[:, 2]]]))
        messages = np.zeros((len(source), len(KINDS) + 1))
        back = np.roll(np.arange(len(source)), len(edges))
        for _ in range(SWEEPS):
            belief = own.copy()
            np.add.at(belief, target, messages)
            sent = np.einsum("ei,eij->ej", _softmax(belief[source] - messages[back]), factor)
            new = np.log(sent / sent.sum(axis=1, keepdims=True))
            settled = np.abs(new - messages).max(initial=0.0) < 1e-4
            messages = (messages + new) / 2
            if settled:
                break
        belief = own.copy()
        np.add.at(belief, target, messages)
        return belief.argmax(axis=1)


def invented_examples(count: int = 600) -> list[tuple[str, list[int]]]:
    """Made-up texts with the label of each of their tokens, always the same ones."""
    draw = random.Random(20)
    number = lambda n: "".join(draw.choice("0123456789") for _ in range(n))

    def card() -> str:
        body = number(15)
        return next(body + d for d in "0123456789" if luhn(body + d))

    def mention() -> tuple[int, list[str]]:
        kind = draw.randrange(len(KINDS) + 1)
        if kind == 0:
            return kind, [f"write to {draw.choice(('ann', 'bo', 'kim'))}{number(3)}@mail.example"] * 2
        if kind == 1:
            full = ".".join(str(draw.randrange(256)) for _ in range(4))
            return kind, [f"host {full}", full]
        if kind == 2:
            full = card()
            return kind, [draw.choice(("card ", "", "")) + full, f"{full[:4]} {full[4:8]} {full[8:12]} {full[12:]}", f"{full[:4]}.{full[4:8]}.{full[8:12]}.{full[12:]}"]
        if kind == 3:
            area, end = number(3), f"{number(3)}-{number(4)}"
            return kind, [f"call +1 ({area}) {end}", f"+1 ({area}) {end}", f"({area}) {end}", end, end.replace("-", "")]
        n = draw.choice((7, 8, 10, 12, 14, 16, 20))
        other = draw.choice((number(n), number(n), f"2026-{number(2)}-{number(2)}", f"{number(3)}-{number(4)}", f"version {number(1)}.{number(2)}.{number(3)}.{number(3)}.1"))
        return kind, [draw.choice(("order ", "", "")) + other, other]

    out = []
    for _ in range(count):
        said: list[tuple[str, int]] = []
        for _ in range(draw.randrange(1, 5)):
            kind, forms = mention()
            said += [(form, kind) for form in [forms[0], *draw.choices(forms, k=draw.randrange(3))]]
        draw.shuffle(said)
        words = [f"{form} {draw.choice(('and then', 'said the', 'which was', ';'))}" for form, _ in said]
        out.append((" ".join(words), [kind for _, kind in said]))
    return out


@cache
def fitted_field(steps: int = 400, rate: float = 0.5, decay: float = 1e-3) -> Field:
    """The field that makes the labels of the invented texts likeliest, each
    token given its neighbours' labels (pseudo-likelihood)."""
    texts, labels = [], []
    for text, wanted in invented_examples():
        tokens = tokens_of(text, pattern_spans(text))
        if len(tokens) == len(wanted):
            texts.append(tokens)
            labels += wanted
    x, y, edges, n = np.array([t.features for tokens in texts for t in tokens]), np.array(labels), _edges(texts), len(KINDS) + 1
    around = np.zeros((len(x), 2, n))
    np.add.at(around, (edges[:, 0], edges[:, 2], y[edges[:, 1]]), 1)
    np.add.at(around, (edges[:, 1], edges[:, 2], y[edges[:, 0]]), 1)
    inputs = np.hstack([x, around.reshape(len(x), -1)])
    weights, wanted = np.zeros((inputs.shape[1], n)), np.eye(n)[y]
    for _ in range(steps):
        weights += rate * (inputs.T @ (wanted - _softmax(inputs @ weights)) / len(x) - decay * weights)
    pair = weights[x.shape[1] :].reshape(2, n, n)
    return Field(weights[: x.shape[1]], (pair + pair.transpose(0, 2, 1)) / 2)


def find_spans(texts: list[str | None], field: Field) -> list[tuple[list, list]]:
    """Per text the spans of the fixed patterns, and these with those of the field."""
    base = [pattern_spans(t) if t and _MAYBE.search(t) else [] for t in texts]
    tokens = [tokens_of(t, b) if t and _MAYBE.search(t) else [] for t, b in zip(texts, base)]
    labels = iter(field.labels(tokens).tolist() if any(tokens) else [])
    out = []
    for found, own in zip(base, tokens):
        taken, k, more = sorted((s, e) for _, s, e in found), 0, []
        for token, label in zip(own, islice(labels, len(own))):
            while k < len(taken) and taken[k][1] <= token.start:
                k += 1
            if label != OTHER and not (k < len(taken) and taken[k][0] < token.end):
                more.append((label, token.start, token.end))
        out.append((found, sorted(found + more)))
    return out


def _joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans)


def personal_data(spark: SparkSession, text: Column) -> Column:
    """A struct per text: n_email, n_ip, n_card and n_phone that the patterns
    found, base_sha256 (hash of their spans) and spans (all, as kind:start:end)."""
    field = spark.sparkContext.broadcast(fitted_field())

    @F.pandas_udf(", ".join(f"n_{k} long" for k in KINDS) + ", base_sha256 string, spans string")
    def find(texts: pd.Series) -> pd.DataFrame:
        found = find_spans(texts.tolist(), field.value)
        out = {f"n_{name}": [sum(s[0] == kind for s in base) for base, _ in found] for kind, name in enumerate(KINDS)}
        out["base_sha256"] = [hashlib.sha256(_joined(base).encode()).hexdigest() for base, _ in found]
        out["spans"] = [_joined(spans) for _, spans in found]
        return pd.DataFrame(out)

    return find(text.cast("string"))


def masked(spark: SparkSession, text: Column) -> Column:
    """The texts with each span replaced by its kind, such as ``<phone>``."""
    field = spark.sparkContext.broadcast(fitted_field())

    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        return pd.Series([_masked(t, spans) for t, (_, spans) in zip(texts, find_spans(texts.tolist(), field.value))], dtype=object)

    return mask(text.cast("string"))


def _masked(text: str | None, spans: list[tuple[int, int, int]]) -> str | None:
    parts, at = [], 0
    for start, end, kind in sorted((s, e, k) for k, s, e in spans):
        if start >= at:
            parts += [text[at:start], f"<{KINDS[kind]}>"]
        at = max(at, end)
    return text if not parts else "".join([*parts, text[at:]])


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return docs.select("doc_id", personal_data(spark, F.col("text")).alias("found")).select("doc_id", "found.*")
