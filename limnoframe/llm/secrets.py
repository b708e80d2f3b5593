"""Finds credentials in texts: fixed patterns, plus a linear-chain conditional
random field that tags tokens as begin, inside or outside of a secret."""

from __future__ import annotations

import random
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limnoframe.llm.blocks import Rolling, mix, signed, slices
from limnoframe.llm.common import settle
from limnoframe.session import read_table, ship_package

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "tagged")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")

#: The model is fitted on at most this many documents.
FIT_ROWS = 20_000
#: Of their texts, cut into pieces of PIECE tokens, it sees up to SECRET_PIECES
#: different ones with a secret, and up to PLAIN_PIECES each of those without one
#: that have digits, joints or assignments and of all others.
PIECE, SECRET_PIECES, PLAIN_PIECES = 32, 8192, 4096
#: Copies of a text with secrets in which these have other forms.
_COPIES = 8
#: Names and links that announce a secret there, besides those of the text.
_NAMES = ("password", "passphrase", "passcode", "pwd", "pass", "pw", "secret", "token", "credential", "credentials",
          "key", "apikey", "auth", "authorization", "bearer", "login", "pin", "passwort", "kennwort", "contraseña")
_LINKS = ("=", " = ", ": ", ":", " = \"", "=\"", ": \"", "\": \"", " = '", " is ", " ")
_SIGNED_LINKS = _LINKS[:-2]
_FEATURE_BITS = 18
_OUTSIDE, _BEGIN, _INSIDE = range(3)
_STEPS, _RATE, _PENALTY = 120, 0.1, 1e-4
_NEVER = -1e9

_DIGIT, _UPPER, _LOWER, _SIGN, _JOINT, _OTHER = (1 << i for i in range(6))
_CODES = 0x20000
#: Boundary tokens between two texts: as many as a token's features look back.
_GAP = 3


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the fixed patterns, by start and kind."""
    spans = [(m.start(), m.end(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        spans += [(m.start(), m.end(), "access") for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    spans += [(m.start(), m.end(), "hex") for m in _HEX.finditer(text)]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


@cache
def _classes() -> np.ndarray:
    """What each code point is; 0 for white space."""
    kinds = np.full(_CODES, _OTHER, np.uint8)
    for i in range(_CODES):
        c = chr(i)
        if c.isspace():
            kinds[i] = 0
        elif c.isalnum():
            kinds[i] = _DIGIT if c.isdigit() else _UPPER if c.isupper() else _LOWER
    kinds[[ord(c) for c in "+/_"]] = _SIGN
    kinds[[ord(c) for c in "-.@!#$%*~^"]] = _JOINT
    kinds[-1] = _LOWER
    return kinds


class Tokens:
    """All tokens of some texts in a row, with boundary tokens around each text.

    A token is a run of letters, digits and ``+/_``, also with single joints such
    as hyphens within, or any other visible character. ``text`` is each token's
    text, ``start`` and ``end`` are its bounds there, ``features`` its hashed
    features, one row per kind of feature; ``data`` tells tokens that are rare in
    prose: with digits or joints, or a sign of assignment."""

    def __init__(self, texts: list[str]):
        gap = "\n" * _GAP
        raw = np.frombuffer((gap + gap.join(texts) + gap).encode("utf-32-le", "surrogatepass"), "<u4")
        first = np.cumsum([_GAP] + [len(t) + _GAP for t in texts])
        kind = _classes()[np.minimum(raw, _CODES - 1)]
        border = (first[:, None] - np.arange(1, _GAP + 1)).ravel()
        kind[border] = _OTHER
        word = (kind & (_DIGIT | _UPPER | _LOWER | _SIGN)) > 0
        word[1:-1] |= (kind[1:-1] == _JOINT) & word[:-2] & word[2:]
        single = ~word & (kind > 0)
        edge = np.diff(np.r_[False, word, False].astype(np.int8))
        start = np.flatnonzero(single | (edge[:-1] == 1))
        end = np.flatnonzero(single | (edge[1:] == -1)) + 1
        self.text = np.searchsorted(first, start, "right") - 1
        is_border = np.zeros(len(raw), bool)
        is_border[border] = True
        self.border = is_border[start]
        length = end - start
        has = np.bitwise_or.reduceat(kind, start).astype(np.uint64)
        digits = (has & np.uint64(_DIGIT)) > 0
        size = np.where(length < 16, length, 12 + np.minimum(np.frexp(length)[1], 8)).astype(np.uint64)
        shape = mix((has << np.uint64(8)) + size + np.uint64(1 << 20))
        lower = raw + np.uint32(32) * (kind == _UPPER) * (raw < 128)
        words = np.where(digits | (length >= 12), shape, Rolling(lower).spans(start, end))
        words[self.border] = 0
        self.data = digits | (raw[start] == ord("=")) | (raw[start] == ord(":")) | (
            (length > 1) & ((has & np.uint64(_JOINT)) > 0))
        # Features of the whole text: how much of it looks like data, not prose.
        n = len(texts) + 1
        own = np.maximum(self.text, 0)
        data = np.bincount(own[digits & (length >= 10)], minlength=n) * 2000 // (np.r_[[len(t) for t in texts], 0] + 1)
        braces, equals = (np.bincount(own[raw[start] == ord(c)], minlength=n) > 0 for c in "{=")
        about = (np.minimum(data, 9) * 4 + braces * 2 + equals).astype(np.uint64)[own]
        at = lambda k: np.roll(words, k)
        self.features = np.stack([
            (mix(f + np.uint64((i + 1) * 0x9E3779B97F4A7C1)) >> np.uint64(64 - _FEATURE_BITS)).astype(np.int32)
            for i, f in enumerate((shape, words, at(1), at(2), at(3), at(-1), at(1) * np.uint64(31) + shape,
                                   about * np.uint64(0x9E3779B97F4A7C15) + shape))])
        self.start, self.end = start - first[own], end - first[own]


@dataclass
class RandomField:
    """Weights per feature and tag, and per pair of neighbouring tags."""

    emit: np.ndarray
    move: np.ndarray

    def tag(self, tokens: Tokens) -> np.ndarray:
        """The best tags of all tokens (Viterbi). The row of tokens is cut into
        parts that are passed side by side: first for every tag that may stand
        before a part, then from the one that does."""
        n = len(tokens.start)
        steps = max(int(n ** 0.5) // 4, 1)
        parts = -(-n // steps)
        scores = np.zeros((3, parts * steps), np.float32)
        for t in range(3):
            weight = self.emit[:, t].astype(np.float32)
            for f in tokens.features:
                scores[t, :n] += weight[f]
        scores[1:, :n][:, tokens.border] = _NEVER
        scores = np.ascontiguousarray(scores.reshape(3, parts, steps).transpose(2, 0, 1)).astype(np.float64)
        move = self.move[:, :, None]
        through = np.where(np.eye(3, dtype=bool), 0.0, _NEVER)[:, :, None] + np.zeros(parts)
        for own in scores:
            through = np.maximum(np.maximum(through[:, :1] + move[0], through[:, 1:2] + move[1]),
                                 through[:, 2:] + move[2]) + own
        before = np.full((3, parts), _NEVER)
        before[_OUTSIDE, 0] = 0
        for k in range(1, parts):
            best = (before[:, k - 1, None] + through[:, :, k - 1]).max(axis=0)
            before[:, k] = best - best.max()
        source = np.zeros((steps, 3, parts), np.int8)
        best = before
        for i, own in enumerate(scores):
            options = best[:, None] + move
            source[i] = options.argmax(axis=0)
            best = options.max(axis=0) + own
        # From each tag at a part's end back to the tag before the part.
        back = np.repeat(np.arange(3)[:, None], parts, axis=1)
        for i in range(steps - 1, -1, -1):
            back = np.take_along_axis(source[i], back, axis=0)
        last = np.zeros(parts, np.int64)
        last[-1] = best[:, -1].argmax()
        for k in range(parts - 1, 0, -1):
            last[k - 1] = back[last[k], k]
        tags = np.zeros((parts, steps), np.int8)
        for i in range(steps - 1, -1, -1):
            tags[:, i] = last
            last = source[i][last, np.arange(parts)]
        return tags.ravel()[:n]


def fit_field(features: np.ndarray, tags: np.ndarray) -> RandomField:
    """Maximise the likelihood of the tags, by forward and backward sums over all
    pieces at once. ``features`` is (pieces, kinds of features, tokens); ``tags``
    has one more column, first the tag before each piece."""
    model = RandomField(np.zeros((1 << _FEATURE_BITS, 3)), np.zeros((3, 3)))
    model.move[_OUTSIDE, _INSIDE] = _NEVER
    if not len(features):
        model.emit[:, _OUTSIDE] = 1
        return model
    n, kinds, size = features.shape
    seen, at = np.unique(features.transpose(1, 2, 0), return_inverse=True)
    at = at.reshape(kinds, size * n)
    tags = tags.T.astype(np.int64)
    truth = np.eye(3)[tags]
    truth_move = np.einsum("lns,lnt->st", truth[:-1], truth[1:])
    emit = np.zeros((3, len(seen)))
    seen_emit, seen_move = np.full(emit.shape, 1e-8), np.full((3, 3), 1e-8)
    total = np.ones((3, 3))
    for _ in range(_STEPS):
        scores = np.stack([sum(w[f] for f in at) for w in emit], axis=1).reshape(size, n, 3)
        local = np.exp(scores - np.maximum.reduce([scores[..., t] for t in range(3)])[..., None]) + 1e-30
        move = np.exp(model.move)
        forward = [truth[0]]
        for own in local:
            step = (forward[-1] @ move) * own
            forward.append(step / (step @ total))
        after, moves, expected = np.ones((n, 3)), np.zeros((3, 3)), np.zeros((size, n, 3))
        for i in range(size - 1, -1, -1):
            both = forward[i + 1] * after
            expected[i] = both / (both @ total)
            into = local[i] * after
            after = into @ move.T
            moves += move * ((forward[i] / ((forward[i] * after) @ total)).T @ into)
            after /= after @ total
        error = ((truth[1:] - expected) / n).reshape(-1, 3)
        grad = np.stack([sum(np.bincount(f, e, len(seen)) for f in at) for e in error.T]) - _PENALTY * emit
        seen_emit += grad ** 2
        emit += _RATE * grad / np.sqrt(seen_emit)
        step = (truth_move - moves) / n
        seen_move += step ** 2
        model.move += _RATE * step / np.sqrt(seen_move)
        model.move[_OUTSIDE, _INSIDE] = _NEVER
    model.emit[seen] = emit.T
    return model


def _values(text: str) -> list[tuple[int, int, int]]:
    """(start of the name, start, end) of the secrets that the fixed patterns
    find; the first two are equal where no name stands before."""
    found = [(m.start(), m.start(2), m.end(2)) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(a, a, b) for a, b, kind in base_spans(text) if kind != "assign"]
    out: list[tuple[int, int, int]] = []
    for own in sorted(found):
        if not out or own[0] >= out[-1][2]:
            out.append(own)
    return out


def _other_form(rng: random.Random, named: bool) -> str:
    """A secret of a form that the fixed patterns may miss. Only after a name can
    it look like a word."""
    lower, digits = "abcdefghijklmnopqrstuvwxyz", "0123456789"
    some = lambda letters, n: "".join(rng.choices(letters, k=n))
    form = rng.randrange(5) if named else rng.randrange(3, 5)
    if form == 0:
        return some(rng.choice([lower, lower + lower.upper()]), rng.randint(8, 24))
    if form == 1:
        return some(lower, rng.randint(4, 7)) + some(digits, rng.randint(1, 3))
    if form == 2:
        return "-".join(some(lower, rng.randint(3, 8)) for _ in range(rng.randint(2, 5)))
    if form == 3:
        return "-".join(some("abcdef" + digits, n) for n in (8, 4, 4, 4, 12))
    return some(lower + lower.upper() + digits, rng.randint(20, 40))


def _examples(text: str) -> list[tuple[str, list[tuple[int, int]]]]:
    """The text with its secrets, and copies in which these have other forms and
    names, so that the surroundings are learned apart from the form."""
    values = _values(text)
    out = [(text, [(a, b) for _, a, b in values])]
    rng = random.Random(zlib.crc32(text.encode("utf-8", "surrogatepass")))
    for _ in range(_COPIES if values else 0):
        parts, spans, size, done = [], [], 0, 0
        for name, a, b in values:
            new, before, after = _other_form(rng, name < a), text[done:a], ""
            if name < a and rng.random() < 0.8:
                called = rng.choice(_NAMES)
                link = rng.choice(_SIGNED_LINKS if new.isalpha() else _LINKS)
                before = text[done:name] + rng.choice([called, called.capitalize()]) + link
                after = link[-1] if link[-1] in "\"'" else ""
                b += text[b:b + 1] in ("\"", "'")
            size += len(before)
            spans.append((size, size + len(new)))
            parts += [before, new, after]
            size, done = size + len(new) + len(after), b
        out.append(("".join(parts) + text[done:], spans))
    return out


def _pieces(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features, tags and group (0 with a secret, 1 others with data, 2 prose) of all pieces."""
    examples = [e for t in texts for e in _examples(t)]
    # Empty texts at the end fill the last piece.
    tokens = Tokens([t for t, _ in examples] + [""] * (PIECE // _GAP + 1))
    n = len(tokens.start) // PIECE * PIECE
    tags = np.zeros(len(tokens.start) + 1, np.uint8)
    inner = np.flatnonzero(~tokens.border)
    bounds = np.searchsorted(tokens.text[inner], np.arange(len(examples) + 1))
    for i, (_, spans) in enumerate(examples):
        own = inner[bounds[i]:bounds[i + 1]]
        for a, b in spans:
            low, high = np.searchsorted(tokens.start[own], [a, b])
            tags[own[low:high] + 1] = _INSIDE
            tags[own[low:high][:1] + 1] = _BEGIN
    at = np.arange(0, n, PIECE)[:, None] + np.arange(PIECE + 1)
    features = tokens.features[:, :n].reshape(len(tokens.features), -1, PIECE).transpose(1, 0, 2)
    data = tokens.data[:n].reshape(-1, PIECE).any(axis=1)
    return features, tags[at], np.where(tags[at].any(axis=1), 0, np.where(data, 1, 2))


def fit_secret_tagger(docs: DataFrame, key: str = "doc_id") -> RandomField:
    """Learn from the fixed patterns how secrets and their surroundings look, on
    the :data:`FIT_ROWS` documents with the lowest hash of ``key``."""
    spark = docs.sparkSession
    ship_package(spark)
    chosen = docs.select(key).orderBy(F.xxhash64(key), key).limit(FIT_ROWS)
    sample = docs.select(key, "text").join(F.broadcast(chosen.distinct()), key)
    most = (SECRET_PIECES, PLAIN_PIECES, PLAIN_PIECES)

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Per group, the pieces with the lowest hashes: a random but repeatable choice.
        held: list[dict[int, tuple[bytes, bytes]]] = [{}, {}, {}]
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for low, high in slices(texts):
                features, tags, group = _pieces(texts[low:high])
                times = mix(np.arange(1, features[0].size + 1, dtype=np.uint64)) if len(features) else None
                for g in range(3):
                    here = np.flatnonzero(group == g)
                    if not len(here):
                        continue
                    rank = signed(mix(features[here].reshape(len(here), -1).astype(np.uint64) @ times))
                    for k in np.argsort(rank)[:most[g]]:
                        held[g][int(rank[k])] = (features[here[k]].tobytes(), tags[here[k]].tobytes())
                    held[g] = {r: held[g][r] for r in sorted(held[g])[:most[g]]}
        rows = [(g, r, *own) for g in range(3) for r, own in held[g].items()]
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.int64(), pa.binary(), pa.binary()))],
                ["group", "rank", "features", "tags"])

    found = settle(sample.mapInArrow(examples, "group int, rank long, features binary, tags binary")
                   .groupBy("group", "rank").agg(F.min("features").alias("features"), F.min("tags").alias("tags")), "secret-pieces")
    rows = [r for g in range(3) for r in found.where(F.col("group") == g).orderBy("rank").limit(most[g]).collect()]
    read = lambda name, kind: np.frombuffer(b"".join(r[name] for r in rows), kind)
    return fit_field(read("features", np.int32).reshape(len(rows), -1, PIECE) if rows else np.zeros((0, 0, PIECE)),
                     read("tags", np.uint8).reshape(len(rows), PIECE + 1))


def _all_spans(texts: list[str], model: RandomField) -> list[list[tuple[int, int, str]]]:
    spans = [base_spans(t) for t in texts]
    for low, high in slices(texts):
        tokens = Tokens(texts[low:high])
        tags = model.tag(tokens)
        begins = np.flatnonzero(tags == _BEGIN)
        stops = np.flatnonzero(tags != _INSIDE)
        # The last token before the next one that is not inside.
        last = np.r_[stops, len(tags)][np.searchsorted(stops, begins, "right")] - 1
        for i, start, end in zip(low + tokens.text[begins], tokens.start[begins].tolist(), tokens.end[last].tolist()):
            if not any(s < end and start < e for s, e, _ in spans[i]):
                spans[i].append((start, end, "tagged"))
    return [sorted(own, key=lambda s: (s[0], KINDS.index(s[2]))) for own in spans]


def find_secrets(docs: DataFrame, model: RandomField, key: str = "doc_id") -> DataFrame:
    """Return ``key`` and ``secrets``, an array of (start, end, kind) in code
    points of the whole text, for every row. Spans of the fixed patterns are
    always kept; ``tagged`` ones come from the model and overlap none of them.
    Null and empty texts have none."""
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = _all_spans([t or "" for t in batch.column(1).to_pylist()], shared.value)
            rows = [[{"start": s, "end": e, "kind": k} for s, e, k in own] for own in spans]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, kind)], [key, "secrets"])

    own = docs.schema[key].dataType.simpleString()
    return docs.select(key, "text").mapInArrow(
        scan, f"`{key}` {own}, secrets array<struct<start: long, end: long, kind: string>>")


def redact_secrets(docs: DataFrame, model: RandomField, mark: str = "[secret]") -> DataFrame:
    """Replace every secret in ``text`` by ``mark``, in the rows as they are."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = batch.column(at).to_pylist()
            for i, own in enumerate(_all_spans([t or "" for t in texts], shared.value)):
                low = len(texts[i] or "")
                for start, end, _ in reversed(own):
                    end = min(end, low)
                    texts[i] = texts[i][:start] + mark + texts[i][end:]
                    low = start
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return docs.mapInArrow(rewrite, docs.schema)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list the secrets of every document."""
    docs = read_table(spark, data_dir, "documents")
    found = find_secrets(docs, fit_secret_tagger(docs))
    listed = lambda spans: F.concat_ws(",", F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *(count(k).alias(f"n_{k}") for k in KINDS[:3]),
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] != "tagged")), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"))
