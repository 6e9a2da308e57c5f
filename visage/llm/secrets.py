"""Secret scanning: exact patterns first, then a small character network over the rest.

Three patterns find assigned credentials, access keys and long hexadecimal keys; what they
find always stays. Every other token that could be a key is judged with its surrounding
characters by a convolutional network in NumPy. The network learns from the patterns' findings,
each also rewritten with other names and other kinds of keys, so that it learns what keys look
like and not the patterns. Its scores are calibrated on findings that it has not seen, and its
threshold is the strictest one that still keeps ``RECALL`` of the true ones.
"""

from __future__ import annotations

import random
import re
import string
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visage.llm.common import read, stored

# (kind, pattern, group whose length counts, characters it needs at least), in output order
PATTERNS = (
    (
        "assign",
        re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII),
        2,
        8,
    ),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 32),
)
# the same as the last pattern with its length, found without stopping at every short run
LONG_HEX = re.compile(r"[0-9a-f]{32,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_~-]{8,}={0,2}")
KEY_LIKE = re.compile(r"[0-9]|[a-z][A-Z]")
NAMES = ("passw", "secret", "token", "api")  # one of them begins every match of the first pattern
LEARNED = "learned"

# characters that the network sees: before a candidate, its first and last ones, behind it
BEFORE, FIRST, LAST, BEHIND = 24, 24, 12, 8
WIDTH = BEFORE + FIRST + LAST + BEHIND
SAMPLE = 4000  # labelled findings of each kind that the network learns from, at most
FILTERS, KERNEL = 24, 5
RECALL = 0.97
SEED = 11
# Names that training puts before invented keys, and before ordinary values.
KEY_NAMES = ["pwd", "passphrase", "private_key", "client_key", "auth", "credential", "access_key", "signing_key", "db_pass", "pin"]
PLAIN_NAMES = ["name", "title", "id", "date", "author", "version", "file", "page", "color", "order"]
SIGNS = ["=", ": ", " = ", '="', ": '", ":"]
ALPHABETS = [
    string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "+/",
    string.ascii_letters + string.digits + "_-",
    string.ascii_uppercase + string.digits,
    string.ascii_lowercase + string.digits,
    "0123456789abcdef",
]
VARIANTS = 12  # rewritten forms of each finding


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of every pattern's matches, by start, then in pattern order."""
    found, lower = [], text.lower()
    for rank, (kind, pattern, group, least) in enumerate(PATTERNS):
        if kind == "assign" and not any(name in lower for name in NAMES):
            continue
        for match in (LONG_HEX if kind == "hex" else pattern).finditer(text):
            if match.end(group) - match.start(group) >= least:
                found.append((match.start(), rank, match.end()))
    return [(PATTERNS[rank][0], start, end) for start, rank, end in sorted(found)]


def candidates(text: str) -> list[tuple[int, int]]:
    """Tokens of 8 or more characters that hold a digit or change case inside, or that a value is
    assigned from; a plain word in running text can't be told from a key and is none."""
    return [
        m.span() for m in CANDIDATE.finditer(text)
        if KEY_LIKE.search(m[0]) or text[max(0, m.start() - 3) : m.start()].rstrip(" \"'")[-1:] in (":", "=")
    ]


def _character_classes() -> np.ndarray:
    """A class for each character below 128: letters by case and digits together, since keys mix
    them at random, lower-case letters also one by one for names. All others share the last one."""
    classes = np.full(129, 1, np.int64)
    for number, characters in enumerate(["0123456789", string.ascii_uppercase, " \t\r\n", ":=", "\"'", "_-", "/+~", ".,;", "@", "()[]{}<>"]):
        classes[[ord(c) for c in characters]] = number + 2
    classes[[ord(c) for c in string.ascii_lowercase]] = np.arange(12, 38)
    return classes


CHARACTER_CLASS = _character_classes()
CLASSES = 38


def encode(text: str, start: int, end: int) -> np.ndarray:
    """Character classes of a candidate and what surrounds it; 0 stands for no character."""
    out = np.zeros(WIDTH, np.int64)
    before, first = text[max(0, start - BEFORE) : start], text[start : min(end, start + FIRST)]
    for at, part in (
        (BEFORE - len(before), before + first),
        (BEFORE + FIRST, text[max(start, end - LAST) : end].rjust(LAST, "\0") + text[end : end + BEHIND]),
    ):
        codes = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), np.uint32)
        out[at : at + len(codes)] = np.where(codes == 0, 0, CHARACTER_CLASS[np.minimum(codes, 128)])
    return out


class CharacterNetwork:
    """One convolution over character classes, its maximum over all places, one output."""

    def __init__(self, seed: int = SEED):
        rng = np.random.default_rng(seed)
        self.weights = [
            rng.normal(0, 0.3, (KERNEL, CLASSES, FILTERS)),
            np.zeros(FILTERS),
            rng.normal(0, 0.3, FILTERS),
            np.zeros(1),
        ]
        self.scale, self.shift, self.threshold = 1.0, 0.0, 1.1

    def _convolve(self, codes):
        kernel, bias = self.weights[:2]
        places = codes.shape[1] - KERNEL + 1
        total = np.zeros((len(codes), places, FILTERS)) + bias
        for k in range(KERNEL):
            total += kernel[k][codes[:, k : k + places]]
        return total

    def logits(self, codes: np.ndarray) -> np.ndarray:
        out = [
            np.maximum(self._convolve(part).max(axis=1), 0) @ self.weights[2] + self.weights[3]
            for part in np.array_split(codes, max(1, len(codes) // 256))
        ]
        return np.concatenate(out)

    def probability(self, codes: np.ndarray) -> np.ndarray:
        """Calibrated chance that each encoded candidate is a secret."""
        return 1 / (1 + np.exp(-np.clip(self.scale * self.logits(codes) + self.shift, -40, 40)))

    def fit(self, codes: np.ndarray, labels: np.ndarray, epochs: int = 6, rate: float = 0.01) -> CharacterNetwork:
        """Learn from three quarters of the rows; calibrate and set the threshold on the rest.

        Without rows of both kinds the threshold stays above 1 and nothing is reported.
        """
        if not 0 < labels.sum() < len(labels):
            return self
        rng = np.random.default_rng(SEED)
        order = rng.permutation(len(codes))
        test, train = np.split(order, [max(1, len(order) // 4)])
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in self.weights]
        step = 0
        for _ in range(epochs):
            for rows in np.array_split(rng.permutation(train), max(1, len(train) // 64)):
                step += 1
                for w, g, (m, v) in zip(self.weights, self._gradients(codes[rows], labels[rows]), moments, strict=True):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        self._calibrate(self.logits(codes[test]), labels[test])
        positive = np.sort(self.probability(codes[test][labels[test] == 1]))
        if len(positive):
            self.threshold = float(positive[int((1 - RECALL) * len(positive))])
        return self

    def _gradients(self, codes, labels):
        conv = self._convolve(codes)
        best = conv.argmax(axis=1)
        pooled = np.take_along_axis(conv, best[:, None, :], 1)[:, 0]
        active = np.maximum(pooled, 0)
        error = (1 / (1 + np.exp(-np.clip(active @ self.weights[2] + self.weights[3], -40, 40))) - labels) / len(labels)
        back = error[:, None] * self.weights[2] * (pooled > 0)
        kernel = np.zeros_like(self.weights[0])
        rows, filters = np.arange(len(codes))[:, None], np.arange(FILTERS)[None, :]
        for k in range(KERNEL):
            np.add.at(kernel[k], (codes[rows, best + k], np.broadcast_to(filters, best.shape)), back)
        return kernel, back.sum(axis=0), active.T @ error, np.array([error.sum()])

    def _calibrate(self, logits, labels):
        """Fit a logistic curve from raw outputs to labels (softened at the ends)."""
        yes, no = labels.sum(), len(labels) - labels.sum()
        target = np.where(labels == 1, (yes + 1) / (yes + 2), 1 / (no + 2))
        for _ in range(300):
            error = 1 / (1 + np.exp(-np.clip(self.scale * logits + self.shift, -40, 40))) - target
            self.scale -= 0.05 * float(error @ logits) / len(logits)
            self.shift -= 0.5 * float(error.mean())


def _outside(spans, known) -> list[tuple[int, int]]:
    """Those of ``spans`` that touch none of the ``known`` findings; both are sorted by start."""
    free, at, reached = [], 0, 0
    for start, end in spans:
        while at < len(known) and known[at][1] < end:
            reached = max(reached, known[at][2])
            at += 1
        if reached <= start:
            free.append((start, end))
    return free


def _quote(lead: str) -> str:
    """The quote that ``lead`` leaves open."""
    return lead[-1] if lead[-1:] in ("'", '"') else ""


def rewritten(before: str, behind: str, draw: random.Random) -> tuple[str, int, int]:
    """An invented key, named or not, between the text around a finding, and its place there."""
    key = "".join(draw.choices(draw.choice(ALPHABETS), k=draw.randint(10, 48)))
    if draw.random() < 0.2:
        key = draw.choice(["sk_live_", "pk-", "ghx_", "key-"]) + key
    name = draw.choice(KEY_NAMES)
    lead = draw.choice(["", "Bearer ", name + draw.choice(SIGNS), name.upper() + draw.choice(SIGNS)])
    return before + lead + key + _quote(lead) + behind.lstrip("\"'"), len(before + lead), len(before + lead + key)


def ordinary(text: str, draw: random.Random) -> tuple[str, int, int] | None:
    """Words of ``text`` written like a file name, an identifier, a date or a named value."""
    at = draw.randrange(max(1, len(text) - 200))
    words = re.findall(r"[^\W\d_]{3,12}", text[at : at + 200])[1:-1]
    if len(words) < 4:
        return None
    one, two = draw.sample(words, 2)
    number = str(draw.randrange(10 ** draw.randint(2, 12)))
    form = draw.choice([
        f"{one}_{number}", f"{one.lower()}{two.title()}", f"{one}-{two}-{number[:4]}", f"20{number[:2]:0>2}-0{number[0]}-1{number[-1]}",
        f"{one}{two}", f"{number:0>8}", f"IMG_20{number:0>6}", f"{one}/{two}/{number[:3]}",
    ])
    lead = " ".join(words[:3]) + " " + draw.choice(["", draw.choice(PLAIN_NAMES) + draw.choice(SIGNS)])
    return f"{lead}{form}{_quote(lead)} {words[-1]}", len(lead), len(lead + form)


def labelled(text: str, draw: random.Random):
    """``(text, start, end, label)`` of the candidates in ``text`` and of forms derived from them."""
    known = base_spans(text)
    spans = candidates(text)
    free = set(_outside(spans, known))
    for start, end in spans:
        yield text, start, end, int((start, end) not in free)
    for _, start, end in known:
        before, behind = text[max(0, start - BEFORE) : start], text[end : end + BEHIND]
        for _ in range(VARIANTS):
            yield *rewritten(before, behind, draw), 1
    if (plain := ordinary(text, draw)) is not None:
        yield *plain, 0


def findings(documents: DataFrame, text: str = "text") -> DataFrame:
    """A bounded sample of labelled candidates: ``(codes, label, order)``.

    A candidate inside a pattern's match counts as a secret, any other as none. Of each kind every
    task passes on the ``SAMPLE`` different ones with the smallest hash, so those of all documents
    are among them.
    """

    def run(batches):
        kept = ({}, {})
        for batch in batches:
            for value in batch.column(0).to_pylist():
                if not value:
                    continue
                draw = random.Random(blake2b(value.encode("utf-8", "surrogatepass")).digest())
                for around, start, end, label in labelled(value, draw):
                    codes = encode(around, start, end).astype(np.uint8).tobytes()
                    kept[label][blake2b(codes, digest_size=8).digest()] = codes
                    if len(kept[label]) > 4 * SAMPLE:
                        for last in sorted(kept[label])[SAMPLE:]:
                            del kept[label][last]
        for label, found in enumerate(kept):
            order = sorted(found)[:SAMPLE]
            columns = [pa.array([found[h] for h in order], pa.binary()), pa.array([label] * len(order), pa.int32()), pa.array(order, pa.binary())]
            yield pa.record_batch(columns, ["codes", "label", "order"])

    return documents.select(F.col(text).cast("string")).mapInArrow(run, "codes binary, label int, order binary")


def train(documents: DataFrame, text: str = "text") -> CharacterNetwork:
    """Train the network on labelled findings of ``documents``."""
    found = stored(findings(documents, text), "findings").distinct()
    rows = [row for label in (0, 1) for row in found.where(F.col("label") == label).orderBy("order").limit(SAMPLE).collect()]
    if not rows:
        return CharacterNetwork()
    codes = np.array([np.frombuffer(r["codes"], np.uint8) for r in rows]).astype(np.int64)
    return CharacterNetwork().fit(codes, np.array([r["label"] for r in rows], float))


def scan_text(text: str, network: CharacterNetwork) -> list[tuple[str, int, int]]:
    """All findings in one text: the patterns' and those the network adds, by start."""
    known = base_spans(text)
    spans = candidates(text)
    spans = _outside(spans, known) if spans and network.threshold <= 1 else []
    if spans:
        chance = network.probability(np.array([encode(text, a, b) for a, b in spans]))
        known = known + [(LEARNED, a, b) for (a, b), p in zip(spans, chance, strict=True) if p >= network.threshold]
    rank = {kind: i for i, kind in enumerate([*(p[0] for p in PATTERNS), LEARNED])}
    return sorted(known, key=lambda s: (s[1], rank[s[0]]))


def scan(documents: DataFrame, network: CharacterNetwork, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, spans)`` for every document, ``spans`` being structs ``(kind, start, stop)``
    in code points. A null or empty text has none; other columns are ignored."""
    shared = documents.sparkSession.sparkContext.broadcast(network)
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("stop", pa.int64())]))

    def run(batches):
        for batch in batches:
            found = [
                [{"kind": k, "start": a, "stop": b} for k, a, b in scan_text(t.as_py() or "", shared.value)]
                for t in batch.column(1)
            ]
            yield pa.record_batch([batch.column(0), pa.array(found, span)], ["doc_id", "spans"])

    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, spans array<struct<kind: string, start: long, stop: long>>")


def redact(documents: DataFrame, network: CharacterNetwork, text: str = "text", mark: str = "[REDACTED]") -> DataFrame:
    """``documents`` with every finding in ``text`` replaced by ``mark``; all else is kept."""
    shared = documents.sparkSession.sparkContext.broadcast(network)
    place = documents.columns.index(text)

    def run(batches):
        for batch in batches:
            texts = [t if t is None else redact_text(t, shared.value, mark) for t in batch.column(place).to_pylist()]
            yield batch.set_column(place, batch.schema.field(place), pa.array(texts, batch.schema.field(place).type))

    return documents.mapInArrow(run, documents.schema)


def redact_text(text: str, network: CharacterNetwork, mark: str) -> str:
    parts, at = [], 0
    for _, start, end in scan_text(text, network):
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join(parts) + text[at:]


def secret_report(spark, tables_dir: str) -> DataFrame:
    """Every document's secrets, counted by pattern, with all spans listed."""
    docs = read(spark, tables_dir, "documents")
    found = scan(docs, train(docs))

    def listed(spans):
        parts = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"]))
        return F.array_join(parts, ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *[count(kind) for kind, *_ in PATTERNS],
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != LEARNED)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
