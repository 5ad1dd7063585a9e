"""Credentials in texts: fixed rules, and a small convolutional network for the rest.

Three rules find assignments to a password-like name, cloud access keys and
long hexadecimal strings. Every other token of at least 8 characters is a
candidate: a character network reads it with its surroundings and adds those
that look like a secret. It learns from what the rules find, but also sees each
finding in other surroundings and with other characters, so that it knows a secret
by itself and not by the word before it. All findings take part: tasks learn from
their own and the mean of their weights goes on. Scores are calibrated on findings held
out from training, where the threshold is set to keep a wanted recall.
"""

from __future__ import annotations

import copy
import logging
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkcluster.llm.storage import slices, stored
from sparkcluster.sources.tables import read_table

LOG = logging.getLogger(__name__)

KINDS = ("assign", "access", "hex", "model")

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ASSIGN_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{8,}")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
LEAST_KEY = 16
"""Characters that the shortest match of the access and hex rules has."""

FINDINGS = 2000
"""Findings of each label that a network starts from, before it learns from all."""

TASK_FINDINGS = 100_000
"""Distinct tokens of each label that a task holds before it hands them on."""

PASSES = 1
"""Times the network goes through all findings."""

SCORE_STEPS = 256
"""Steps of one unit that scores are counted in for the threshold."""

FEWEST_FINDINGS = 8
"""With fewer findings of either label no network is trained, and the rules work alone."""

STEPS = 1200
"""Batches that the final network is fitted on."""

RECALL = 0.995

BEFORE, HEAD, TAIL, AFTER = 32, 32, 16, 16
"""Characters the network reads: before a candidate, its beginning, its end, and after it."""

REPLACEMENT = "[REMOVED]"


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def find(text: str) -> tuple[list[Span], list[tuple[int, int]]]:
    """The spans the rules find, by start and kind, and the other candidates."""
    spans, rest = [], []
    lower = text.lower()
    if any(name in lower for name in ASSIGN_NAMES):
        spans = [Span("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    taken = list(spans)
    at = 0
    # both other rules match inside a candidate only: its characters include theirs
    for m in CANDIDATE.finditer(text):
        rules = (("access", ACCESS), ("hex", HEX)) if m.end() - m.start() >= LEAST_KEY else ()
        own = [Span(kind, *x.span()) for kind, rule in rules for x in rule.finditer(text, *m.span())]
        spans += own
        while at < len(taken) and taken[at].end <= m.start():
            at += 1
        if not own and not (at < len(taken) and taken[at].start < m.end()):
            rest.append(m.span())
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind))), rest


def window(text: str, start: int, end: int) -> bytes:
    """A candidate and its surroundings as one byte a character, padded to a fixed width."""
    parts = (
        text[max(0, start - BEFORE) : start].rjust(BEFORE, "\0"),
        text[start : min(end, start + HEAD)].ljust(HEAD, "\0"),
        text[max(start, end - TAIL) : end].rjust(TAIL, "\0"),
        text[end : end + AFTER].ljust(AFTER, "\0"),
    )
    return "".join(parts).encode("ascii", "replace")


class SecretNetwork:
    """Character embedding, one convolution, maxima over four regions, and a logistic output."""

    SIZE, FILTERS, WIDTH = 8, 16, 5
    REGIONS = tuple(np.cumsum([0, BEFORE, HEAD, TAIL]))

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.weights = [
            rng.normal(0, 0.5, (128, self.SIZE)),
            rng.normal(0, 0.2, (self.WIDTH * self.SIZE, self.FILTERS)),
            np.zeros(self.FILTERS),
            rng.normal(0, 0.1, 4 * self.FILTERS),
            np.zeros(1),
        ]
        self.slope, self.shift, self.threshold = 1.0, 0.0, 0.5
        self.precision = float("nan")

    def _characters(self) -> list[np.ndarray]:
        """What each character adds to the convolution, by its place in the frame."""
        embed, kernel, _, _, _ = self.weights
        return [embed @ k for k in kernel.reshape(self.WIDTH, self.SIZE, self.FILTERS)]

    def _forward(self, codes: np.ndarray) -> tuple[np.ndarray, ...]:
        _, _, bias, out, base = self.weights
        padded = np.pad(codes, ((0, 0), (0, self.WIDTH - 1))).astype(np.intp)
        signal = np.broadcast_to(bias.astype(np.float32), (*codes.shape, self.FILTERS)).copy()
        for i, table in enumerate(self._characters()):
            signal += table.astype(np.float32).take(padded[:, i : i + codes.shape[1]], axis=0)
        where = np.stack([x.argmax(axis=1) + r for x, r in zip(np.split(signal, self.REGIONS[1:], axis=1), self.REGIONS, strict=True)], axis=1)
        pooled = np.maximum(np.take_along_axis(signal, where, axis=1), 0)
        return padded, where, pooled, pooled.reshape(len(codes), -1) @ out + base[0]

    def _tables(self) -> list[np.ndarray]:
        """What each two neighbouring characters add to the convolution, by their place in its frame."""
        one, bias = self._characters(), self.weights[2]
        pairs = [(one[i][:, None] + one[i + 1]).reshape(-1, self.FILTERS) for i in range(0, self.WIDTH - 1, 2)]
        return [t.astype(np.float32) for t in (*pairs, one[-1] + bias)]

    def _score(self, codes: np.ndarray, tables: list[np.ndarray]) -> np.ndarray:
        """The output of ``_forward`` from ``tables``, for the many windows that are only scored."""
        out, base = self.weights[3:]
        padded = np.pad(codes, ((0, 0), (0, self.WIDTH - 1))).astype(np.intp)
        pairs, n = padded[:, :-1] * 128 + padded[:, 1:], codes.shape[1]
        signal = tables[-1].take(padded[:, self.WIDTH - 1 :], axis=0)
        for i, table in enumerate(tables[:-1]):
            signal += table.take(pairs[:, 2 * i : 2 * i + n], axis=0)
        # the largest of a region is the same before and after the cut at zero
        pooled = np.stack([x.max(axis=1) for x in np.split(signal, self.REGIONS[1:], axis=1)], axis=1)
        return np.maximum(pooled, 0).reshape(len(codes), -1) @ out + base[0]

    def _gradients(self, codes: np.ndarray, wanted: np.ndarray, importance: np.ndarray) -> list[np.ndarray]:
        embed, kernel, _, out, _ = self.weights
        padded, where, pooled, raw = self._forward(codes)
        error = (1 / (1 + np.exp(-raw)) - wanted) * importance / len(codes)
        back = (error[:, None] * out).reshape(pooled.shape) * (pooled > 0)
        rows, filters = np.arange(len(codes))[:, None, None], np.arange(self.FILTERS)
        # summed by character first: there are few, whatever the number of windows
        cells = [(padded[rows, where + i] * self.FILTERS + filters).ravel() for i in range(self.WIDTH)]
        sums = [np.bincount(c, back.ravel(), len(embed) * self.FILTERS).reshape(-1, self.FILTERS) for c in cells]
        return [
            sum(x @ k.T for x, k in zip(sums, kernel.reshape(self.WIDTH, self.SIZE, self.FILTERS), strict=True)),
            np.concatenate([embed.T @ x for x in sums]),
            back.sum(axis=(0, 1)),
            error @ pooled.reshape(len(codes), -1),
            error.sum(keepdims=True),
        ]

    def fit(self, codes: np.ndarray, wanted: np.ndarray, steps: int | None = 400, batch: int = 128, rate: float = 0.01) -> None:
        """Adam over batches in which both labels weigh the same; without ``steps``, every window once."""
        rng = np.random.default_rng(1)
        if steps is None:
            steps = -(-len(codes) // batch)
            batches = iter(np.array_split(rng.permutation(len(codes)), steps))
        else:
            batches = (rng.integers(0, len(codes), batch) for _ in range(steps))
        share = wanted.mean()
        importance = np.where(wanted > 0, 0.5 / share, 0.5 / (1 - share))
        first, second = ([np.zeros_like(w) for w in self.weights] for _ in range(2))
        for step, some in enumerate(batches, 1):
            for w, g, a, b in zip(self.weights, self._gradients(codes[some], wanted[some], importance[some]), first, second, strict=True):
                a += 0.1 * (g - a)
                b += 0.001 * (g * g - b)
                w -= rate * (a / (1 - 0.9**step)) / (np.sqrt(b / (1 - 0.999**step)) + 1e-8)

    def calibrate(self, codes: np.ndarray, wanted: np.ndarray, recall: float = RECALL) -> None:
        """Scale scores to probabilities, then take the highest threshold that keeps ``recall``.

        ``precision`` becomes the share of secrets among the given findings that reach it.
        """
        self.calibrate_scores(self.raw(codes), np.stack([1 - wanted, wanted]), recall)

    def calibrate_scores(self, raw: np.ndarray, counts: np.ndarray, recall: float = RECALL) -> None:
        """``calibrate`` from distinct scores and how many others and secrets have each."""
        (others, secrets), seen = counts.sum(axis=1), counts.sum(axis=0)
        # smoothed targets keep the scale finite where the labels are separable
        target = (counts[1] * (secrets + 1) / (secrets + 2) + counts[0] / (others + 2)) / seen
        for _ in range(500):
            error = (self._likely(raw) - target) * seen / seen.sum()
            self.slope -= 0.5 * float((error * raw).sum()) / max(1.0, float((raw * raw * seen).sum() / seen.sum()))
            self.shift -= 0.5 * float(error.sum())
        likely = self._likely(raw)
        order = np.argsort(likely)
        lowest = np.searchsorted(counts[1][order].cumsum(), int((1 - recall) * secrets), side="right")
        self.threshold = float(likely[order[lowest]])
        found = counts[:, likely >= self.threshold].sum(axis=1)
        self.precision = float(found[1] / found.sum())

    def _likely(self, raw: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * raw + self.shift)))

    def raw(self, codes: np.ndarray) -> np.ndarray:
        """The output for each window before calibration."""
        tables = self._tables()
        return np.concatenate([*(self._score(codes[at : at + 256], tables) for at in range(0, len(codes), 256)), np.zeros(0)])

    def probability(self, codes: np.ndarray) -> np.ndarray:
        """The calibrated probability that each window holds a secret."""
        return self._likely(self.raw(codes))


def as_codes(windows: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(windows), np.uint8).reshape(-1, BEFORE + HEAD + TAIL + AFTER)


def labelled_findings(docs: DataFrame, most: int = TASK_FINDINGS) -> DataFrame:
    """(label, place, window) of all candidates: label 1 where a rule knows it for a secret, else 0.

    ``place`` is a hash of the token. A task leaves out tokens that it has seen
    lately: it holds up to ``most`` of each label, then hands them on and forgets them.
    """

    def rows(label: int, own: dict[int, bytes]) -> pa.RecordBatch:
        places = pa.array([place - (1 << 63) for place in own], pa.int64())
        return pa.RecordBatch.from_arrays([pa.array([label] * len(own), pa.int32()), places, pa.array(own.values(), pa.binary())], ["label", "place", "window"])

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: tuple[dict[int, bytes], dict[int, bytes]] = ({}, {})

        def offer(label: int, text: str, start: int, end: int) -> None:
            place = xxhash.xxh64_intdigest(text[start:end].encode("utf-8", "surrogatepass"))
            if place not in kept[label]:
                kept[label][place] = window(text, start, end)

        for batch in batches:
            for text in filter(None, (t.as_py() for t in batch.column(0))):
                spans, rest = find(text)
                for s in spans:
                    offer(1, text, ASSIGN.match(text, s.start, s.end).start(2) if s.kind == "assign" else s.start, s.end)
                for x in rest:
                    offer(0, text, *x)
                for label, own in enumerate(kept):
                    if len(own) >= most:
                        yield rows(label, own)
                        own.clear()
        yield from (rows(label, own) for label, own in enumerate(kept))

    return docs.select(F.col("text").cast("string").alias("text")).mapInArrow(found, "label int, place long, window binary")


TOKEN = slice(BEFORE, BEFORE + HEAD + TAIL)
"""The part of a window that shows the token itself."""

ALPHABET = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", np.uint8)


def in_strange_places(codes: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """``codes``, and the same tokens among arbitrary characters, near the borders of a text or not.

    Texts to scan may read unlike those learnt from.
    """
    strange = rng.integers(32, 127, codes.shape).astype(np.uint8)
    begin, end = (rng.integers(0, n + 1, (len(codes), 1)) for n in (BEFORE, AFTER))
    places = np.arange(codes.shape[1])
    strange[(places < begin) | (places >= codes.shape[1] - end)] = 0
    strange[:, TOKEN] = codes[:, TOKEN]
    return np.concatenate([codes, strange])


def in_either_place(codes: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Each of ``codes`` once, about half of them among arbitrary characters."""
    own, strange = np.split(in_strange_places(codes, rng), 2)
    return np.where(rng.random((len(codes), 1)) < 0.5, own, strange)


def in_other_places(secrets: np.ndarray, others: np.ndarray, rng: np.random.Generator, known: np.ndarray | None = None) -> np.ndarray:
    """``secrets``, the same among the surroundings of ``others``, and secrets of other characters there.

    A secret is random by nature, so one of drawn letters and digits is as good
    an example. It has the length of a finding (of ``known``, if given) or less,
    down to ``LEAST_KEY``. There are about as many as ``others``.
    """
    known = secrets if known is None else known
    moved = others[rng.integers(0, len(others), len(secrets))]
    moved[:, TOKEN] = secrets[:, TOKEN]
    drawn = others[rng.integers(0, len(others), max(len(secrets), len(others)))]
    longest = np.maximum((known[:, TOKEN] > 0).sum(axis=1), LEAST_KEY)[rng.integers(0, len(known), len(drawn))]
    length = rng.integers(LEAST_KEY, longest + 1)
    token = rng.choice(ALPHABET, (len(drawn), HEAD + TAIL))
    places = np.arange(HEAD + TAIL)
    head = np.where(places[:HEAD] < length[:, None], token[:, :HEAD], 0)
    # up to HEAD characters the end repeats what the beginning shows
    last = np.maximum(length[:, None] - TAIL + places[:TAIL], 0)
    drawn[:, TOKEN] = np.concatenate([head, np.take_along_axis(token, last, axis=1)], axis=1)
    return np.concatenate([secrets, moved, drawn])


class Start(NamedTuple):
    """What a network starts from, and how it tells findings to learn from and to hold out."""

    secrets: np.ndarray
    others: np.ndarray
    held: tuple[np.ndarray, np.ndarray]
    last: tuple[int, int]
    doubtful: SecretNetwork
    typical: float

    def split(self, batch: pa.RecordBatch, held_out: bool) -> tuple[np.ndarray, np.ndarray]:
        """The secrets and the harmless others of ``batch`` that are held out, or the rest."""
        places, parts = batch.column("place").to_numpy(), []
        for column, held, last in zip(("secret", "other"), self.held, self.last, strict=True):
            out = np.isin(places, held) | ((places > last) & (places >> 8 & 3 == 3))
            parts.append(as_codes(batch.column(column).filter(pa.array(out == held_out)).drop_null().to_pylist()))
        secrets, others = parts
        return secrets, others[self.doubtful.probability(others) < self.typical]


def first_network(tokens: DataFrame, most: int) -> tuple[SecretNetwork, Start] | None:
    """A network fitted on the first ``most`` tokens of each label; None if there are too few."""
    first = []
    for column in ("secret", "other"):
        rows = tokens.where(F.col(column).isNotNull()).orderBy("place").limit(most).select("place", column).collect()
        if len(rows) < FEWEST_FINDINGS:
            return None
        first.append((np.array([r[0] for r in rows]), as_codes([bytes(r[1]) for r in rows])))
    rng = np.random.default_rng(2)
    own, others = (codes[np.arange(len(codes)) % 4 != 3] for _, codes in first)
    secrets = in_other_places(own, others, rng)

    doubtful = SecretNetwork()
    doubtful.fit(*labelled(in_strange_places(secrets, rng), in_strange_places(others, rng)))
    typical = float(np.median(doubtful.probability(secrets)))
    if not all((doubtful.probability(part) < typical).any() for part in (others, first[1][1][3::4])):
        typical = np.inf
    harmless = others[doubtful.probability(others) < typical]
    network = SecretNetwork()
    network.fit(*labelled(in_strange_places(secrets, rng), in_strange_places(harmless, rng)), steps=STEPS)
    held, last = tuple(places[3::4] for places, _ in first), tuple(int(places[-1]) for places, _ in first)
    return network, Start(own, harmless, held, last, doubtful, typical)


def labelled(secrets: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate([secrets, others]), np.repeat([1.0, 0.0], [len(secrets), len(others)])


def learn_from_all(tokens: DataFrame, network: SecretNetwork, start: Start) -> None:
    """Take ``network`` through all findings once: each task through its own, then the mean of their weights."""

    def learnt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, seen = copy.deepcopy(network), 0
        for number, batch in enumerate(batches):
            rng = np.random.default_rng(number)
            secrets, others = start.split(batch, held_out=False)
            seen += len(secrets) + len(others)
            # a task may hold few of one label
            if len(secrets) < FEWEST_FINDINGS:
                secrets = np.concatenate([secrets, start.secrets])
            if len(others) < FEWEST_FINDINGS:
                others = np.concatenate([others, start.others])
            examples = in_other_places(secrets, others[::4], rng, start.secrets)
            own.fit(*labelled(in_either_place(examples, rng), in_either_place(others, rng)), steps=None, rate=0.001)
        if seen:
            yield pa.RecordBatch.from_pylist([{"seen": seen, "weights": np.concatenate([w.ravel() for w in own.weights]).tolist()}])

    rows = tokens.mapInArrow(learnt, "seen long, weights array<double>").collect()
    mean = np.average([r.weights for r in rows], axis=0, weights=[r.seen for r in rows])
    ends = np.cumsum([w.size for w in network.weights])[:-1]
    network.weights = [part.reshape(w.shape) for part, w in zip(np.split(mean, ends), network.weights, strict=True)]


def calibrate_on_all(tokens: DataFrame, network: SecretNetwork, start: Start) -> None:
    """Set the threshold of ``network`` by all findings held out, from how many have each score."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(batches):
            rng = np.random.default_rng(number)
            secrets, others = start.split(batch, held_out=True)
            if len(others):
                secrets = in_other_places(secrets, others[::4], rng, start.secrets)
            codes, wanted = labelled(in_either_place(secrets, rng), in_either_place(others, rng))
            steps, at = np.unique(np.floor(network.raw(codes) * SCORE_STEPS).astype(np.int64), return_inverse=True)
            counts = [np.bincount(at, w, len(steps)).astype(np.int64) for w in (1 - wanted, wanted)]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (steps, *counts)], ["step", "others", "secrets"])

    sums = tokens.mapInArrow(counted, "step long, others long, secrets long").groupBy("step").agg(F.sum("others"), F.sum("secrets"))
    steps, *counts = np.array(sums.orderBy("step").collect(), float).T
    network.calibrate_scores(steps / SCORE_STEPS, np.stack(counts))
    LOG.info("secrets above %.3g: precision %.3f on %d windows held out", network.threshold, network.precision, np.sum(counts))


def train(findings: DataFrame, most: int = FINDINGS) -> SecretNetwork | None:
    """A network that learnt from all distinct findings, and is calibrated on a quarter of them held out.

    It starts from the first ``most`` tokens of each label. No rule knows all
    secrets: what a first network finds among the other candidates is left out
    when the final one is fitted. None if there are too few findings.
    """
    windows = [F.min(F.when(F.col("label") == label, F.col("window"))).alias(name) for label, name in ((1, "secret"), (0, "other"))]
    tokens = stored(findings.groupBy("place").agg(*windows), "secret_findings", "zstd")
    begun = first_network(tokens, most)
    if begun is None:
        return None
    for _ in range(PASSES):
        learn_from_all(tokens, *begun)
    calibrate_on_all(tokens, *begun)
    return begun[0]


def spans_of(texts: list[str], network: SecretNetwork | None) -> list[list[Span]]:
    """All spans of each text: those of the rules, and those the network adds."""
    found = [find(t) for t in texts]
    spans = [s for s, _ in found]
    at = [(i, x) for i, (_, rest) in enumerate(found) for x in rest]
    if network and at:
        likely = network.probability(as_codes([window(texts[i], *x) for i, x in at])) >= network.threshold
        for (i, x), yes in zip(at, likely, strict=True):
            if yes:
                spans[i].append(Span("model", *x))
    return [sorted(s, key=lambda s: (s.start, KINDS.index(s.kind))) for s in spans]


def scan(docs: DataFrame, network: SecretNetwork | None) -> DataFrame:
    """(doc_id, spans) for every row: kind, start and end in code points, end exclusive.

    A null text counts as empty; a repeated row is returned as often.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, 1)):
            spans = spans_of([t.as_py() or "" for t in batch.column(1)], network)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([[s._asdict() for s in x] for x in spans], kind)], ["doc_id", "spans"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(scanned, "doc_id long, spans array<struct<kind:string,start:bigint,end:bigint>>")


def without_spans(text: str, spans: list[Span]) -> str:
    """``text`` with each stretch of overlapping spans replaced by one marker."""
    parts, at = [], 0
    for s in spans:
        if s.start >= at:
            parts += [text[at : s.start], REPLACEMENT]
        at = max(at, s.end)
    return "".join([*parts, text[at:]])


def redact(docs: DataFrame, network: SecretNetwork | None) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced; all rows stay.

    ``n_chars``, where present, follows the new text; other columns stay.
    """

    text_at = docs.columns.index("text")

    def redacted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, text_at)):
            texts = batch.column("text").to_pylist()
            spans = spans_of([t or "" for t in texts], network)
            clean = [without_spans(t, s) if s else t for t, s in zip(texts, spans, strict=True)]
            at = batch.schema.get_field_index("text")
            columns = batch.columns
            columns[at] = pa.array(clean, batch.schema.field(at).type)
            if "n_chars" in batch.schema.names:
                size = batch.schema.get_field_index("n_chars")
                lengths = [len(new) if s else n for new, s, n in zip(clean, spans, columns[size].to_pylist(), strict=True)]
                columns[size] = pa.array(lengths, batch.schema.field(size).type)
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    return docs.mapInArrow(redacted, docs.schema)


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in every row of ``documents``: counts by rule, and all spans as text.

    ``base_sha256`` is a digest of the spans the rules found, to compare runs
    by without repeating where the secrets are.
    """
    docs = read_table(spark, tables, "documents", "doc_id", "text")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    spans = F.col("spans")
    base = F.filter(spans, lambda s: s["kind"] != "model")
    return scan(docs, train(labelled_findings(docs))).select(
        "doc_id",
        *map(number, KINDS[:3]),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(spans).alias("spans"),
        number("model"),
    )
