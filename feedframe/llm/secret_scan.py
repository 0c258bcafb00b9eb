"""Credentials in documents: known forms by pattern, others by a character network.

Assignments to a secret's name, access keys and long hexadecimal strings are
found by their patterns. Every other long run of key characters is a candidate,
which a small convolutional network judges from its characters and those around it.
The network learns from the patterns' findings against ordinary long words. So that it
knows secrets of other forms too, the names before half of the findings are hidden,
and each is shown again as random keys of several alphabets and lengths.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from feedframe.llm.features import AdaGrad
from feedframe.llm.storage import corpus_table, packed
from feedframe.llm.words import TextBlock, text_blocks

ASSIGN = re.compile(rb"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I)
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
HEX = re.compile(rb"[0-9a-f]+")
#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "learned")
ASSIGN_CHARS, ACCESS_CHARS, HEX_CHARS = 6, 20, 24
CANDIDATE_CHARS = 16
#: Characters judged at once: some before the place looked at, the others from it on.
BEFORE, WIDTH = 16, 56
STRIDE = 40
#: Texts taken for training, with findings and without.
TRAINING_TEXTS = 1500
TEXT_BYTES = 20_000
RECALL = 0.98

_B = np.arange(256)
_HEX = ((_B >= 0x30) & (_B <= 0x39)) | ((_B >= 0x61) & (_B <= 0x66))
_KEY = np.isin(_B, list(b"+/_=.-")) | ((_B >= 0x30) & (_B <= 0x39)) | ((_B >= 0x41) & (_B <= 0x5A)) | ((_B >= 0x61) & (_B <= 0x7A))
#: Character classes that the network sees: a few exact marks, else letter groups and digits.
_CLASS = np.full(256, 1)
_CLASS[_B >= 0x80] = 2
_CLASS[(_B >= 0x41) & (_B <= 0x5A)] = 3
_CLASS[(_B >= 0x67) & (_B <= 0x7A)] = 4
_CLASS[(_B >= 0x61) & (_B <= 0x66)] = 5
_CLASS[list(b"aeiou")] = 6
_CLASS[(_B >= 0x30) & (_B <= 0x39)] = 7
for _i, _mark in enumerate(b" =:\"'/+.-_\n"):
    _CLASS[_mark] = 8 + _i
CLASSES = 19
_KEY_CHARS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
#: Classes of the characters of made keys: all, letters and digits, letters, capitals, small letters.
_ALPHABETS = tuple(_CLASS[list(_KEY_CHARS[a:b])] for a, b in ((0, 64), (0, 62), (0, 52), (0, 26), (26, 52)))


def _runs(block: TextBlock, kind: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of ``kind`` bytes of at least ``least``, within texts."""
    inside = np.concatenate(([False], kind[block.data], [False]))
    edge = np.zeros(len(block.data) + 1, dtype=bool)
    edge[block.offsets] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    long = end - start >= least
    return start[long], end[long]


def base_spans(block: TextBlock) -> list[tuple[int, int, int]]:
    """The patterns' findings as (start, kind, end), in bytes of the block.

    Only an assignment may need characters outside a run; it is looked for in texts
    that hold one of its marks after one of its names.
    """
    found = [(int(s), 2, int(e)) for s, e in zip(*_runs(block, _HEX, HEX_CHARS))]
    whole = block.data.tobytes()
    for lo, hi in zip(block.offsets[:-1].tolist(), block.offsets[1:].tolist()):
        text = whole[lo:hi]
        if b"=" in text or b":" in text:
            found += [(lo + m.start(), 0, lo + m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= ASSIGN_CHARS]
        if b"AKIA" in text:
            found += [(lo + m.start(), 1, lo + m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= ACCESS_CHARS]
    return sorted(found)


def views(block: TextBlock, at: np.ndarray) -> np.ndarray:
    """The character classes around each place; 0 beyond its text."""
    text = np.searchsorted(block.offsets, at, side="right") - 1
    place = at[:, None] + np.arange(-BEFORE, WIDTH - BEFORE)
    inside = (place >= block.offsets[text][:, None]) & (place < block.offsets[text + 1][:, None])
    return np.where(inside, _CLASS[block.data[np.where(inside, place, 0)]], 0)


@dataclass
class CharNet:
    """A convolution over character classes, its strongest and mean answers, and one output."""

    filters: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    scale: float = 1.0
    threshold: float = 1.0

    def _hidden(self, view: np.ndarray) -> np.ndarray:
        width = self.filters.shape[0]
        steps = view.shape[1] - width + 1
        return self.bias + sum(self.filters[k][view[:, k : k + steps]] for k in range(width))

    def _pooled(self, hidden: np.ndarray) -> np.ndarray:
        active = np.maximum(hidden, 0)
        return np.concatenate((active.max(axis=1), active.mean(axis=1), np.ones((len(hidden), 1))), axis=1)

    def probability(self, view: np.ndarray) -> np.ndarray:
        if not len(view):
            return np.zeros(0)
        parts = [self._pooled(self._hidden(view[i : i + 4096])) @ self.out for i in range(0, len(view), 4096)]
        return 1 / (1 + np.exp(-self.scale * np.concatenate(parts)))

    @classmethod
    def fit(cls, view: np.ndarray, truth: np.ndarray, seed: int = 0, filters: int = 12, width: int = 5, epochs: int = 12) -> CharNet:
        """Learn on four fifths of the examples; scale and threshold are set on the rest.

        The threshold is the highest that still finds ``RECALL`` of the secrets set apart.
        """
        random = np.random.default_rng(seed)
        net = cls(random.normal(0, 0.3, (width, CLASSES, filters)), np.zeros(filters), np.zeros(2 * filters + 1))
        apart = random.random(len(truth)) < 0.2
        if not truth[apart].any() or truth[~apart].all() or not truth[~apart].any():
            return net
        steps = [AdaGrad(x.shape, 0.05) for x in (net.filters, net.bias, net.out)]
        learn = np.flatnonzero(~apart)
        weight = np.where(truth, 0.5 / truth[learn].mean(), 0.5 / (1 - truth[learn].mean()))
        for _ in range(epochs):
            for batch in np.array_split(random.permutation(learn), max(1, len(learn) // 128)):
                seen = view[batch]
                hidden = net._hidden(seen)
                pooled = net._pooled(hidden)
                error = weight[batch] * (truth[batch] - 1 / (1 + np.exp(-pooled @ net.out))) / len(batch)
                back = (error[:, None, None] * net.out[filters:-1] / hidden.shape[1]) * (hidden > 0)
                top = hidden.argmax(axis=1)
                rows, columns = np.arange(len(batch))[:, None], np.arange(filters)
                back[rows, top, columns] += error[:, None] * net.out[:filters] * (hidden[rows, top, columns] > 0)
                steps[2].step(net.out, error @ pooled)
                steps[1].step(net.bias, back.sum(axis=(0, 1)))
                moved, flat = np.zeros_like(net.filters), back.reshape(-1, filters)
                for k in range(width):
                    which = seen[:, k : k + hidden.shape[1]].ravel()
                    moved[k] = np.stack([np.bincount(which, f, minlength=CLASSES) for f in flat.T], axis=1)
                steps[0].step(net.filters, moved)
        net._calibrate(view[apart], truth[apart])
        return net

    def _calibrate(self, view: np.ndarray, truth: np.ndarray) -> None:
        raw = self._pooled(self._hidden(view)) @ self.out
        scales = np.geomspace(0.1, 10, 41)
        loss = [np.logaddexp(0, np.where(truth, -s * raw, s * raw)).mean() for s in scales]
        self.scale = float(scales[int(np.argmin(loss))])
        own = self.probability(view)
        self.threshold = float(np.quantile(own[truth], 1 - RECALL, method="lower"))


def examples(texts: pa.Array, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Views of the patterns' findings and of ordinary long words, and which are secrets."""
    random = np.random.default_rng(seed)
    seen, truth = [np.zeros((0, WIDTH), dtype=np.int64)], [np.zeros(0, dtype=bool)]
    for block in text_blocks(texts):
        spans = base_spans(block)
        start, end = _runs(block, _KEY, 6)
        taken = np.zeros(len(block.data) + 1, dtype=bool)
        for a, _, b in spans:
            taken[a:b] = True
        secret = taken[start] & (end - start >= CANDIDATE_CHARS)
        word = ~taken[start] & ((end - start >= 10) | (random.random(len(start)) < 0.02))
        own = views(block, start[secret])
        place, made = np.arange(WIDTH) - BEFORE, []
        for alphabet in _ALPHABETS:
            after = views(block, np.where(random.random(len(own)) < 0.5, end[secret], random.choice(end, len(own)))) if len(own) else own
            size = random.integers(CANDIDATE_CHARS, WIDTH - BEFORE + 1, (len(own), 1))
            rest = np.take_along_axis(after, np.clip(place - size + BEFORE, 0, WIDTH - 1), axis=1)
            made.append(np.where(place < 0, own, np.where(place < size, random.choice(alphabet, own.shape), rest)))
        view = np.concatenate((own, *made, views(block, start[word])))
        hide = random.random(len(view)) < 0.5
        view[hide, :BEFORE] = views(block, random.choice(start, len(view)))[hide, :BEFORE] if len(start) else 0
        seen.append(view)
        truth.append(np.arange(len(view)) < (1 + len(made)) * len(own))
    return np.concatenate(seen), np.concatenate(truth)


def learned_spans(block: TextBlock, net: CharNet, known: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Candidates apart from the known spans that the network takes for secrets.

    A long candidate is looked at every ``STRIDE`` characters and judged by its likeliest place.
    """
    start, end = _runs(block, _KEY, CANDIDATE_CHARS)
    taken = np.concatenate(([0], np.cumsum(_covered(known, len(block.data)))))
    free = taken[end] == taken[start]
    start, end = start[free], end[free]
    looks = np.maximum(1, -(-(end - start) // STRIDE))
    which = np.repeat(np.arange(len(start)), looks)
    at = start[which] + STRIDE * (np.arange(len(which)) - np.repeat(np.cumsum(looks) - looks, looks))
    best = np.zeros(len(start))
    for i in range(0, len(at), 4096):
        np.maximum.at(best, which[i : i + 4096], net.probability(views(block, at[i : i + 4096])))
    return [(int(start[i]), 3, int(end[i])) for i in np.flatnonzero(best >= net.threshold)]


def _covered(spans: list[tuple[int, int, int]], n: int) -> np.ndarray:
    covered = np.zeros(n, dtype=bool)
    for start, _, end in spans:
        covered[start:end] = True
    return covered


SPAN = pa.struct([("kind", pa.string()), ("first_char", pa.int64()), ("end_char", pa.int64())])


def _finder(held):
    def find(texts: pa.Array) -> pa.Array:
        rows: list[list[dict]] = []
        for block in text_blocks(texts):
            at = len(rows)
            rows += [[] for _ in range(len(block))]
            spans = base_spans(block)
            spans = sorted(spans + learned_spans(block, held.value, spans))
            if not spans:
                continue
            chars = np.concatenate(([0], np.cumsum((block.data & 0xC0) != 0x80)))
            for start, kind, end in spans:
                text = int(np.searchsorted(block.offsets, start, side="right")) - 1
                base = chars[block.offsets[text]]
                rows[at + text].append({"kind": KINDS[kind], "first_char": int(chars[start] - base), "end_char": int(chars[end] - base)})
        return pa.array(rows, pa.list_(SPAN))

    return arrow_udf(find, "array<struct<kind:string,first_char:bigint,end_char:bigint>>").asNondeterministic()


def find_secrets(docs: DataFrame, net: CharNet) -> DataFrame:
    """Add ``secrets``, the spans found in every whole text, in order; ends are exclusive.

    A null or empty text has none.
    """
    held = docs.sparkSession.sparkContext.broadcast(net)
    rows = docs.select(packed(docs, "secrets"), "text").withColumn("secrets", _finder(held)("text"))
    return rows.select("doc.*", "secrets")


def train(docs: DataFrame, n: int = TRAINING_TEXTS) -> CharNet:
    """Learn from about ``n`` texts that may hold a finding and a quarter as many others."""
    likely = F.col("text").rlike(r"AKIA[A-Z0-9]{16}|[0-9a-f]{24}")
    usable = docs.where(F.octet_length("text").between(1, TEXT_BYTES)).select("text", likely.alias("likely"))
    sizes = {r["likely"]: r["count"] for r in usable.groupBy("likely").count().collect()}
    place = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    share = F.when(F.col("likely"), n / sizes.get(True, 1)).otherwise(n / 4 / sizes.get(False, 1))
    texts = usable.where(place < share).select("text").toArrow()["text"]
    return CharNet.fit(*examples(texts.combine_chunks() if len(texts) else pa.array([], pa.string())))


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets by kind, and where they are, for every document of the corpus."""
    docs = corpus_table(spark, tables_dir, "documents", "doc_id", "text")
    found = find_secrets(docs, train(docs))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["first_char"], x["end_char"])), ",")

    def count(kind):
        return F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long")

    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(listed(F.filter("secrets", lambda x: x["kind"] != "learned")), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"))
