"""Personal data: addresses, numbers and cards by pattern, and further ones by a character tagger.

The patterns find well-formed values. A small bidirectional LSTM with CRF transitions, trained on
invented labelled examples, adds values written in other ways, such as a phone number without its
country code. Every value of these kinds has a digit or an "@", so the tagger reads the surroundings
of each of those, in overlapping windows. Scores of windows that overlap are averaged, and one decoding
over the whole stretch settles where spans begin and end.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel.llm.char_tagger import CharTagger, char_classes

KINDS = ["email", "ip", "card", "phone"]
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_END = re.compile(r"[A-Za-z0-9._%+-]")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TRIGGER = re.compile(r"[0-9@]")

#: Characters read on either side of a digit or "@", and the width and step of the tagger's windows.
MARGIN = 24
WINDOW = 48
STEP = 24
#: Longer stretches are decoded one by one, in parts that are read side by side.
LONG = 2048
#: Windows that the tagger reads at once.
_WINDOWS = 4096
#: Shortest span that the tagger may add.
SHORTEST = 7


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of well-formed values, leftmost and not overlapping within a kind."""
    spans, free = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and _LOCAL_END.match(text, start - 1):
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            free = domain.end()
            spans.append((start, 0, free))
        at = text.find("@", max(at + 1, free))
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split(".")):
            spans.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 9 <= sum(c in "0123456789" for c in m[0]) <= 15:
            spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def invented_examples(n: int, seed: int = 0) -> list[tuple[str, list[tuple[int, int, int]]]]:
    """Made-up sentences with labelled values, and with numbers that are no personal data."""
    rng = random.Random(seed)
    digits = lambda k: "".join(rng.choice("0123456789") for _ in range(k))
    word = lambda: "".join(rng.choice("etaoinshrdlu") for _ in range(rng.randint(2, 9)))
    values = {
        0: lambda: f"{word()}{rng.choice(['', '.', '_'])}{rng.choice([word(), digits(2)])}@{word()}.{rng.choice(['com', 'org'])}",
        1: lambda: ".".join(str(rng.randint(0, 255)) for _ in range(4)),
        2: lambda: rng.choice(["", "-", " ", "."]).join(digits(4) for _ in range(4)),
        3: lambda: rng.choice(["+1 ", "", "+44 "]) + rng.choice(["({}) {}-{}", "{}-{}-{}", "{} {} {}"]).format(
            digits(3), digits(3), digits(4)),
    }
    plain = [lambda: digits(rng.randint(1, 5)), lambda: f"{digits(1)}.{digits(1)}", lambda: f"{digits(4)}-{digits(2)}-{digits(2)}",
             lambda: f"@{word()}", lambda: digits(rng.randint(20, 30)), lambda: f"{word()}{digits(3)}"]
    examples = []
    for _ in range(n):
        text, spans = "", []
        while len(text) < 2 * WINDOW:
            kind = rng.choice([0, 1, 2, 3, None, None, None, None, None, None, None, None])
            part = values[kind]() if kind is not None else rng.choice([word, word, word, word, rng.choice(plain)])()
            if kind is not None:
                spans.append((len(text), kind, len(text) + len(part)))
            text += part + rng.choice([" ", " ", " ", ", ", ".\n", ": "])
        examples.append((text, spans))
    return examples


def train_tagger(examples: list[tuple[str, list[tuple[int, int, int]]]], steps: int = 300) -> CharTagger:
    """Learn from texts and their (start, kind, end) spans."""
    chars, gold = [], []
    for text, spans in examples:
        classes, tags = char_classes(text), np.zeros(len(text), int)
        for start, kind, end in spans:
            tags[start:end] = kind + 1
        for at in range(0, len(text) - WINDOW + 1, STEP):
            chars.append(classes[at:at + WINDOW])
            gold.append(tags[at:at + WINDOW])
    return CharTagger.new(len(KINDS) + 1).train(np.array(chars), np.array(gold), steps)


@lru_cache(maxsize=1)
def default_tagger() -> CharTagger:
    return train_tagger(invented_examples(1500))


def stretches(text: str) -> list[tuple[int, int]]:
    """Ranges of a text that lie near a digit or "@"."""
    found: list[tuple[int, int]] = []
    for m in _TRIGGER.finditer(text):
        start, end = max(0, m.start() - MARGIN), min(len(text), m.end() + MARGIN)
        if found and start <= found[-1][1]:
            found[-1] = found[-1][0], end
        else:
            found.append((start, end))
    return found


def _scored(tagger: CharTagger, chars: np.ndarray) -> np.ndarray:
    """Scores of every tag at every character, averaged over the windows that read it."""
    starts = np.arange(0, chars.shape[1] - WINDOW + 1, STEP)
    windows = chars[:, starts[:, None] + np.arange(WINDOW)].reshape(-1, WINDOW)
    read = np.concatenate([tagger.emissions(windows[at:at + _WINDOWS]) for at in range(0, len(windows), _WINDOWS)])
    read = read.reshape(len(chars), len(starts), WINDOW, -1)
    scores, times = np.zeros((*chars.shape, tagger.tags), np.float32), np.zeros(chars.shape[1], np.float32)
    for i, at in enumerate(starts):
        scores[:, at:at + WINDOW] += read[:, i]
        times[at:at + WINDOW] += 1
    return scores / times[:, None]


def tagged_spans(tagger: CharTagger, texts: list[str]) -> list[list[tuple[int, int, int]]]:
    """(start, kind, end) of what the tagger finds in each text."""
    places = [(i, start, end) for i, text in enumerate(texts) for start, end in stretches(text)]
    places.sort(key=lambda p: p[2] - p[1])  # stretches of like length are decoded together
    tags, first = [], 0
    while first < len(places):
        last, longest = first, 0
        while last < len(places) and (last == first or (size := places[last][2] - places[last][1]) <= LONG and size * (last - first) < 50_000):
            longest = places[last][2] - places[last][1]
            last += 1
        group, first = places[first:last], last
        chars = np.zeros((len(group), WINDOW + -(-max(0, longest - WINDOW) // STEP) * STEP), int)
        for row, (i, start, end) in zip(chars, group):
            row[:end - start] = char_classes(texts[i][start:end])
        scores = _scored(tagger, chars)
        tags += [tagger.decode_long(scores[0])] if longest > LONG else list(tagger.decode(scores))

    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for (i, start, end), row in sorted(zip(places, tags), key=lambda p: p[0]):
        row = row[:end - start]
        edges = np.flatnonzero(np.diff(row, prepend=0, append=0))
        for a, b in zip(edges.tolist(), edges[1:].tolist()):
            span = texts[i][start + a:start + b]
            if row[a] and len(span.strip(" ,.:\n")) >= SHORTEST and _TRIGGER.search(span):
                a += len(span) - len(span.lstrip(" ,.:\n"))
                b -= len(span) - len(span.rstrip(" ,.:\n"))
                found[i].append((start + a, int(row[a]) - 1, start + b))
    return found


def find_personal_data(docs: DataFrame, tagger: CharTagger | None = None, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """For every row its id and `spans`: an array of (start, kind, end, pattern) by start and kind, in
    characters. `pattern` tells patterns from the tagger, whose spans never overlap those of patterns.

    Null and empty texts have no spans.
    """
    tagger = tagger or default_tagger()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64()),
                                   ("pattern", pa.bool_())]))
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                rows = batch.slice(at, 512)
                texts = [t or "" for t in rows.column(1).to_pylist()]
                some = [i for i, t in enumerate(texts) if _TRIGGER.search(t)]
                spans: list[list[tuple]] = [[] for _ in texts]
                for i, tagged in zip(some, tagged_spans(tagger, [texts[i] for i in some])):
                    known = pattern_spans(texts[i])
                    new = _apart(tagged, known)
                    spans[i] = sorted([(*s, True) for s in known] + [(*s, False) for s in new])
                named = [[dict(zip(("start", "kind", "end", "pattern"), s)) for s in x] for x in spans]
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(named, kind)], ["id", "spans"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
            .mapInArrow(scan, f"id {kind}, spans array<struct<start:long,kind:int,end:long,pattern:boolean>>")
            .withColumnRenamed("id", id_col))


def _apart(spans: list[tuple[int, int, int]], known: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Those of `spans` that overlap none of `known`. Both are sorted by start."""
    merged: list[list[int]] = []
    for start, _, end in known:
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    kept, i = [], 0
    for span in sorted(spans):
        while i < len(merged) and merged[i][1] <= span[0]:
            i += 1
        if i == len(merged) or merged[i][0] >= span[2]:
            kept.append(span)
    return kept


def personal_data_report(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Counts of pattern spans by kind, the SHA-256 of their list, and the list of all spans, each
    written as kind:start:end."""
    names = F.array(*map(F.lit, KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")
    patterns = F.filter("spans", lambda s: s["pattern"])
    count = lambda kind: F.size(F.filter(patterns, lambda s: s["kind"] == kind)).cast("long")
    return found.select(id_col, *[count(i).alias(f"n_{k}") for i, k in enumerate(KINDS)],
                        F.sha2(listed(patterns), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
                        F.size(F.filter("spans", lambda s: ~s["pattern"])).cast("long").alias("n_tagged"))
