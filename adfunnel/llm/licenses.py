"""License scan: templates with optional and replaceable regions, matched word by word.

Templates use the markup of license lists: the text between <<beginOptional>> and <<endOptional>> may
be missing, <<var;match=a|b>> stands for one of these words, and <<var;words=N>> for up to N words of
any kind. They are compiled into one automaton over words. A text has a license where it carries all
mandatory wording in order, whatever the case, punctuation and line breaks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel.llm import license_texts
from adfunnel.llm.text_blocks import LOWER, PLAIN_WORD, RollingHash, text_blocks

#: Words that mark licensed text wherever they stand one after another, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Whole licenses, standard headers and short notices by label.
TEMPLATES = {
    "mit": license_texts.MIT,
    "isc": license_texts.ISC,
    "bsd": license_texts.BSD,
    "apache-2.0-header": license_texts.APACHE_HEADER,
    "gpl-header": license_texts.GPL_HEADER,
    "mit-notice": "<<var;match=released|licensed|distributed|available>> under the "
                  "<<beginOptional>>terms of the<<endOptional>> MIT license",
    "apache-2.0": "licensed under the Apache license <<beginOptional>>version<<endOptional>> 2.0",
    "gpl-notice": "licensed under the <<beginOptional>>terms of the<<endOptional>> GNU "
                  "<<beginOptional>>lesser<<endOptional>> general public license "
                  "<<beginOptional>>version <<var;match=2|3>><<endOptional>>",
    "cc-notice": "licensed under <<beginOptional>>a<<endOptional>> <<beginOptional>>the<<endOptional>> CC BY "
                 "<<beginOptional>><<var;match=nc|sa|nd>><<endOptional>> "
                 "<<beginOptional>><<var;match=sa|nd>><<endOptional>> <<var;match=1|2|3|4>> 0",
    "copyright-notice": "copyright <<var;words=12>> all rights reserved",
}
#: Opening clauses of licenses, which say little by themselves: other conditions may follow.
OPENINGS = {
    "mit-opening": "permission is hereby granted free of charge to any person obtaining a copy of this software "
                   "and associated documentation files <<var;words=4>> to deal in the software without restriction",
    "isc-opening": "permission to use copy modify and <<beginOptional>>or<<endOptional>> distribute this software "
                   "for any purpose with or without fee is hereby granted",
    "bsd-opening": "redistribution and use in source and binary forms with or without modification are permitted "
                   "provided that the following conditions are met",
}

_WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_MARKUP = re.compile(r"<<(beginOptional|endOptional|var;match=[^>]*|var;words=\d+)>>")


def words_of(text: str) -> list[str]:
    return _WORD_PATTERN.findall(text.encode().lower().decode())


class TemplateAutomaton:
    """All templates and phrases at once; sets of open states are numbered as they are met."""

    def __init__(self, patterns: list[tuple[str, str]]) -> None:
        self.labels = [label for label, _ in patterns]
        self._steps: list[dict[str, set[int]]] = []
        self._free: list[set[int]] = []  # where any word leads
        self._skips: list[set[int]] = []
        self._accepts: dict[int, int] = {}
        starts = {self._add(text, i) for i, (_, text) in enumerate(patterns)}
        self.vocabulary = sorted({w for step in self._steps for w in step})
        self._sets: dict[frozenset[int], int] = {}
        self._moves: list[dict[str | None, int]] = []
        self._members: list[frozenset[int]] = []
        self.start = self._number(self._closed(starts))
        self.first_words = {w for s in self._members[self.start] for w in self._steps[s]}

    def _state(self) -> int:
        self._steps.append({})
        self._free.append(set())
        self._skips.append(set())
        return len(self._steps) - 1

    def _add(self, text: str, pattern: int) -> int:
        first = at = self._state()
        optional: list[int] = []
        for i, part in enumerate(_MARKUP.split(text)):
            if i % 2 == 0:
                for word in words_of(part):
                    new = self._state()
                    self._steps[at].setdefault(word, set()).add(new)
                    at = new
            elif part == "beginOptional":
                optional.append(at)
            elif part == "endOptional":
                new = self._state()
                self._skips[at].add(new)
                self._skips[optional.pop()].add(new)
                at = new
            elif part.startswith("var;match="):
                new = self._state()
                for word in part.removeprefix("var;match=").split("|"):
                    self._steps[at].setdefault(word, set()).add(new)
                at = new
            else:
                end = self._state()
                for _ in range(int(part.removeprefix("var;words="))):
                    self._skips[at].add(end)
                    new = self._state()
                    self._free[at].add(new)
                    at = new
                self._skips[at].add(end)
                at = end
        self._accepts[at] = pattern
        return first

    def _closed(self, states: set[int]) -> frozenset[int]:
        found, open_ = set(states), list(states)
        while open_:
            for s in self._skips[open_.pop()] - found:
                found.add(s)
                open_.append(s)
        return frozenset(found)

    def _number(self, states: frozenset[int]) -> int:
        if states not in self._sets:
            self._sets[states] = len(self._members)
            self._members.append(states)
            self._moves.append({})
        return self._sets[states]

    def move(self, at: int, word: str | None) -> int:
        """Next set of states; None is any word outside the vocabulary."""
        if word not in self._moves[at]:
            reached = set()
            for s in self._members[at]:
                reached |= self._free[s] | self._steps[s].get(word, set())
            self._moves[at][word] = self._number(self._closed(reached))
        return self._moves[at][word]

    def matches(self, words: list[str | None], start: int) -> dict[int, int]:
        """Patterns found from a word on, and the end of the longest wording of each."""
        found, at = {}, self.start
        for i in range(start, len(words)):
            at = self.move(at, words[i])
            if not self._members[at]:
                break
            for s in self._members[at]:
                if s in self._accepts:
                    found[self._accepts[s]] = i + 1
        return found


def find_licenses(docs: DataFrame, templates: dict[str, str] | None = None, phrases: dict[str, str] | None = None,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row its id, `n_words` and `places`: an array of (start, end, label, phrase), where start
    and end count words from 0 and `phrase` tells phrases from templates.

    Null and empty texts have no words and no places. A template's places may overlap those of phrases.
    """
    phrases = PHRASES if phrases is None else phrases
    patterns = [(label, text) for text, label in phrases.items()]
    patterns += list((TEMPLATES | OPENINGS if templates is None else templates).items())
    n_phrases = len(phrases)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = TemplateAutomaton(patterns)
        vocabulary = automaton.vocabulary
        hashes = np.array([RollingHash(np.frombuffer(w.encode(), np.uint8)).ranges(
            np.array([0]), np.array([len(w.encode())]))[0] for w in vocabulary], np.uint64)
        order = np.argsort(hashes)
        hashes = hashes[order]
        names = np.array(vocabulary + [""], object)[np.append(order, len(vocabulary))]
        opening = np.array([w in automaton.first_words for w in names])
        for batch in batches:
            n_words, places = [], []
            for block in text_blocks(batch.column(1)):
                data = LOWER[block.data]
                block.data = data
                words = block.words(PLAIN_WORD)
                n_words.append(np.diff(words.first))
                found = words.hashes(data)
                known = np.minimum(np.searchsorted(hashes, found), len(hashes) - 1)
                known = np.where(hashes[known] == found, known, len(hashes))
                starts = np.flatnonzero(opening[known])
                texts = np.searchsorted(words.first, starts, "right") - 1
                in_block: list[list] = [[] for _ in range(len(block))]
                current, tokens = -1, []
                for start, text in zip(starts.tolist(), texts.tolist()):
                    first = int(words.first[text])
                    if text != current:
                        tokens = [w or None for w in names[known[first:words.first[text + 1]]]]
                        current = text
                    for p, end in automaton.matches(tokens, start - first).items():
                        in_block[text].append((start - first, end, automaton.labels[p], p < n_phrases))
                places += in_block
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("label", pa.string()),
                                       ("phrase", pa.bool_())]))
            rows = [[dict(zip(("start", "end", "label", "phrase"), p)) for p in x] for x in places]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.concatenate(n_words) if n_words else [], pa.int64()),
                 pa.array(rows, kind)], ["id", "n_words", "places"])

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, n_words long, places array<struct<start:long,end:long,label:string,phrase:boolean>>"
    return (docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
            .mapInArrow(scan, schema).withColumnRenamed("id", id_col))


def license_report(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Summary of `find_licenses`: places of phrases, and labels by phrases and by both.

    `score` is 1 where a whole license, header or notice matches, 0.75 where only an opening clause does, 0.5 where
    only phrases do, else 0.
    """
    phrases = F.filter("places", lambda p: p["phrase"])
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")
    return found.select(
        id_col, "n_words", F.size(phrases).cast("long").alias("n_base"),
        F.array_min(F.transform(phrases, lambda p: p["start"])).alias("first_word"),
        F.array_max(F.transform(phrases, lambda p: p["start"])).alias("last_word"),
        labels(phrases).alias("base_labels"), labels(F.col("places")).alias("labels"),
        F.when(F.exists("places", lambda p: ~p["phrase"] & ~p["label"].isin(*OPENINGS)), 1.0)
         .when(F.exists("places", lambda p: ~p["phrase"]), 0.75)
         .when(F.size("places") > 0, 0.5).otherwise(0.0).alias("score"))
