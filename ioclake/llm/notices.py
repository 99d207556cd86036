"""License notices in texts, also misspelt ones.

A notice of up to k errors, cut into k + 1 parts, holds one part unchanged.
Exact search for the parts finds the places to look at; fuzzy matching there
decides and gives the span.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Notices as lower-case words, and their labels.
NOTICES = (
    ("mit license", "mit"),
    ("apache license", "apache"),
    ("general public license", "gpl"),
    ("lesser general public license", "lgpl"),
    ("affero general public license", "agpl"),
    ("mozilla public license", "mpl"),
    ("eclipse public license", "epl"),
    ("creative commons attribution", "cc"),
    ("licensed under cc by", "cc"),
    ("bsd license", "bsd"),
    ("redistribution and use in source and binary forms", "bsd"),
    ("permission is hereby granted free of charge to any person obtaining a copy", "mit"),
)
#: Notices that are also reported wherever their words stand exactly.
BASE = ("mit license", "apache license", "general public license")
#: Letters of a notice for each error allowed.
LETTERS_PER_ERROR = 11
#: Words of up to so many letters stay as they are in notices of one error: another letter makes another word.
SHORT_WORD = 3
#: Bytes of words to themselves, A-Z to lower case, other ASCII to spaces.
WORDS_ONLY = bytes(
    b if b >= 128 or chr(b).isdigit() or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256)
)


@dataclass(frozen=True)
class Notice:
    phrase: bytes
    label: str
    errors: int
    parts: tuple[tuple[int, bytes], ...]
    pattern: regex.Pattern
    fixed: tuple[bytes, ...]

    @classmethod
    def of(cls, phrase: str, label: str) -> Notice:
        data, errors = phrase.encode(), len(phrase) // LETTERS_PER_ERROR
        cuts = [len(data) * i // (errors + 1) for i in range(errors + 2)]
        parts = tuple((a, data[a:b]) for a, b in zip(cuts, cuts[1:]))
        fixed = tuple(b" %b " % w for w in data.split() if errors == 1 and len(w) <= SHORT_WORD)
        return cls(data, label, errors, parts, regex.compile(rb"(?b)(?<= )(?:%b){e<=%d}(?= )" % (data, errors)), fixed)

    def find(self, words: bytes) -> dict[tuple[int, int], int]:
        """Spans of the notice in space-separated words (a space at both ends too), with their errors."""
        exact, near, size = {}, {}, len(self.phrase)
        for offset, part in self.parts:
            at = words.find(part)
            while at >= 0:
                start = at - offset
                if start > 0 and words[start - 1 : start + size + 1] == b" %b " % self.phrase:
                    exact[start, start + size] = 0
                elif match := self.pattern.search(words, max(start - self.errors, 0), start + size + self.errors + 1):
                    if all(word in b" %b " % match[0] for word in self.fixed):
                        near[match.span()] = sum(match.fuzzy_counts)
                at = words.find(part, at + 1)
        taken, chosen = sorted(exact), dict(exact)
        for span in sorted(near, key=lambda s: (near[s], s)):
            at = bisect_left(taken, span)
            # Taken spans are sorted by start and by end, so only the neighbours can overlap.
            if not any(a < span[1] and span[0] < b for a, b in taken[max(at - 1, 0) : at + 1]):
                taken.insert(at, span)
                chosen[span] = near[span]
        return chosen


def find_notices(text: str | None, notices: list[Notice]) -> tuple[int, list[dict]]:
    """The text's number of words, and every notice found with its span in words."""
    words = (text or "").encode().translate(WORDS_ONLY).split()
    line, found = b" %b " % b" ".join(words), []
    for notice in notices:
        word, before = 0, 1
        for (start, end), errors in sorted(notice.find(line).items()):
            word += line.count(b" ", before, start)
            before = start
            found.append({
                "notice": notice.phrase.decode(), "label": notice.label, "first_word": word,
                "words": 1 + line.count(b" ", start, end), "errors": errors,
            })
    return len(words), found


HIT = pa.struct([
    ("notice", pa.string()), ("label", pa.string()), ("first_word", pa.int64()), ("words", pa.int64()), ("errors", pa.int64()),
])


def notice_scan(text: Column) -> Column:
    """A struct of ``n_words`` and ``notices``, the notices found in a whole text.

    Each has its text, label, first word (from 0), words and errors. Words are
    letters, digits and non-ASCII characters. A null text counts as empty.
    """
    @F.arrow_udf(
        "struct<n_words:long,notices:array<struct<notice:string,label:string,first_word:long,words:long,errors:long>>>"
    )
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        notices = [Notice.of(*n) for n in NOTICES]
        for texts in batches:
            found = [find_notices(t.as_py(), notices) for t in texts]
            yield pa.StructArray.from_arrays(
                [pa.array([n for n, _ in found], pa.int64()), pa.array([hits for _, hits in found], pa.list_(HIT))],
                names=["n_words", "notices"],
            )

    return compute(text)
