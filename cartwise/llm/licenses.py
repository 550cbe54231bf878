"""License notices in texts, found by patience alignment.

A notice is aligned to a passage by the words that occur exactly once in
both: the longest run of them in the same order are anchors, and the gaps
between anchors are aligned alike.  The coverage is the share of the notice's
words that found a partner, so changed, missing or added words lower it only
by their number.  The words that name the license, its variant and version
(in square brackets in the notice) must all be there, side by side.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.llm.byte_pairs import slices
from cartwise.llm.license_texts import NOTICES, TEXTS, full_texts

MIN_COVERAGE = 0.8

_WORDS = regex.compile(r"[\p{L}\p{N}]++(?:[.-][\p{L}\p{N}]++)*+").findall


def words_of(text: str) -> list[str]:
    return _WORDS(text.lower())


def _marked(notice: str) -> list[range]:
    """The places of the words in each pair of square brackets."""
    found, place = [], 0
    for i, part in enumerate(regex.split(r"[\[\]]", notice)):
        size = len(words_of(part))
        if i % 2:
            found.append(range(place, place + size))
        place += size
    return found


def _rising(places: Sequence[int]) -> list[int]:
    """Positions of a longest increasing subsequence."""
    tops: list[int] = []
    ends: list[int] = []
    previous: list[int] = []
    for i, place in enumerate(places):
        pile = bisect_left(tops, place)
        previous.append(ends[pile - 1] if pile else -1)
        if pile == len(tops):
            tops.append(place)
            ends.append(i)
        else:
            tops[pile], ends[pile] = place, i
    chain, at = [], ends[-1] if ends else -1
    while at >= 0:
        chain.append(at)
        at = previous[at]
    return chain[::-1]


def patience_matches(text: Sequence[str], notice: Sequence[str]) -> list[tuple[int, int]]:
    """Pairs of positions (in text, in notice) of aligned words, in order."""
    found: list[tuple[int, int]] = []
    todo = [(0, len(text), 0, len(notice))]
    while todo:
        a, a_end, b, b_end = todo.pop()
        while a < a_end and b < b_end and text[a] == notice[b]:
            found.append((a, b))
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and text[a_end - 1] == notice[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            found.append((a_end, b_end))
        counts, others = Counter(text[a:a_end]), Counter(notice[b:b_end])
        once = {word: place for place, word in enumerate(notice[b:b_end], b) if others[word] == 1 and counts[word] == 1}
        shared = [(place, once[word]) for place, word in enumerate(text[a:a_end], a) if word in once]
        anchors = [shared[i] for i in _rising([place for _, place in shared])]
        if anchors:
            found += anchors
            borders = [(a - 1, b - 1), *anchors, (a_end, b_end)]
            todo += [(x + 1, y, p + 1, q) for (x, p), (y, q) in zip(borders, borders[1:]) if y > x + 1 and q > p + 1]
    return sorted(found)


class NoticeFinder:
    """Looks for notices in whole texts."""

    def __init__(self, notices: Mapping[str, str] | Iterable[tuple[str, str]], min_coverage: float = MIN_COVERAGE):
        self.min_coverage = min_coverage
        self.notices = []
        for name, text in notices.items() if isinstance(notices, Mapping) else notices:
            words, marked = words_of(text), _marked(text)
            self.notices.append((name, words, Counter(words), marked, frozenset(words[i] for places in marked for i in places)))

    def all(self, text: str) -> list[tuple[str, float, int, int]]:
        """Every notice in the text: its name, its coverage, and the first and last word aligned.

        Where passages overlap, the one with most words aligned counts.
        """
        words = words_of(text)
        kinds = set(words)
        found = []
        for name, notice, notice_counts, marked, needed in self.notices:
            # a good cover can lack only so many of the notice's words
            enough = len(notice) * self.min_coverage
            least = len(notice_counts) - len(notice) + enough
            if len(words) < enough or not needed <= kinds or len(here := kinds & notice_counts.keys()) < least:
                continue
            for start, end in self._windows(words, here, len(notice), least):
                if (Counter(words[start:end]) & notice_counts).total() < enough:
                    continue
                pairs = patience_matches(words[start:end], notice)
                coverage = len(pairs) / len(notice)
                if coverage >= self.min_coverage and self._side_by_side(pairs, marked):
                    first, last = start + pairs[0][0], start + pairs[-1][0]
                    found.append((-len(pairs), last - first, first, last, coverage, name))
        kept: list[tuple[str, float, int, int]] = []
        for _, _, first, last, coverage, name in sorted(found, key=lambda match: match[:3]):
            if all(last < other[2] or first > other[3] for other in kept):
                kept.append((name, coverage, first, last))
        return sorted(kept, key=lambda match: match[2])

    def best(self, text: str) -> tuple[str | None, float, int | None, int | None]:
        """The notice covered best, the first of equal ones."""
        return max(self.all(text), key=lambda match: match[1], default=(None, 0.0, None, None))

    @staticmethod
    def _side_by_side(pairs: list[tuple[int, int]], marked: list[range]) -> bool:
        partners = {place: at for at, place in pairs}
        return all(
            partners.get(place, -1) == partners.get(places[0], -2) + place - places[0] for places in marked for place in places
        )

    @staticmethod
    def _windows(words: list[str], kinds: set[str], size: int, least: float) -> Iterator[tuple[int, int]]:
        """Overlapping windows with enough different words of the notice.

        They are half as long again as the notice, so a notice that is given
        twice in a row stands alone in one of them.
        """
        places = [i for i, word in enumerate(words) if word in kinds]
        width, step, next_start = size + size // 2, max(1, size // 4), 0
        for i, place in enumerate(places):
            if place < next_start:
                continue
            end = bisect_left(places, place + width)
            if end - i >= least and len({words[p] for p in places[i:end]}) >= least:
                yield place, min(place + width, len(words))
                next_start = place + step if step < size else place + 1


_NOTICE = pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("first_word", pa.int32()), ("last_word", pa.int32())])


def license_coverage(
    docs: DataFrame, notices: Mapping[str, str] | Iterable[tuple[str, str]] | None = None,
    min_coverage: float = MIN_COVERAGE, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """The license notices, headers and full texts in each text; all known ones unless ``notices`` are given.

    Returns one row per input row: the id; ``license``, ``coverage``,
    ``first_word`` and ``last_word`` of the notice covered best (null, 0, null
    and null if none reaches ``min_coverage``), the first of equal ones; and
    ``notices``, the same four values of every notice, in order.  A null text
    counts as empty; repeated rows get equal results.
    """
    finder = NoticeFinder([*NOTICES.items(), *TEXTS, *full_texts()] if notices is None else notices, min_coverage)
    names = [field.name for field in _NOTICE]

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = [[dict(zip(names, match, strict=True)) for match in finder.all(text or "")] for text in part.column(1).to_pylist()]
                yield pa.record_batch([part.column(0), pa.array(found, pa.list_(_NOTICE))], [id_col, "notices"])

    rows = docs.select(docs[id_col].cast("bigint").alias(id_col), F.col(text_col).cast("string").alias(text_col))
    scanned = rows.mapInArrow(
        scan, f"`{id_col}` bigint, notices array<struct<license: string, coverage: double, first_word: int, last_word: int>>"
    )
    best = F.get(F.filter("notices", lambda notice: notice["coverage"] == F.array_max("notices.coverage")), F.lit(0))
    return scanned.select(
        id_col, best["license"].alias("license"), F.coalesce(best["coverage"], F.lit(0.0)).alias("coverage"),
        best["first_word"].alias("first_word"), best["last_word"].alias("last_word"), "notices",
    )
