"""Scan documents for licenses in a single pass, without a shuffle.

Winnowing (Schleimer et al., SIGMOD 2003) selects a few fingerprints per template for an inverted index. Every
word trigram in a document is looked up in the index, so any six consecutive words shared with a template are
detected. Consecutive hits on nearby diagonals are aligned within that band. The aligned segments are chained in
order, regardless of distance, and the chain's template coverage determines whether it is a match.
"""

from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.licenses.alignment import Alignment, align_in_band, chain_alignments
from tillwatch.llm.licenses.templates import TEMPLATES, Template
from tillwatch.llm.ragged import (
    lists_from_parent_indices,
    concat_ranges,
    run_start_mask,
)
from tillwatch.llm.tables import select_id_and_text
from tillwatch.llm.words import (
    ALPHANUMERIC,
    Words,
    ngram_hashes,
    split_words,
    make_text_udf,
)

GRAM_WORDS = 3
WINNOW_WINDOW = 4

# Hits within this many diagonals are clustered together. The alignment band extends up to this far beyond them.
BAND = 32

# Templates are serialized with the tasks. The entire SPDX license list takes only a few megabytes.
MAX_TEMPLATE_BYTES = 32 << 20

# Non-ASCII quotes, dashes, bullets, spaces and symbols.
_TYPOGRAPHY = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}]"

_PREFILTER_SIZE = 1 << 20

_MATCHES_SCHEMA = "array<struct<license:string,form:string,coverage:double,matched_words:int,start:int,end:int>>"


class _Hit(NamedTuple):
    """A fingerprint hit, with its word position in the template (``place``) and in the text (``at``)."""

    place: int
    at: int

    @property
    def diagonal(self) -> int:
        return self.at - self.place


class _Match(NamedTuple):
    text: int
    template: int
    alignment: Alignment


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, band: int = BAND
) -> DataFrame:
    """Return one row per input row: ``doc_id``, the primary ``license`` and its ``coverage``, and all ``matches``.

    Each match has its template's ``license`` and ``form``, the fraction (``coverage``) and number of template words
    matched in order, and ``start`` and exclusive ``end`` offsets in code points. Matching ignores ASCII case and
    punctuation. Among overlapping matches the highest-scoring one is kept, with ties going to the earlier template.
    The primary match has the most matched words, with ties going to the first. If nothing matches, ``license`` is
    null and ``coverage`` is 0. A match can span inserted passages, and an insertion longer than ``band`` words can
    contain matches of its own.

    Null and empty texts have no matches, and long texts are not truncated. Duplicate rows and null ids get no
    special handling. Other columns are ignored, and empty input returns no rows.
    """
    index = TemplateIndex(templates, band)
    scanned = select_id_and_text(docs).select(
        "doc_id", make_text_udf(index.scan, _MATCHES_SCHEMA)("text").alias("matches")
    )
    primary = F.get(
        "matches",
        F.array_position("matches.matched_words", F.array_max("matches.matched_words"))
        - 1,
    )
    coverage = F.coalesce(primary["coverage"], F.lit(0.0))
    return scanned.select(
        "doc_id",
        primary["license"].alias("license"),
        coverage.alias("coverage"),
        "matches",
    )


def winnow(ngrams: np.ndarray, window: int = WINNOW_WINDOW) -> np.ndarray:
    """Return the distinct positions of each sliding window's minimum hash, taking the rightmost on ties.

    Input shorter than ``window`` is treated as a single window.
    """
    windows = sliding_window_view(ngrams, min(window, len(ngrams)))
    return np.unique(
        np.arange(len(windows)) + windows.shape[1] - 1 - windows[:, ::-1].argmin(axis=1)
    )


class TemplateIndex:
    """Inverted index from sorted fingerprints to their template and position, plus each template's word hashes."""

    def __init__(self, templates: Sequence[Template], band: int):
        words = _tokenize(
            pa.array([template.text for template in templates], pa.string())
        )
        if (
            not templates
            or words.counts.min() < GRAM_WORDS
            or len(words.utf8) > MAX_TEMPLATE_BYTES
        ):
            raise ValueError(
                f"give templates of at least {GRAM_WORDS} words, and at most {MAX_TEMPLATE_BYTES} bytes"
            )
        self.templates, self.band = tuple(templates), band
        self.words = np.split(words.hashes(), words.bounds[1:-1])
        self.key_phrases = [
            _phrase_hashes(template.key_phrases) for template in templates
        ]
        entries = []
        for template_id, hashes in enumerate(self.words):
            ngrams = ngram_hashes(hashes, GRAM_WORDS)
            entries += [
                (ngrams[position], template_id, position) for position in winnow(ngrams)
            ]
        self.fingerprints, self.owners, self.places = np.array(sorted(entries)).T
        # One edit invalidates several fingerprints, so the candidate threshold is far below the required coverage.
        self.least_hits = np.ceil(
            np.bincount(self.owners)
            * [template.min_coverage / 5 for template in templates]
        )

    def scan(self, texts: pa.Array) -> pa.ListArray:
        words = _tokenize(texts)
        by_text = groupby(self._matches(words), lambda match: match.text)
        matches = [
            match
            for _, group in by_text
            for match in _drop_overlapping_matches(list(group), self.band)
        ]
        text_ids, template_ids = (
            np.array([match[field] for match in matches], np.int64)
            for field in range(2)
        )
        extents = [
            (alignment.matched, alignment.first, alignment.last)
            for *_, alignment in matches
        ]
        matched_words, first, last = np.array(extents, np.int32).reshape(-1, 3).T
        starts, ends = words.spans(
            words.bounds[text_ids] + first, words.bounds[text_ids] + last
        )
        fields = {
            "license": pa.array(
                [self.templates[template_id].license for template_id in template_ids],
                pa.string(),
            ),
            "form": pa.array(
                [self.templates[template_id].form for template_id in template_ids],
                pa.string(),
            ),
            "coverage": matched_words
            / [len(self.words[template_id]) for template_id in template_ids],
            "matched_words": matched_words,
            "start": starts.astype(np.int32),
            "end": ends.astype(np.int32),
        }
        return lists_from_parent_indices(
            text_ids, pa.record_batch(fields).to_struct_array(), len(texts)
        )

    def _matches(self, words: Words) -> Iterator[_Match]:
        hashes = words.hashes()
        for text_id, template_id, hits in self._candidates(
            words, ngram_hashes(hashes, GRAM_WORDS)
        ):
            template, text = (
                self.words[template_id],
                hashes[words.bounds[text_id] : words.bounds[text_id + 1]],
            )
            clusters = [
                c
                for c in self._clusters(hits)
                if len(c) >= min(2, self.least_hits[template_id])
            ]
            positions, phrases = {
                hit.place for cluster in clusters for hit in cluster
            }, self.key_phrases[template_id]
            if len(positions) < self.least_hits[template_id] or not all(
                _contains_phrase(text, p) for p in phrases
            ):
                continue
            segments = list(self._parts(template, text, clusters))
            for alignment in segments + chain_alignments(segments, self.band):
                if alignment.matched >= self.templates[template_id].min_coverage * len(
                    template
                ):
                    matched_text = np.concatenate(
                        [text[span] for span in alignment.stretches(self.band)]
                    )
                    if all(_contains_phrase(matched_text, p) for p in phrases):
                        yield _Match(text_id, template_id, alignment)

    def _candidates(
        self, words: Words, ngrams: np.ndarray
    ) -> Iterator[tuple[int, int, list[_Hit]]]:
        """Yield (text index, template index, hits in text order) for each pair with enough fingerprint hits."""
        prefilter = np.zeros(_PREFILTER_SIZE, bool)
        prefilter[self.fingerprints & (_PREFILTER_SIZE - 1)] = True
        text_pos = np.flatnonzero(prefilter.take(ngrams & (_PREFILTER_SIZE - 1)))
        text_pos = text_pos[
            words.text_of(text_pos) == words.text_of(text_pos + GRAM_WORDS - 1)
        ]
        entry_starts = self.fingerprints.searchsorted(ngrams[text_pos])
        counts = (
            self.fingerprints.searchsorted(ngrams[text_pos], "right") - entry_starts
        )
        text_pos = np.repeat(text_pos, counts)
        entries = concat_ranges(entry_starts, counts)

        text_ids = words.text_of(text_pos)
        hits = np.stack(
            (
                self.places[entries],
                text_pos - words.bounds[text_ids],
                self.owners[entries],
                text_ids,
            )
        )
        template_pos, text_pos, template_ids, text_ids = hits[:, np.lexsort(hits)]
        for i, j in pairwise(
            [*np.flatnonzero(run_start_mask(text_ids, template_ids)), len(text_ids)]
        ):
            if j - i >= self.least_hits[template_ids[i]]:
                yield text_ids[i], template_ids[i], list(
                    map(_Hit, template_pos[i:j].tolist(), text_pos[i:j].tolist())
                )

    def _clusters(self, hits: list[_Hit]) -> list[list[_Hit]]:
        """Cluster hits that are close in position and diagonal and that advance in both the template and the text."""
        clusters, active = [], []
        for hit in hits:
            active = [
                cluster
                for cluster in active
                if hit.at - cluster[-1].at <= 2 * self.band + WINNOW_WINDOW
            ]
            preceding = [
                cluster
                for cluster in active
                if cluster[-1].place < hit.place and cluster[-1].at < hit.at
            ]
            distances = [
                abs(cluster[-1].diagonal - hit.diagonal) for cluster in preceding
            ]
            if distances and min(distances) <= self.band:
                preceding[distances.index(min(distances))].append(hit)
            else:
                clusters.append([hit])
                active.append(clusters[-1])
        return clusters

    def _parts(
        self, template: np.ndarray, text: np.ndarray, clusters: list[list[_Hit]]
    ) -> Iterator[Alignment]:
        """Yield an aligned segment per cluster, largest cluster first, skipping those already fully covered."""
        covered = set()
        for cluster in sorted(clusters, key=len, reverse=True):
            if not covered.issuperset(hit.at for hit in cluster):
                segment = self._aligned(template, text, cluster)
                covered.update(segment.pairs[:, 1].tolist())
                if segment.matched:
                    yield segment

    def _aligned(
        self, template: np.ndarray, text: np.ndarray, cluster: list[_Hit]
    ) -> Alignment:
        """Align a window of the template around the hits, widening it while the alignment is near either edge."""
        diagonals = [hit.diagonal for hit in cluster]
        padding = min(self.band, len(template) // 3)
        low = min(diagonals) - padding
        high = max(diagonals) + padding
        margin = 2 * self.band + GRAM_WORDS
        while True:
            start = max(cluster[0].place - margin, 0)
            end = cluster[-1].place + margin
            score, pairs = align_in_band(
                template[start:end], text, low + start, high + start
            )
            pairs += (start, 0)
            extend_left = start > 0 and (pairs[:, 0] <= start + self.band).any()
            extend_right = (
                end < len(template) and (pairs[:, 0] >= end - 1 - self.band).any()
            )
            if not (extend_left or extend_right):
                return Alignment(score, pairs)
            margin *= 4


def _tokenize(texts: pa.Array) -> Words:
    """Split into lowercase words after replacing typographic marks with spaces, preserving code point offsets."""
    return split_words(
        pc.replace_substring_regex(texts, _TYPOGRAPHY, " "), ALPHANUMERIC, lower=True
    )


def _phrase_hashes(phrases: Sequence[str]) -> list[np.ndarray]:
    """Return the word hashes of each phrase, skipping phrases without words."""
    words = _tokenize(pa.array(phrases, pa.string()))
    return [
        hashes for hashes in np.split(words.hashes(), words.bounds[1:-1]) if len(hashes)
    ]


def _contains_phrase(text: np.ndarray, phrase: np.ndarray) -> bool:
    return len(text) >= len(phrase) and ngram_hashes(phrase, len(phrase))[
        0
    ] in ngram_hashes(text, len(phrase))


def _drop_overlapping_matches(matches: list[_Match], band: int) -> list[_Match]:
    """Greedily select one text's highest-scoring non-overlapping matches and return them in text order."""
    covered = np.zeros(max(match.alignment.last for match in matches) + 1, bool)
    selected = []
    for match in sorted(
        matches,
        key=lambda match: (
            -match.alignment.score,
            match.template,
            match.alignment.first,
        ),
    ):
        positions = np.r_[*match.alignment.stretches(band)]
        if not covered[positions].any():
            covered[positions] = True
            selected.append(match)
    return sorted(selected, key=lambda match: match.alignment.first)
