"""Detect license notices in documents.

A notice is only a small part of a document, so whole-document similarity is a weak signal. Documents
are instead scanned in overlapping windows, with one window size per template length class. Each
window's MinHash bands retrieve candidate templates (Broder, 1997), which are then verified by
computing exact shingle containment on the words rather than their hashes.
"""

import math
from collections import Counter, defaultdict, deque
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import get

from shoptrail.llm.arrays import concat_ranges, hash_multiplier, mix64, sliding_hash
from shoptrail.llm.documents import make_text_udf, valid_utf8_text
from shoptrail.llm.license_templates import TEMPLATES
from shoptrail.llm.texts import WordTokens

SHINGLE_WORDS = 3
MIN_CONTAINMENT = 0.8
MAX_FALSE_NEGATIVE_RATE = 1e-6

# Maximum ratio of notice length to template length, allowing for filled-in names and dates.
_MAX_SPAN_RATIO = 1.25
_STRIDES_PER_WINDOW = 4
_ROWS_PER_BAND = 2
_VALUES_PER_STEP = 1 << 18
_TABLE_SIZE = 1 << 22
_MAX_INDEX_BYTES = 64 << 20
_MATCHES_TYPE = (
    "array<struct<license: string, containment: double, start: bigint, stop: bigint>>"
)
_ARROW_MATCH_TYPE = pa.struct(
    {
        "license": pa.string(),
        "containment": pa.float64(),
        "start": pa.int64(),
        "stop": pa.int64(),
    }
)


def compute_band_count(
    similarity: float, false_negative_rate: float, rows: int = _ROWS_PER_BAND
) -> int:
    """Return the number of LSH bands needed to meet ``false_negative_rate``.

    Each band has ``rows`` hashes, and the rate applies to sets with the given Jaccard similarity.
    """
    if similarity >= 1:
        return 1
    return math.ceil(math.log(false_negative_rate) / math.log1p(-(similarity**rows)))


def _compute_band_keys(shingle_sets: np.ndarray, num_bands: int) -> np.ndarray:
    """Compute MinHash band keys ``[set, band]`` from one set of shingle hashes per row."""
    multipliers = (
        mix64(
            np.arange(1, num_bands * _ROWS_PER_BAND + 1, dtype=np.uint64)
            * hash_multiplier(0)
        )
        | 1
    )
    signatures = shingle_sets[:, :1] * multipliers
    step = _VALUES_PER_STEP // signatures.size + 1
    for i in range(1, shingle_sets.shape[1], step):
        signatures = np.minimum(
            signatures, (shingle_sets[:, i : i + step, None] * multipliers).min(axis=1)
        )
    return sum(
        mix64(signatures[:, row::_ROWS_PER_BAND]) * hash_multiplier(row)
        for row in range(_ROWS_PER_BAND)
    )


def _shingle_at(words: WordTokens, pos: int, size: int) -> tuple[bytes, ...]:
    byte_ranges = zip(words.starts[pos : pos + size], words.ends[pos : pos + size])
    return tuple(words.data[start:end].tobytes() for start, end in byte_ranges)


@dataclass(frozen=True)
class _Template:
    """A compiled license template.

    A text matches if at least ``needed`` of the ``shingles`` occur within ``reach`` consecutive
    shingle positions.
    """

    name: str
    shingles: frozenset[tuple[bytes, ...]]
    hashes: np.ndarray
    needed: int
    reach: int

    @classmethod
    def of(
        cls, name: str, text: str, shingle_words: int, min_containment: float
    ) -> Self:
        words = WordTokens.folded(pa.array([text], pa.string()))
        hashes = sliding_hash(words.codes(), shingle_words)
        if not len(hashes):
            raise ValueError(
                f"a template of {name} has fewer than {shingle_words} words"
            )
        shingles = frozenset(
            _shingle_at(words, pos, shingle_words) for pos in range(len(hashes))
        )
        min_shingles = math.ceil(round(min_containment * len(shingles), 9))
        return cls(
            name,
            shingles,
            hashes,
            min_shingles,
            math.ceil(_MAX_SPAN_RATIO * len(hashes)),
        )

    @property
    def stride(self) -> int:
        """Smallest power-of-two stride at which any span of ``reach`` shingles fits in a window."""
        return 1 << (math.ceil(self.reach / (_STRIDES_PER_WINDOW - 1)) - 1).bit_length()

    @property
    def least_similarity(self) -> float:
        """Lower bound on the Jaccard similarity to a window that contains a match."""
        return self.needed / (
            _STRIDES_PER_WINDOW * self.stride + len(self.shingles) - self.needed
        )

    def best_stretch(
        self, shingles: Iterable[tuple[int, tuple]]
    ) -> tuple[int, int, int]:
        """Find the span of at most ``reach`` positions with the most distinct template shingles.

        Return the distinct shingle count and the span's first and last positions.
        """
        best_span = (0, 0, 0)
        window = deque()
        counts = Counter()
        for pos, shingle in shingles:
            if shingle not in self.shingles:
                continue
            window.append((pos, shingle))
            counts[shingle] += 1
            while window[0][0] <= pos - self.reach or counts[window[0][1]] > 1:
                _, evicted = window.popleft()
                counts[evicted] -= 1
                if not counts[evicted]:
                    del counts[evicted]
            if len(counts) > best_span[0]:
                best_span = len(counts), window[0][0], pos
        return best_span


class _BandIndex:
    """MinHash LSH index of templates that share a window size."""

    def __init__(self, templates: Sequence[_Template], false_negative_rate: float):
        self._templates = templates
        self._stride = templates[0].stride
        self._needed = min(template.needed for template in templates)
        self._bands = max(
            compute_band_count(t.least_similarity, false_negative_rate)
            for t in templates
        )
        keys = np.concatenate(
            [_compute_band_keys(t.hashes[None], self._bands)[0] for t in templates]
        )
        self._keys, self._owners = np.sort(keys), np.argsort(keys) // self._bands

    def retrieve(
        self, hashes: np.ndarray, candidate_positions: np.ndarray
    ) -> Iterator[tuple[_Template, list[int]]]:
        """Return each template that shares a band with text windows, and the positions they cover.

        ``candidate_positions`` locates shingles that may belong to a template. Windows with too few
        of them cannot contain a match, so their MinHash signatures are not computed.
        """
        width = _STRIDES_PER_WINDOW * self._stride
        starts = np.arange(0, len(hashes), self._stride)
        counts = candidate_positions.searchsorted(
            starts + width
        ) - candidate_positions.searchsorted(starts)
        starts = starts[counts >= self._needed]
        positions_by_template = defaultdict(set)
        step = _VALUES_PER_STEP // (width * self._bands) + 1
        for offset in range(0, len(starts), step):
            windows = np.minimum(
                starts[offset : offset + step, None] + range(width), len(hashes) - 1
            )
            keys = _compute_band_keys(hashes[windows], self._bands).ravel()
            bucket_starts = self._keys.searchsorted(keys)
            bucket_sizes = self._keys.searchsorted(keys, "right") - bucket_starts
            template_ids = self._owners[
                bucket_starts.repeat(bucket_sizes) + concat_ranges(bucket_sizes)
            ]
            window_ids = np.arange(len(keys)).repeat(bucket_sizes) // self._bands
            for template_id, window_id in set(
                zip(template_ids.tolist(), window_ids.tolist())
            ):
                positions_by_template[template_id].update(windows[window_id].tolist())
        return (
            (self._templates[template_id], sorted(positions))
            for template_id, positions in positions_by_template.items()
        )


class _LicenseScanner:
    """Retrieves and verifies candidate templates for batches of texts."""

    def __init__(
        self,
        templates: Sequence[_Template],
        shingle_words: int,
        false_negative_rate: float,
    ):
        by_stride = defaultdict(list)
        for template in templates:
            by_stride[template.stride].append(template)
        self._indexes = [
            _BandIndex(group, false_negative_rate) for group in by_stride.values()
        ]
        self._hashes = np.concatenate(
            [np.zeros(0, np.uint64), *(t.hashes for t in templates)]
        )
        self._shingle_words = shingle_words

    @cached_property
    def _may_be_known(self) -> np.ndarray:
        table = np.zeros(_TABLE_SIZE, bool)
        table[self._hashes % _TABLE_SIZE] = True
        return table

    def scan(self, texts: pa.Array) -> pa.Array:
        words = WordTokens.folded(texts)
        hashes = sliding_hash(words.codes(), self._shingle_words)
        candidate_positions = np.flatnonzero(
            self._may_be_known[hashes.view(np.int64) & (_TABLE_SIZE - 1)]
        )
        matches = [[]] * len(texts)
        for text_index in np.unique(
            words.bounds.searchsorted(candidate_positions, "right") - 1
        ):
            start = words.bounds[text_index]
            stop = words.bounds[text_index + 1] - self._shingle_words + 1
            local_positions = (
                candidate_positions[
                    candidate_positions.searchsorted(
                        start
                    ) : candidate_positions.searchsorted(stop)
                ]
                - start
            )
            if len(local_positions):
                matches[text_index] = self._matches(
                    words, text_index, hashes[start:stop], local_positions
                )
        return pa.array(matches, pa.list_(_ARROW_MATCH_TYPE))

    def _matches(
        self,
        words: WordTokens,
        text_index: int,
        hashes: np.ndarray,
        candidate_positions: np.ndarray,
    ) -> list:
        word_offset = words.bounds[text_index]
        shingle_words = self._shingle_words
        verified = []
        for index in self._indexes:
            for template, positions in index.retrieve(hashes, candidate_positions):
                shingles = (
                    (pos, _shingle_at(words, word_offset + pos, shingle_words))
                    for pos in positions
                )
                num_matched, first_pos, last_pos = template.best_stretch(shingles)
                if num_matched >= template.needed:
                    containment = num_matched / len(template.shingles)
                    verified.append(
                        (
                            -containment,
                            -num_matched,
                            template.name,
                            first_pos,
                            last_pos + shingle_words,
                        )
                    )

        best_by_license = {}
        for neg_containment, _, name, first_pos, stop_pos in sorted(verified):
            byte_range = words.extent(word_offset + first_pos, word_offset + stop_pos)
            prefixes = (
                words.data[words.offsets[text_index] : byte_offset]
                for byte_offset in byte_range
            )
            start, stop = (len(prefix.tobytes().decode()) for prefix in prefixes)
            best_by_license.setdefault(name, (name, -neg_containment, start, stop))
        return list(best_by_license.values())


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = MIN_CONTAINMENT,
    max_false_negative_rate: float = MAX_FALSE_NEGATIVE_RATE,
) -> DataFrame:
    """Add a ``license_matches`` column and a ``license`` column with the best match, or null.

    ``templates`` maps each license to its notice texts. A template matches if a text span at most
    25% longer than the template contains at least ``min_containment`` of its distinct shingles.
    Words are case-insensitive alphanumeric runs. The band count is chosen so that such a span is
    missed with probability at most ``max_false_negative_rate``. Each match has the ``license``, its
    ``containment`` and the character range ``[start, stop)``. No shuffle is needed: the index is
    shipped to every task, and an index larger than 64 MB raises ``ValueError``.

    Each license is listed once, by descending containment; ties go to the longer match, then by
    name. Null and empty texts never match, and long texts are not truncated. IDs are not read, and
    duplicate rows get the same result. Existing columns with the output names are overwritten. An
    empty input returns an empty DataFrame.
    """
    if not (
        shingle_words >= 1
        and 0 < min_containment <= 1
        and 0 < max_false_negative_rate < 1
    ):
        raise ValueError(
            "shingles need a word; containment and miss chance lie between 0 and 1"
        )
    compiled = [
        _Template.of(name, text, shingle_words, min_containment)
        for name, texts in templates.items()
        for text in texts
    ]
    scanner = _LicenseScanner(compiled, shingle_words, max_false_negative_rate)
    if len(cloudpickle.dumps(scanner)) > _MAX_INDEX_BYTES:
        raise ValueError(
            "these templates are too many for one scan; scan for them in parts"
        )
    matches = make_text_udf(scanner.scan, _MATCHES_TYPE)(valid_utf8_text())
    return docs.withColumns(
        {"license": get(matches, 0)["license"], "license_matches": matches}
    )
