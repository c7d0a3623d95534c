"""Word-level exact substring deduplication using suffix automata, keeping first occurrences.

The *reference* is the set of candidate duplicate passages found by :mod:`.repeats`. Each shard of
it is indexed in a suffix automaton (Blumer et al., 1985). Streaming text through the automaton
gives its matching statistics: the longest match ending at each word and its first occurrence.

For a small reference, the automata are broadcast to avoid shuffling the documents. For a reference
too large to broadcast, each automaton is built in the task that holds its shard, and only the
passages that can match it are streamed through it.
"""

import math
import pickle
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, lit, pmod

from shoptrail.llm.documents import doc_id_nulls_last, text_bytes
from shoptrail.llm.repeats import (
    SPANS_TYPE,
    AnchorConfig,
    SharedPassages,
    remove_spans,
    with_removed_spans,
)
from shoptrail.llm.texts import WordTokens

MIN_WORDS = 20
SHARD_WORDS = 200_000
BROADCAST_WORDS = 200_000

_RUN_FIELDS = ("start", "windows", "source_id", "source_start")
_ARROW_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()}))


class SuffixAutomaton:
    """An index of all word sequences in a set of passages and their first occurrences.

    ``passages`` are ``(doc_id, start, words)`` tuples in corpus order.
    """

    def __init__(self, passages: Iterable[tuple[int, int, Sequence[bytes]]]):
        self._edges: list[dict[bytes | None, int]] = [{}]
        self._link, self._length = [-1], [0]
        self._first_end: list[tuple[int, int]] = [(0, 0)]
        last_state = 0
        for doc_id, start, words in passages:
            # None is a separator that equals no word, so matches cannot cross passage boundaries.
            for position, word in enumerate([*words, None], start):
                last_state = self._extend(last_state, word, (doc_id, position))

    def _extend(self, state: int, word: bytes | None, location: tuple[int, int]) -> int:
        edges = self._edges
        link = self._link
        length = self._length
        new_state = self._add_state({}, 0, length[state] + 1, location)
        while (
            state >= 0
            and (target := edges[state].setdefault(word, new_state)) == new_state
        ):
            state = link[state]
        if state < 0:
            return new_state
        if length[target] == length[state] + 1:
            link[new_state] = target
            return new_state
        link[new_state] = link[target] = clone = self._add_state(
            edges[target].copy(),
            link[target],
            length[state] + 1,
            self._first_end[target],
        )
        while state >= 0 and edges[state][word] == target:
            edges[state][word] = clone
            state = link[state]
        return new_state

    def _add_state(
        self, edges: dict, link: int, length: int, first_end: tuple[int, int]
    ) -> int:
        self._edges.append(edges)
        self._link.append(link)
        self._length.append(length)
        self._first_end.append(first_end)
        return len(self._link) - 1

    def matches(self, words: Iterable[bytes], window: int) -> list[list[int]]:
        """Return runs of matching windows as ``[start, windows, source_id, source_start]``.

        The source is the first occurrence of the run's first window. Match length is capped at
        ``window`` words, since a longer match may first occur later than its last window does.
        Within a run, the windows' first occurrences are also consecutive.
        """
        edges = self._edges
        link = self._link
        length = self._length
        first_end = self._first_end
        runs = []
        state = 0
        match_length = 0
        expected_location = None
        for position, word in enumerate(words):
            while state and word not in edges[state]:
                state = link[state]
                match_length = length[state]
            state = edges[state].get(word, 0)
            match_length = match_length + 1 if state else 0
            if match_length < window:
                expected_location = None
                continue
            if length[link[state]] >= window:
                state = link[state]
            match_length = window
            doc_id, end = location = first_end[state]
            if location == expected_location:
                runs[-1][1] += 1
            else:
                runs.append([position - window + 1, 1, doc_id, end - window + 1])
            expected_location = doc_id, end + 1
        return runs


def _extract_passages(
    shard: pa.RecordBatch | pa.Table,
) -> list[tuple[int, int, list[bytes]]]:
    doc_ids, starts, contents = (
        shard[name].to_pylist() for name in ("origin_id", "origin_start", "content")
    )
    return list(zip(doc_ids, starts, map(bytes.split, contents)))


def _match_in_shard(shard: pa.RecordBatch, window: int) -> dict[str, np.ndarray]:
    passages = _extract_passages(shard)
    automaton = SuffixAutomaton(sorted(passages))
    matches = [
        (passage_idx, *run)
        for passage_idx, (_, _, words) in enumerate(passages)
        for run in automaton.matches(words, window)
    ]
    return dict(zip(["passage", *_RUN_FIELDS], np.array(matches, np.int64).T))


def _find_repeated_spans(
    automata: Sequence[SuffixAutomaton], doc_id: int, text: bytes, window: int
) -> list[tuple[int, int]]:
    """Return the maximal spans of a document whose windows also occur earlier in the corpus."""
    words, spans = text.split(), []
    matches = (
        run for automaton in automata for run in automaton.matches(words, window)
    )
    for start, num_windows, *source in sorted(matches):
        if source < [doc_id, start]:
            stop = start + num_windows + window - 1
            if spans and start <= spans[-1][1]:
                start = spans.pop()[0]
            spans.append((start, stop))
    return spans


def _find_spans_by_broadcast(
    reference: SharedPassages, window: int, shard_words: int
) -> Column:
    def build_automaton(shard: pa.Table) -> pa.Table:
        automaton = SuffixAutomaton(sorted(_extract_passages(shard)))
        return pa.table({"automaton": [cloudpickle.dumps(automaton)]})

    shard_id = pmod("home", lit(math.ceil(reference.size / shard_words) or 1))
    automata_df = reference.distinct.groupBy(shard_id).applyInArrow(
        build_automaton, "automaton binary"
    )
    broadcast_automata = automata_df.sparkSession.sparkContext.broadcast(
        [row.automaton for row in automata_df.collect()]
    )

    def find_spans(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        automata = [pickle.loads(automaton) for automaton in broadcast_automata.value]
        for ids, texts in batches:
            rows = zip(ids.to_pylist(), texts.to_pylist())
            yield pa.array(
                [_find_repeated_spans(automata, *row, window) for row in rows],
                _ARROW_SPANS_TYPE,
            )

    return arrow_udf(find_spans, SPANS_TYPE)(doc_id_nulls_last(), text_bytes())


def remove_repeated_words(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    shard_words: int = SHARD_WORDS,
    broadcast_words: int = BROADCAST_WORDS,
) -> DataFrame:
    """Remove every sequence of ``min_words`` words that also occurs earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by start position. Words are compared exactly,
    ignoring the whitespace between them. Adds ``kept_text``, ``removed_spans`` (maximal
    ``[start, stop)`` word ranges), ``n_words`` and ``n_removed``. An automaton needs up to 1 KB per
    word. ``shard_words`` limits the size of each one, and the automata are broadcast if they total
    at most ``broadcast_words`` words. Neither setting affects the result.

    Nothing is removed from null, empty or short texts, and long texts are not truncated. Null ids
    sort last. Duplicate rows tie, so neither is earlier and both get the same result. Existing
    columns with the output names are overwritten. Empty input produces empty output.
    """
    config = AnchorConfig(
        WordTokens, min_words, anchor=min(min_words, max(6, min_words // 4))
    )
    with SharedPassages.of(docs, config) as reference:
        if reference.size <= broadcast_words:
            spans = _find_spans_by_broadcast(reference, min_words, shard_words)
            docs_with_spans = docs.withColumn("removed_spans", spans)
        else:
            match_fn = partial(_match_in_shard, window=min_words)
            matches = reference.search(match_fn, shard_words)
            duplicates = matches.filter(
                "array(source_id, source_start) < array(text_id, start)"
            )
            docs_with_spans = with_removed_spans(docs, duplicates, config)
    deduplicated = remove_spans(WordTokens)
    kept_text = deduplicated["kept"].cast("string")
    return docs_with_spans.withColumns(
        {
            "kept_text": kept_text,
            "n_words": deduplicated["size"],
            "n_removed": deduplicated["removed"],
        }
    )
