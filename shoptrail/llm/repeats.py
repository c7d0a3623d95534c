"""Find candidate duplicate passages in a corpus and co-locate them for exact matching.

A *window* is a fixed number of consecutive tokens (words or bytes). Its *anchor* is its minimizer:
the n-gram in it with the lowest hash. Equal windows have equal anchors, and adjacent windows
usually share one (Schleimer et al., "Winnowing", 2003). Only anchors are counted across the corpus.
A window whose anchor occurs once cannot be a duplicate; the others are extracted as *passages*.

Anchors that occur in the same texts share a *bucket* (the ``home`` column), and all copies of a
window fall in one bucket, so an exact search within each bucket finds every duplicate. Identical
passages are searched once. A skewed bucket may still be too large for one task, e.g. when a third
of all documents share a phrase. Its passages are then treated as texts and split recursively with
longer anchors, down to one distinct window per bucket if necessary.
"""

from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    expr,
    first,
    sort_array,
    struct,
)
from xxhash import xxh3_128_digest

from shoptrail.llm.arrays import (
    is_run_start,
    columns_to_numpy,
    find_runs,
    sliding_hash,
    sliding_min,
    split_batches,
)
from shoptrail.llm.documents import (
    ROW_KEY_COLUMNS,
    join_on_row_key,
    on_local_disks,
    row_key,
    materialize_with_cleanup,
    text_bytes,
    make_text_udf,
)
from shoptrail.llm.texts import ByteTokens, WordTokens
from shoptrail.operators.skew import skew_join
from shoptrail.sources.workspace import Materialized

SPANS_TYPE = "array<struct<start: bigint, stop: bigint>>"

_PASSAGE_KEY_COLUMNS = ("passage_id", "passage_tag")
_SOURCE_COLUMNS = ("source_id", "source_start")
_KEYED_RUN_SCHEMA = "text_id bigint, text_tag bigint, start bigint, windows bigint"
_MATCH_SCHEMA = f"{_KEYED_RUN_SCHEMA}, source_id bigint, source_start bigint"
_ANCHOR_SCHEMA = f"{_KEYED_RUN_SCHEMA}, anchor bigint, uses bigint"
_PASSAGE_SCHEMA = (
    f"{_KEYED_RUN_SCHEMA}, home bigint, passage_id bigint, passage_tag bigint, content binary, "
    "copies bigint, origin_id bigint, origin_start bigint"
)
_BLOCK_WINDOWS = 1 << 16
_ANCHORS_PER_PASSAGE = 128
_SLACK_DIVISOR = 16
_POSITION_MASK = np.uint64((1 << 32) - 1)
_SHARDS_PER_LIMIT = 8


@dataclass(frozen=True)
class AnchorConfig:
    """Winnowing settings: the token type, and the ``window`` and ``anchor`` lengths in tokens."""

    symbols: type[WordTokens] | type[ByteTokens]
    window: int
    anchor: int
    home_per_anchor: bool = False

    def __post_init__(self) -> None:
        if not 1 <= self.anchor <= self.window:
            raise ValueError(
                "a window needs at least one symbol, and must hold its anchor"
            )

    def finer(self) -> Self:
        """Return a finer-grained config for splitting oversized buckets."""
        slack = self.window - self.anchor
        anchor = self.window - slack // _SLACK_DIVISOR
        return replace(self, anchor=anchor, home_per_anchor=not slack)

    def size(self, num_windows: np.ndarray | Column) -> np.ndarray | Column:
        """Return the number of tokens covered by ``num_windows`` consecutive windows."""
        return num_windows + (self.window - 1)

    @property
    def _stretch(self) -> int:
        """The maximum run length in windows. Runs are split at every multiple of this offset."""
        return _ANCHORS_PER_PASSAGE * (self.window - self.anchor + 1)

    def anchors(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield batches with one row per run of consecutive windows that share an anchor."""
        for texts in split_batches(batches, "content"):
            tokens = self.symbols.of(texts["content"])
            codes = tokens.codes()
            offsets = range(0, len(codes) - self.window + 1, _BLOCK_WINDOWS)
            if blocks := [
                self._anchor_block(texts, tokens.bounds, codes, i) for i in offsets
            ]:
                yield pa.concat_batches(blocks)

    def _anchor_block(
        self, texts: pa.RecordBatch, bounds: np.ndarray, codes: np.ndarray, offset: int
    ) -> pa.RecordBatch:
        hashes = sliding_hash(
            codes[offset : offset + _BLOCK_WINDOWS + self.window - 1], self.anchor
        )
        sort_keys = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        minimizers = sliding_min(sort_keys, self.window - self.anchor + 1)

        begins = bounds[:-1] - offset
        ends = bounds[1:] - offset - self.window + 1
        is_boundary = is_run_start(minimizers)
        for text_idx in np.flatnonzero(
            (begins < np.minimum(ends, len(minimizers))) & (ends > 0)
        ):
            begin = int(begins[text_idx])
            end = int(ends[text_idx])
            is_boundary[max(begin, begin % self._stretch) : end : self._stretch] = True
            is_boundary[end : end + 1] = True
        positions = np.flatnonzero(is_boundary)
        sizes, text_idx = (
            np.diff(positions, append=len(minimizers)),
            begins.searchsorted(positions, "right") - 1,
        )
        in_bounds = positions < ends[text_idx]
        positions, sizes, text_idx = (
            positions[in_bounds],
            sizes[in_bounds],
            text_idx[in_bounds],
        )

        # In periodic text the anchor changes position but not hash: emit one run with several uses.
        start = positions - begins[text_idx]
        anchor = hashes[minimizers[positions] & _POSITION_MASK].view(np.int64)
        run_starts, occurrences = find_runs(text_idx, start // self._stretch, anchor)
        text_id, text_tag, copies = (
            v[text_idx[run_starts]]
            for v in columns_to_numpy(texts, *ROW_KEY_COLUMNS, "copies")
        )
        return pa.record_batch(
            {
                "text_id": text_id,
                "text_tag": text_tag,
                "start": start[run_starts],
                "windows": np.add.reduceat(sizes, run_starts),
                "anchor": anchor[run_starts],
                "uses": occurrences * copies,
            }
        )

    def passages(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Extract the ``wanted`` runs as passages, merging adjacent runs in the same bucket."""
        return map(self._cut_out, split_batches(batches, "content"))

    def _cut_out(self, texts: pa.RecordBatch) -> pa.RecordBatch:
        tokens = self.symbols.of(texts["content"])
        text_idx = np.repeat(np.arange(len(texts)), texts["wanted"].value_lengths())
        start, num_windows, bucket = (
            v.to_numpy() for v in texts["wanted"].flatten().flatten()
        )
        first_token = tokens.bounds[text_idx] + start
        max_stop = np.maximum.accumulate(first_token + num_windows)
        island_ids = np.cumsum(first_token > np.roll(max_stop, 1))
        run_starts, run_lengths = find_runs(
            text_idx, start // self._stretch, bucket, island_ids
        )
        first_token, num_windows = (
            first_token[run_starts],
            max_stop[run_starts + run_lengths - 1] - first_token[run_starts],
        )

        data = tokens.data.tobytes()
        byte_ranges = tokens.extent(first_token, first_token + self.size(num_windows))
        contents = [data[begin:end] for begin, end in zip(*byte_ranges)]
        digests = np.frombuffer(b"".join(map(xxh3_128_digest, contents)), np.int64)
        parent_rows = texts.drop_columns(["content", "wanted"]).take(
            text_idx[run_starts]
        )
        return pa.record_batch(
            {
                "text_id": parent_rows["text_id"],
                "text_tag": parent_rows["text_tag"],
                "start": start[run_starts],
                "windows": num_windows,
                "home": bucket[run_starts],
                "passage_id": digests[0::2],
                "passage_tag": digests[1::2],
                "content": pa.array(contents, pa.binary()),
                "copies": parent_rows["copies"],
                "origin_id": parent_rows["origin_id"],
                "origin_start": parent_rows["origin_start"].to_numpy()
                + start[run_starts],
            }
        )


def _rebatch_into_shards(
    batches: Iterable[pa.RecordBatch], shard_size: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch passages sorted by bucket into shards, without splitting any bucket."""
    remainder = []
    for batch in batches:
        buffered = pa.concat_batches([*remainder, batch])
        bucket, size = columns_to_numpy(buffered, "home", "size")
        bucket_starts, _ = find_runs(bucket)
        shard_starts = bucket_starts[
            is_run_start((np.cumsum(size) - size)[bucket_starts] // shard_size)
        ]
        yield from (
            buffered[begin:end] for begin, end in zip(shard_starts, shard_starts[1:])
        )
        remainder = [buffered[shard_starts[-1] :]]
    yield from remainder


def _find_candidate_windows(texts: DataFrame, config: AnchorConfig) -> Materialized:
    """For each text, collect the runs of windows with a non-unique anchor into ``wanted``."""
    bucket = (
        col("anchor") if config.home_per_anchor else F.sum(F.hash(*ROW_KEY_COLUMNS))
    )
    with on_local_disks(texts.mapInArrow(config.anchors, _ANCHOR_SCHEMA)) as anchors:
        repeated_anchors = (
            anchors.groupBy("anchor")
            .agg(F.sum("uses").alias("all_uses"), bucket.alias("home"))
            .filter("all_uses > 1")
        )
        return materialize_with_cleanup(
            skew_join(anchors, repeated_anchors, ["anchor"])
            .groupBy(*ROW_KEY_COLUMNS)
            .agg(
                expr("sort_array(collect_set(struct(start, windows, home))) AS wanted")
            )
        )


def _deduplicate_passages(passages: DataFrame, config: AnchorConfig) -> DataFrame:
    """Return one row per distinct passage, with its content hash as the row key."""
    first_occurrence = F.min(struct("origin_id", "origin_start"))
    return (
        passages.groupBy(
            *_PASSAGE_KEY_COLUMNS, "home", config.size(col("windows")).alias("size")
        )
        .agg(
            first("content").alias("content"),
            F.sum("copies").alias("copies"),
            first_occurrence["origin_id"].alias("origin_id"),
            first_occurrence["origin_start"].alias("origin_start"),
        )
        .withColumnsRenamed(dict(zip(_PASSAGE_KEY_COLUMNS, ROW_KEY_COLUMNS)))
    )


def _merge_adjacent_runs(matches: DataFrame) -> DataFrame:
    """Merge runs contiguous in both text and source, to limit fan-out in the join to copies."""
    shift = (col("source_start") - col("start")).alias("shift")
    running_total = F.sum("windows").over(
        Window.partitionBy(*ROW_KEY_COLUMNS, "source_id", "shift").orderBy("start")
    )
    return (
        matches.select("*", shift)
        .withColumn("skipped", col("start") + col("windows") - running_total)
        .groupBy(*ROW_KEY_COLUMNS, "source_id", "shift", "skipped")
        .agg(F.min("start").alias("start"), F.sum("windows").alias("windows"))
        .selectExpr(
            *ROW_KEY_COLUMNS,
            "start",
            "windows",
            "source_id",
            "start + shift AS source_start",
        )
    )


class SharedPassages(ExitStack):
    """Candidate passages covering every window that may occur more than once in the input.

    ``distinct`` has one row per passage, with its ``content``, ``size``, bucket (``home``), number
    of ``copies`` in the corpus, and first occurrence (``origin_id``, ``origin_start``). The ``size``
    attribute is their total token count. Materialized files are deleted when the context exits.
    """

    def __init__(self, texts: DataFrame, config: AnchorConfig):
        super().__init__()
        with _find_candidate_windows(texts, config) as candidates:
            candidate_texts = texts.join(candidates.frame, list(ROW_KEY_COLUMNS))
            with on_local_disks(
                candidate_texts.mapInArrow(config.passages, _PASSAGE_SCHEMA)
            ) as passages:
                occurrences = passages.select(
                    *ROW_KEY_COLUMNS, *_PASSAGE_KEY_COLUMNS, "start"
                )
                self._copies = self.enter_context(
                    materialize_with_cleanup(occurrences)
                ).frame
                self.distinct = self.enter_context(
                    materialize_with_cleanup(_deduplicate_passages(passages, config))
                ).frame

        bucket_sizes = self.distinct.groupBy("home").agg(F.sum("size").alias("load"))
        self._loads = self.enter_context(
            materialize_with_cleanup(
                bucket_sizes, total=F.sum("load"), largest=F.max("load")
            )
        )
        self._anchoring = config
        self.size: int = self._loads.metrics["total"] or 0

    @classmethod
    def of(cls, docs: DataFrame, config: AnchorConfig) -> Self:
        """Extract the candidate passages from a corpus."""
        texts = docs.select(*row_key(), text_bytes().alias("content"))
        origin_exprs = "1L AS copies", "text_id AS origin_id", "0L AS origin_start"
        return cls(texts.selectExpr("*", *origin_exprs), config)

    def search(
        self,
        match_fn: Callable[[pa.RecordBatch], dict[str, np.ndarray]],
        shard_limit: int,
    ) -> DataFrame:
        """Apply ``match_fn`` to shards of whole buckets and join its matches back to every copy.

        ``match_fn`` receives rows of ``distinct`` and returns runs of windows: the ``passage`` row
        index, the ``start`` offset within it, the number of ``windows``, and optionally the first
        occurrence (``source_id``, ``source_start``). The result has those runs keyed by text.
        Buckets with more than ``shard_limit`` tokens are split recursively.
        """

        def search_shards(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard in _rebatch_into_shards(
                batches, max(1, shard_limit // _SHARDS_PER_LIMIT)
            ):
                matches = match_fn(shard)
                passage_idx = matches.pop("passage")
                for name in _SOURCE_COLUMNS:
                    matches.setdefault(name, pa.nulls(len(passage_idx), pa.int64()))
                yield pa.record_batch(
                    {name: shard[name].take(passage_idx) for name in ROW_KEY_COLUMNS}
                    | matches
                )

        def search_buckets(passages: DataFrame) -> DataFrame:
            partitioned = passages.repartition("home").sortWithinPartitions("home")
            return partitioned.mapInArrow(search_shards, _MATCH_SCHEMA)

        if (
            self._anchoring.home_per_anchor
            or (self._loads.metrics["largest"] or 0) <= shard_limit
        ):
            matches = search_buckets(self.distinct)
        else:
            oversized = self.enter_context(
                materialize_with_cleanup(
                    self._loads.frame.filter(f"load > {shard_limit}")
                )
            )
            texts = self.distinct.join(oversized.lookup, "home", "left_semi").drop(
                "home", "size"
            )
            subpassages = self.enter_context(
                SharedPassages(texts, self._anchoring.finer())
            )
            matches = search_buckets(
                self.distinct.join(oversized.lookup, "home", "left_anti")
            )
            matches = matches.unionByName(
                _merge_adjacent_runs(subpassages.search(match_fn, shard_limit))
            )

        matches = matches.withColumnsRenamed(
            dict(zip(ROW_KEY_COLUMNS, _PASSAGE_KEY_COLUMNS)) | {"start": "offset"}
        )
        matches_by_copy = self._copies.join(matches, list(_PASSAGE_KEY_COLUMNS))
        return matches_by_copy.selectExpr(
            *ROW_KEY_COLUMNS, "start + offset AS start", "windows", *_SOURCE_COLUMNS
        )


def with_removed_spans(
    docs: DataFrame, matches: DataFrame, config: AnchorConfig
) -> DataFrame:
    """Add ``removed_spans``: the maximal spans covered by the runs of windows in ``matches``."""
    run = struct("start", (col("start") + config.size(col("windows"))).alias("stop"))
    spans = expr(
        """zip_with(
            filter(runs, (run, i) -> i = 0 OR run.start > get(runs, i - 1).stop),
            filter(runs, (run, i) -> i + 1 = size(runs) OR get(runs, i + 1).start > run.stop),
            (opening, closing) -> struct(opening.start AS start, closing.stop AS stop))"""
    )
    runs_by_text = matches.groupBy(*ROW_KEY_COLUMNS).agg(
        sort_array(collect_set(run)).alias("runs")
    )
    docs_with_spans = join_on_row_key(
        docs,
        materialize_with_cleanup(
            runs_by_text.select(*ROW_KEY_COLUMNS, spans.alias("removed_spans"))
        ).frame,
    )
    return docs_with_spans.withColumn(
        "removed_spans", coalesce("removed_spans", array().cast(SPANS_TYPE))
    )


def remove_spans(token_cls: type[WordTokens] | type[ByteTokens]) -> Column:
    """Build a column expression that removes ``removed_spans`` from ``text``.

    Returns a struct of the bytes ``kept`` and two token counts: original ``size`` and ``removed``.
    """

    def strip_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        tokens = token_cls.of(texts)
        span_counts = spans.value_lengths().to_numpy()
        text_idx = np.repeat(np.arange(len(texts)), span_counts)
        start, stop = (
            field.to_numpy() + tokens.bounds[text_idx]
            for field in spans.flatten().flatten()
        )
        begins, ends = tokens.extent(start, stop)
        keep_mask = np.ones(len(tokens.data), bool)
        for begin, end in zip(begins, ends):
            keep_mask[begin:end] = False

        def cumsum_at_text_bounds(span_lengths: np.ndarray) -> np.ndarray:
            return np.r_[0, np.cumsum(span_lengths)][np.r_[0, np.cumsum(span_counts)]]

        offsets = (tokens.offsets - cumsum_at_text_bounds(ends - begins)).astype(
            np.int32
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(tokens.data[keep_mask])]
        kept_bytes = pa.Array.from_buffers(pa.binary(), len(texts), buffers)
        token_counts = [
            np.diff(tokens.bounds),
            np.diff(cumsum_at_text_bounds(stop - start)),
        ]
        return pa.StructArray.from_arrays(
            [kept_bytes, *token_counts], ["kept", "size", "removed"]
        )

    return_type = "kept binary, size bigint, removed bigint"
    return make_text_udf(strip_spans, return_type)(text_bytes(), "removed_spans")
