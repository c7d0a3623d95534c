"""Pack token IDs into fixed-length sequences, stored as matrices that a trainer can load.

Documents are split only when they exceed the sequence length. Chunks are packed using best-fit
decreasing, with a segment tree over the remaining capacities (Ding et al., "Fewer Truncations
Improve Language Modeling", 2024). They are randomly assigned to shards of bounded size, and each
shard is packed independently.
"""

import zipfile
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from tiktoken import Encoding
from xxhash import xxh3_64_intdigest

from shoptrail.llm.arrays import flatten_to_bytes, split_batches
from shoptrail.llm.documents import eager_shuffle_cleanup, valid_utf8_text
from shoptrail.llm.shared_files import (
    create_output_folder,
    create_file,
    list_files,
    open_file,
)
from shoptrail.llm.vocabulary import Vocabulary
from shoptrail.sources import files

SEQUENCE_LENGTH = 2048
SHARD_TOKENS = 1 << 23
NULL_DOC_ID = -(1 << 63)

_MANIFEST = "manifest"
_MANIFEST_SCHEMA = (
    "shard string, sequences bigint, segments bigint, tokens bigint, padding bigint"
)
_CHUNK_SCHEMA = "place bigint, doc_id bigint, doc_offset bigint, ids binary"
_SEQUENCE_SCHEMA = (
    "shard string, sequence bigint, input_ids array<int>, position_ids array<int>, "
    "cu_seqlens array<int>, doc_ids array<bigint>, doc_offsets array<bigint>"
)
_TOKENS_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class _SequenceLayout:
    """The sequence length and the EOS token ID, which ends documents and pads sequences."""

    length: int
    end_id: int

    @property
    def id_type(self) -> np.dtype:
        return np.dtype("<u2" if self.end_id < 1 << 16 else "<u4")


class _CapacitySegmentTree:
    """An index of bins by remaining capacity. Each node stores the maximum in its subtree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._bins = defaultdict(list)

    def add(self, bin_id: int, remaining: int) -> None:
        self._bins[remaining].append(bin_id)
        self._set(remaining, remaining)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for ``size``, if any, and return its ID and remaining capacity."""
        tree, node = self._tree, 1
        if tree[node] < size:
            return None
        while node < self._leaves:
            node = 2 * node + (tree[2 * node] < size)
        remaining = tree[node]
        bin_id = self._bins[remaining].pop()
        if not self._bins[remaining]:
            self._set(remaining, 0)
        return bin_id, remaining

    def _set(self, remaining: int, value: int) -> None:
        tree, node = self._tree, self._leaves + remaining
        while node and tree[node] != value:
            tree[node] = value
            value = max(value, tree[node ^ 1])
            node //= 2


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack items into bins and return the item indices in each bin.

    Sizes must be between 1 and ``capacity``. Items of equal size keep their input order.
    """
    tree = _CapacitySegmentTree(capacity)
    bins = defaultdict(list)
    for item in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        bin_id, remaining = tree.take_tightest(sizes[item]) or (len(bins), capacity)
        bins[bin_id].append(item)
        tree.add(bin_id, remaining - sizes[item])
    return list(bins.values())


def _encode(encoding: Encoding, text: str) -> np.ndarray:
    """Encode text as token IDs, recursively splitting it in half on failure.

    The tokenizer regex fails on a million consecutive spaces. Splitting loses no text.
    """
    try:
        return encoding.encode_to_numpy(text, disallowed_special=())
    except ValueError:
        if not (mid := len(text) // 2):
            raise
        return np.concatenate(
            [_encode(encoding, text[:mid]), _encode(encoding, text[mid:])]
        )


def _tokenize_and_chunk(
    batches: Iterable[pa.RecordBatch],
    ranks: Broadcast,
    pattern: str,
    layout: _SequenceLayout,
    seed: int,
) -> Iterator[pa.RecordBatch]:
    """Tokenize documents, chunk them to the sequence length, and give each chunk a shuffle key."""
    # Input text never produces the EOS token, but with no special tokens registered the encoder
    # checks for one at every byte.
    special_tokens = {"<|endoftext|>": layout.end_id}
    encoding = Encoding(
        "", pat_str=pattern, mergeable_ranks=ranks.value, special_tokens=special_tokens
    )
    occurrences = Counter()
    for docs in split_batches(batches, "text"):
        rows = []
        for doc_id, text in zip(docs["doc_id"].to_pylist(), docs["text"].to_pylist()):
            ids = np.append(_encode(encoding, text), layout.end_id).astype(
                layout.id_type
            )
            # Salt duplicate rows with their occurrence number so they distribute like other rows.
            row_hash = xxh3_64_intdigest(ids, doc_id)
            occurrences[row_hash] += 1
            for offset in range(0, len(ids), layout.length):
                shuffle_key = xxh3_64_intdigest(
                    b"%d %d %d" % (row_hash, occurrences[row_hash], offset), seed
                )
                chunk = ids[offset : offset + layout.length].tobytes()
                rows.append((shuffle_key >> 1, doc_id, offset, chunk))
        yield pa.record_batch(
            list(zip(*rows)), names=["place", "doc_id", "doc_offset", "ids"]
        )


def _rebatch_by_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch chunks in order, up to ``max_bytes`` of IDs each, regardless of input batching."""
    pending = []
    for batch in batches:
        buffer = pa.concat_batches([*pending, batch])
        while (
            cutoff := flatten_to_bytes(buffer["ids"])[1].searchsorted(
                max_bytes, "right"
            )
        ) <= len(buffer):
            yield buffer[: cutoff - 1]
            buffer = buffer[cutoff - 1 :]
        pending = [buffer]
    yield from pending


def _pack_sequences(
    chunks: pa.RecordBatch, layout: _SequenceLayout
) -> dict[str, np.ndarray]:
    data, offsets = flatten_to_bytes(chunks["ids"])
    ids, offsets = data.view(layout.id_type), offsets // layout.id_type.itemsize
    bins = best_fit_decreasing(np.diff(offsets).tolist(), layout.length)

    positions = np.arange(layout.length, dtype=np.min_scalar_type(layout.length))
    input_ids = np.full((len(bins), layout.length), layout.end_id, layout.id_type)
    position_ids = np.zeros(input_ids.shape, positions.dtype)
    segment_ends = []
    for row, chunk_indices in enumerate(bins):
        stop = 0
        for chunk in (ids[offsets[i] : offsets[i + 1]] for i in chunk_indices):
            start, stop = stop, stop + len(chunk)
            input_ids[row, start:stop] = chunk
            position_ids[row, start:stop] = positions[: len(chunk)]
            segment_ends.append(stop)
    order = np.concatenate(bins)
    return {
        "input_ids": input_ids,
        "position_ids": position_ids,
        "row_segments": np.cumsum([0, *map(len, bins)], dtype=np.int32),
        "cu_seqlens": np.array(segment_ends, np.int32),
        "doc_ids": chunks["doc_id"].to_numpy()[order],
        "doc_offsets": chunks["doc_offset"].to_numpy()[order],
    }


def _write_shards(
    batches: Iterable[pa.RecordBatch],
    folder: str,
    layout: _SequenceLayout,
    shard_tokens: int,
) -> Iterator[pa.RecordBatch]:
    for index, chunks in enumerate(
        _rebatch_by_size(batches, shard_tokens * layout.id_type.itemsize)
    ):
        shard = f"shard-{TaskContext.get().partitionId():05d}-{index:05d}"
        arrays = _pack_sequences(chunks, layout)
        with (
            create_file(f"{folder}/{shard}.npz") as stream,
            zipfile.ZipFile(stream, "w", compresslevel=1) as archive,
        ):
            for name, array in arrays.items():
                # Position IDs compress very well; token IDs are barely worth the CPU time.
                compress = name == "position_ids"
                archive.compression = (
                    zipfile.ZIP_DEFLATED if compress else zipfile.ZIP_STORED
                )
                with archive.open(f"{name}.npy", "w", force_zip64=True) as member:
                    np.save(member, array)
        num_tokens = len(flatten_to_bytes(chunks["ids"])[0]) // layout.id_type.itemsize
        counts = (
            len(arrays["input_ids"]),
            len(chunks),
            num_tokens,
            arrays["input_ids"].size - num_tokens,
        )
        names = ["shard", "sequences", "segments", "tokens", "padding"]
        yield pa.record_batch([[value] for value in (shard, *counts)], names=names)


def write_packed_shards(
    docs: DataFrame,
    vocabulary: Vocabulary,
    folder: str,
    sequence_length: int = SEQUENCE_LENGTH,
    shard_tokens: int = SHARD_TOKENS,
    seed: int = 0,
    shuffle: bool = True,
) -> DataFrame:
    """Tokenize and pack all documents into ``.npz`` files in a new folder and return the manifest.

    An EOS token is appended to each document, and no tokens are dropped. Each file holds at most
    ``shard_tokens`` tokens, excluding padding, in these arrays:

    - ``input_ids``, ``position_ids``: one row per sequence. Positions reset to 0 for each segment.
      Padding uses the EOS token and position 0.
    - ``cu_seqlens``, ``doc_ids``, ``doc_offsets``: each segment's end offset within its row, its
      document ID, and its token offset within that document.
    - ``row_segments``: row r contains segments [``row_segments[r]``, ``row_segments[r + 1]``).

    The manifest is written last and marks the folder as complete. The output depends only on the
    input rows, how they are read, ``seed`` and ``spark.sql.shuffle.partitions``. If documents are
    already stored in training order, disable ``shuffle`` to pack them in their input partitions.

    A null or empty text produces only an EOS token. Long texts are split into segments, all but the
    last filling a row. Equal-length chunks keep their seeded order. Duplicate rows are packed once
    per occurrence. Null IDs are stored as :data:`NULL_DOC_ID`. Other columns are not read. An empty
    DataFrame produces an empty manifest and no shards.
    """
    if not 1 <= sequence_length <= shard_tokens:
        raise ValueError(
            "a sequence needs at least one token, and must fit into a shard"
        )
    spark = docs.sparkSession
    layout = _SequenceLayout(sequence_length, vocabulary.end_id)
    folder = create_output_folder(spark, folder)
    ranks = spark.sparkContext.broadcast(vocabulary.ranks)
    tokenize = partial(
        _tokenize_and_chunk,
        ranks=ranks,
        pattern=vocabulary.pattern,
        layout=layout,
        seed=seed,
    )
    write = partial(
        _write_shards, folder=folder, layout=layout, shard_tokens=shard_tokens
    )
    doc_id = coalesce(col("doc_id").cast("bigint"), lit(NULL_DOC_ID))
    texts_df = docs.select(doc_id.alias("doc_id"), valid_utf8_text().alias("text"))
    chunks_df = texts_df.mapInArrow(tokenize, _CHUNK_SCHEMA)
    if shuffle:
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        chunks_df = chunks_df.repartition(num_partitions, "place").sortWithinPartitions(
            "place"
        )
    with eager_shuffle_cleanup(spark):
        chunks_df.mapInArrow(write, _MANIFEST_SCHEMA).write.parquet(
            f"{folder}/{_MANIFEST}"
        )
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/{_MANIFEST}")


def _read_sequence_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        with open_file(path) as stream, np.load(stream) as archive:
            arrays = dict(archive)
        num_rows, length = arrays["input_ids"].shape
        bounds = arrays["row_segments"]
        doc_ids = arrays["doc_ids"]
        cu_seqlens = np.insert(arrays["cu_seqlens"], bounds[:-1], 0)
        segments = {
            "cu_seqlens": pa.ListArray.from_arrays(
                bounds + np.arange(num_rows + 1), cu_seqlens
            ),
            "doc_ids": pa.ListArray.from_arrays(
                bounds, pa.array(doc_ids, mask=doc_ids == NULL_DOC_ID)
            ),
            "doc_offsets": pa.ListArray.from_arrays(bounds, arrays["doc_offsets"]),
        }
        shard = path.rpartition("/")[2].removesuffix(".npz")
        batch_size = _TOKENS_PER_BATCH // length + 1
        for rows in np.split(
            np.arange(num_rows), range(batch_size, num_rows, batch_size)
        ):
            columns = {"shard": [shard] * len(rows), "sequence": rows}
            for name in ("input_ids", "position_ids"):
                values = arrays[name][rows].ravel().astype(np.int32)
                columns[name] = pa.ListArray.from_arrays(
                    np.arange(len(rows) + 1) * length, values
                )
            yield pa.record_batch(
                columns | {name: v.take(rows) for name, v in segments.items()}
            )


def read_packed_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read the shards written by :func:`write_packed_shards`, returning one row per sequence.

    Each row has its ``shard``, its index within the shard (``sequence``), and its slice of each
    array. ``cu_seqlens`` gets a leading 0, as attention kernels expect. Raises
    ``FileNotFoundError`` if the folder is incomplete.
    """
    if not files.count_glob_matches(spark, f"{folder}/{_MANIFEST}/*.parquet"):
        raise FileNotFoundError(f"{folder} holds no complete set of shards")
    return list_files(spark, folder, "*.npz").mapInArrow(
        _read_sequence_batches, _SEQUENCE_SCHEMA
    )
