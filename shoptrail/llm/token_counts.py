"""Count byte-pair encoding (BPE) tokens without materializing them."""

import re
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from heapq import heapify, heappop, heappush
from operator import add

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from shoptrail.llm.documents import valid_utf8_text
from shoptrail.llm.shared_files import read_small_file
from shoptrail.llm.vocabulary import Vocabulary

_SPACE_MARKER = "▁"
_WORD_PATTERN = re.compile(f"{_SPACE_MARKER}*+[^{_SPACE_MARKER}]+|{_SPACE_MARKER}+")
_CACHE_MAX_ENTRIES = 1 << 19
_CACHE_MAX_KEY_LENGTH = 64
_PROBE_PIECES = 4000


class _BoundedCache(dict):
    """Memoizes a function for short string keys. The cache is cleared when full."""

    def __init__(self, compute: Callable[[str], int]):
        self._compute = compute

    def __missing__(self, key: str) -> int:
        value = self._compute(key)
        if len(self) >= _CACHE_MAX_ENTRIES:
            self.clear()
        if len(key) <= _CACHE_MAX_KEY_LENGTH:
            self[key] = value
        return value


def count_bpe_tokens[Run: (str, bytes)](run: Run, ranks: Mapping[Run, float]) -> int:
    """Count tokens by repeatedly merging the lowest-ranked adjacent pair, leftmost first.

    Returns the number of initial symbols (characters or bytes) minus the number of merges. Symbols
    form a doubly linked list indexed by start position. A heap entry is stale once either of its
    symbols has been merged.
    """
    get_rank, size = ranks.get, len(run)
    prev_pos = list(range(-1, size))
    next_pos = list(range(1, size + 2))
    heap = [
        (rank, left, left + 1, left + 2)
        for left in range(size - 1)
        if (rank := get_rank(run[left : left + 2])) is not None
    ]
    heapify(heap)
    num_merges = 0
    while heap:
        _, left, right, stop = heappop(heap)
        if next_pos[left] != right or next_pos[right] != stop:
            continue
        num_merges += 1
        next_pos[left], next_pos[right], prev_pos[stop] = stop, -1, left
        if left and (rank := get_rank(run[prev_pos[left] : stop])) is not None:
            heappush(heap, (rank, prev_pos[left], left, stop))
        if stop < size and (rank := get_rank(run[left : next_pos[stop]])) is not None:
            heappush(heap, (rank, left, stop, next_pos[stop]))
    return size - num_merges


class ByteLevelTokenCounter:
    """Counts tokens using a byte-level BPE vocabulary."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str):
        self._split = regex.compile(pattern).findall
        self._of_word = _BoundedCache(
            lambda word: count_bpe_tokens(word.encode(), ranks)
        )

    def count(self, text: str) -> int:
        """Return the number of tokens in ``text``, excluding the EOS token."""
        return sum(map(self._of_word.__getitem__, self._split(text)))


def _count_run_tokens(run: str, ranks: Mapping[str, float]) -> int:
    """Count a run's tokens. An unknown character is always its own run and uses byte fallback."""
    if len(run) == 1:
        return 1 if run in ranks else len(run.encode())
    return count_bpe_tokens(run, ranks)


def _count_word_tokens(word: str, neighbours: set[str], of_run: _BoundedCache) -> int:
    """Count a word's tokens, splitting at bigrams that occur in no piece and so cannot merge."""
    num_tokens, start = 0, 0
    for stop, bigram in enumerate(map(add, word, word[1:]), 1):
        if bigram not in neighbours:
            num_tokens = num_tokens + of_run[word[start:stop]]
            start = stop
    return num_tokens + of_run[word[start:]]


class SentencePieceTokenCounter:
    """Counts SentencePiece tokens, using the library only to load the model and normalize text."""

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        ranks = {
            processor.id_to_piece(piece_id): -processor.get_score(piece_id)
            for piece_id in range(len(processor))
            if not any(is_special(piece_id) for is_special in special_checks)
        }
        bigrams = {bigram for piece in ranks for bigram in map(add, piece, piece[1:])}
        has_multiword_pieces = any(
            bigram[0] != _SPACE_MARKER == bigram[1] for bigram in bigrams
        )
        run_cache = _BoundedCache(partial(_count_run_tokens, ranks=ranks))
        self._normalize = processor.normalize
        self._split = (
            re.compile(".+", re.DOTALL).findall
            if has_multiword_pieces
            else _WORD_PATTERN.findall
        )
        self._of_word = _BoundedCache(
            partial(_count_word_tokens, neighbours=bigrams, of_run=run_cache)
        )

    def count(self, text: str) -> int:
        """Return the number of tokens in ``text``, excluding BOS and EOS tokens."""
        return sum(map(self._of_word.__getitem__, self._split(self._normalize(text))))


def _validate_bpe_model(model: bytes) -> None:
    """Raise ``ValueError`` if a sample text shows the model is not plain BPE with byte fallback."""
    processor = SentencePieceProcessor(model_proto=model)
    pieces = processor.id_to_piece(list(range(min(len(processor), _PROBE_PIECES))))
    sample_text = "".join(pieces).replace(_SPACE_MARKER, " ") + "\U0010fffd"
    if SentencePieceTokenCounter(model).count(sample_text) != len(
        processor.encode(sample_text)
    ):
        raise ValueError(
            "only plain byte-pair models with byte fallback can be counted"
        )


def token_count(spark: SparkSession, path: str) -> Column:
    """Return the token count of ``text``, using a SentencePiece ``.model`` or ``.tiktoken`` file.

    BOS and EOS tokens are not counted, and special token strings are treated as ordinary text.
    The vocabulary has a fixed size and is broadcast.
    """
    if path.endswith(".tiktoken"):
        vocabulary = Vocabulary.load(spark, path)
        counter_factory, model = (
            partial(ByteLevelTokenCounter, pattern=vocabulary.pattern),
            vocabulary.ranks,
        )
    else:
        counter_factory, model = SentencePieceTokenCounter, read_small_file(spark, path)
        _validate_bpe_model(model)
    broadcast_model = spark.sparkContext.broadcast(model)

    def count_batch_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = counter_factory(broadcast_model.value)
        for texts in batches:
            yield pa.array([counter.count(text.as_py()) for text in texts], pa.int64())

    return arrow_udf(count_batch_tokens, "bigint")(valid_utf8_text())


def count_tokens(docs: DataFrame, path: str) -> DataFrame:
    """Add ``n_tokens`` using :func:`token_count` and the vocabulary at ``path``, without a shuffle.

    Null and empty texts have 0 tokens, and long texts are not truncated. Pairs of equal rank are
    merged leftmost first. Ids are not read, and duplicate rows get the same count. An existing
    ``n_tokens`` column is overwritten. Empty input produces empty output.
    """
    return docs.withColumn("n_tokens", token_count(docs.sparkSession, path))
