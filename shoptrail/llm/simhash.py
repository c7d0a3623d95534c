"""Near-duplicate document detection using SimHash fingerprints (Charikar, 2002)."""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lower, lpad, struct
from xxhash import xxh64_intdigest

from shoptrail.llm.documents import (
    ROW_KEY_COLUMNS,
    select_by_row_key,
    row_key,
    materialize_with_cleanup,
    text_bytes,
    make_text_udf,
)
from shoptrail.llm.hamming import BITS, find_hamming_links
from shoptrail.operators.graphs import find_component_roots
from shoptrail.operators.skew import skew_join

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_SEED = 42
_SHINGLES_PER_CHUNK = (1 << 16) - 1


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    """Return the SimHash of a text: the bits set in more than half of its shingle hashes."""
    words = text.lower().split()
    shifted = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
    bit_counts = np.zeros(BITS, np.int64)
    for offset in range(0, len(hashes), _SHINGLES_PER_CHUNK):
        bits = np.unpackbits(
            hashes[offset : offset + _SHINGLES_PER_CHUNK].view(np.uint8)
        )
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _compute_simhash_batch(texts: pa.Array, shingle_words: int) -> pa.Array:
    packed = b"".join(
        _compute_simhash(text, shingle_words) for text in texts.to_pylist()
    )
    return pa.array(np.frombuffer(packed, np.int64))


def _with_component_roots(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key, ``doc_id``, SimHash ``code`` and component ``root`` (lowest code)."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    simhash_udf = make_text_udf(
        partial(_compute_simhash_batch, shingle_words=shingle_words), "bigint"
    )
    fingerprints = materialize_with_cleanup(
        docs.select(*row_key(), "doc_id", simhash_udf(text_bytes()).alias("code"))
    ).frame
    with materialize_with_cleanup(
        fingerprints.select("code").distinct()
    ) as distinct_codes:
        roots = find_component_roots(find_hamming_links(distinct_codes, max_distance))
    with_roots = fingerprints.join(
        roots.withColumnRenamed("node", "code"), "code", "left"
    )
    return with_roots.withColumn("root", coalesce("root", "code"))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (hexadecimal) and ``component_id`` for each document.

    The fingerprint is the bitwise majority of the XXH64 hashes of all word shingles, after ASCII
    lowercasing. Fingerprints within Hamming distance ``max_distance`` are linked, and
    ``component_id`` is the smallest id in the connected component. Fingerprints are deduplicated
    before the search.

    A text shorter than a shingle forms one shingle, and long texts are not truncated. Null and
    empty texts have fingerprint zero and are linked like any other. Tied bits are 0. Duplicate rows
    are preserved. ``component_id`` is null only if all ids in the component are null. No other
    columns are read or returned. Empty input produces empty output.
    """
    members = _with_component_roots(docs, shingle_words, max_distance)
    component_ids = members.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    fingerprint = lpad(lower(F.hex("code")), BITS // 4, "0").alias("fingerprint")
    return skew_join(members, component_ids, ["root"]).select(
        "doc_id", fingerprint, "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each group from :func:`find_near_duplicate_groups`.

    Exactly one row per group is kept, with all its columns, even if ids or rows are duplicated.
    """
    members = _with_component_roots(docs, shingle_words, max_distance)
    representatives = members.groupBy("root").agg(
        F.min(struct(*ROW_KEY_COLUMNS)).alias("first")
    )
    return select_by_row_key(docs, representatives.select("first.*"))
