"""Byte-level byte-pair encoding (BPE) vocabularies in the ``.tiktoken`` format."""

import base64
from dataclasses import dataclass
from typing import Self

from pyspark.sql import SparkSession

from shoptrail.llm.shared_files import read_small_file

# The usual pre-tokenization pattern for byte-level BPE. The alternatives are grouped so that only
# whitespace needs the slow backtracking matcher.
SPLIT_PATTERN = r"""(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"""


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary. The id after the highest rank is the EOS and padding token."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(cls, spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN) -> Self:
        """Load a ``.tiktoken`` file, which has one base64-encoded token and its rank per line."""
        lines = map(bytes.split, read_small_file(spark, path).splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    @property
    def end_id(self) -> int:
        """The EOS token id appended to each document."""
        return max(self.ranks.values()) + 1
