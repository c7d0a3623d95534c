"""Evaluate document quality against per-language character and word distributions.

Only built-in column expressions are used. Documents are evaluated in their input partitions; only
the counts used to build the reference distributions are shuffled.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_max,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    explode,
    expr,
    first,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    log2,
    octet_length,
    pmod,
    posexplode_outer,
    regexp_replace,
    replace,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from shoptrail.llm.documents import (
    WORD_PATTERN,
    make_temp_column_names,
    materialize_with_cleanup,
    text_or_empty,
    split_words,
)
from shoptrail.operators.skew import top_n_per_key

# Non-uppercase letters and combining marks. Together with spaces, these make up most prose.
_LETTERS = r"a-z\p{Ll}\p{Lo}\p{Lm}\p{M}"
# Less frequent character classes: uppercase letters, digits, other whitespace and sentence
# punctuation. All remaining characters form one more class.
_RARE_CLASSES = (
    r"\p{Lu}\p{Lt}",
    r"\p{N}",
    r"\s\p{Z}",
    r".,;:?'\"()\p{Pd}\p{Pi}\p{Pf}。、，",
)
_CLASS_COUNT = len(_RARE_CLASSES) + 3
_SYMBOLS = r"#*$%&|<>"
_REPEAT_WINDOW = 5
_START_BITS = 31
_RATIO_DECIMALS = 3
# References are medians across this many hash buckets. Duplicate texts share a bucket.
_NUM_BUCKETS = 5


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds that a document must meet.

    Both ``max_*_distance`` values are Jensen-Shannon distances between 0 and 1. Short texts deviate
    from their language's reference through sampling noise, so the thresholds are relaxed by
    ``noise_allowance`` times the expected divergence for the word count. A distance check is
    skipped when the sample size is below its ``min_tested_*`` value.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_char_distance: float = 0.2
    max_word_distance: float = 0.2
    noise_allowance: float = 2.0
    min_tested_chars: int = 200
    min_tested_words: int = 50


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would recompute it in a lambda."""
    return transform(array(value), lambda x: func(x))[0]


def _array_sum(values: Column, zero: float = 0) -> Column:
    return aggregate(values, lit(zero), lambda acc, x: acc + x)


def _count_chars(char_class: str, text: Column) -> Column:
    return length(regexp_replace(text, f"[^{char_class}]+", ""))


def _to_distribution(counts: Column, total: Column) -> Column:
    """Normalize ``counts`` by ``total`` and append the remaining proportion."""

    def normalize(size: Column) -> Column:
        all_counts = _let(
            counts, lambda known: concat(known, array(size - _array_sum(known)))
        )
        return transform(all_counts, lambda count: try_divide(count, size))

    return _let(total, normalize)


def _extract_rare_chars(text: Column) -> Column:
    """Remove non-uppercase letters and spaces.

    ASCII is removed first because a character range is much faster than a Unicode category.
    """
    return regexp_replace(regexp_replace(text, "[a-z ]+", ""), f"[{_LETTERS}]+", "")


def _count_char_classes(text: Column, rare_chars: Column) -> Column:
    """Count spaces, non-uppercase letters, and the characters in each rare class."""
    num_spaces = octet_length(text) - octet_length(replace(text, lit(" ")))
    common_counts = _let(
        num_spaces, lambda n: array(n, length(text) - n - length(rare_chars))
    )
    return concat(
        common_counts,
        array(*(_count_chars(char_class, rare_chars) for char_class in _RARE_CLASSES)),
    )


def _word_distribution(words: Column, common_words: Column) -> Column:
    def filter_by_length(limit: Column) -> Column:
        return F.filter(words, lambda word: octet_length(word) <= limit)

    def count_matches(candidates: Column) -> Column:
        return transform(
            common_words,
            lambda word: F.size(candidates) - F.size(array_remove(candidates, word)),
        )

    max_bytes = array_max(transform(common_words, lambda word: octet_length(word)))
    return _to_distribution(
        _let(_let(max_bytes, filter_by_length), count_matches), F.size(words)
    )


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Return the square root of the Jensen-Shannon divergence in bits. Each array must sum to 1."""

    def kl_term(p: Column, q: Column) -> Column:
        return when(p > 0, p * log2(2 * p / (p + q))).when(p == 0, 0.0)

    terms = zip_with(left, right, lambda p, q: kl_term(p, q) + kl_term(q, p))
    return sqrt(F.abs(_array_sum(terms, 0.0)) / 2)


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return _let(
        lines, lambda non_blank: F.size(non_blank) - F.size(array_distinct(non_blank))
    )


def _find_duplicates_by_key(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return all values with a duplicate ``key``. Values must sort by their key first."""

    def filter_duplicates(sorted_values: Column) -> Column:
        def is_duplicate(value: Column, i: Column) -> Column:
            return key(value).isin(
                key(get(sorted_values, i - 1)), key(get(sorted_values, i + 1))
            )

        return F.filter(sorted_values, is_duplicate)

    return _let(sort_array(values), filter_duplicates)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once.

    N-grams are hashed first, since most texts have no duplicate hashes. Otherwise, each n-gram is
    packed into one integer (hash in the high bits, start index in the low bits), and those with
    duplicate hashes are compared word by word.
    """

    def get_ngram(values: Column, start: Column) -> list[Column]:
        return [values[start + offset] for offset in range(_REPEAT_WINDOW)]

    def hash_ngrams(word_hashes: Column) -> Column:
        starts = sequence(lit(0), F.size(word_hashes) - _REPEAT_WINDOW)
        return transform(starts, lambda start: xxhash64(*get_ngram(word_hashes, start)))

    def to_ngram_struct(start: Column) -> Column:
        ngram_text = concat_ws(" ", *get_ngram(words, start))
        return struct(ngram_text.alias("words"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        width = lit(_REPEAT_WINDOW)
        return _array_sum(
            transform(starts, lambda start, i: least(width, start - get(starts, i - 1)))
        )

    def count_repeated(hashes: Column) -> Column:
        packed_keys = transform(
            hashes, lambda value, start: shiftleft(value, _START_BITS) + start
        )
        candidates = transform(
            _find_duplicates_by_key(
                packed_keys, lambda key: shiftright(key, _START_BITS)
            ),
            lambda key: _let(
                key.bitwiseAND((1 << _START_BITS) - 1).cast("int"), to_ngram_struct
            ),
        )
        starts = sort_array(
            _find_duplicates_by_key(candidates, lambda ngram: ngram["words"])["start"]
        )
        has_duplicates = F.size(array_distinct(hashes)) < F.size(hashes)
        return when(has_duplicates, _let(starts, count_covered_words)).otherwise(0)

    hashes = _let(transform(words, lambda word: xxhash64(word)), hash_ngrams)
    return when(F.size(words) > _REPEAT_WINDOW, _let(hashes, count_repeated)).otherwise(
        0
    )


def _compute_metrics(text: Column, reference: Column) -> Column:
    def build_metrics(
        words: Column, rare_chars: Column, class_counts: Column
    ) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": length(text)
            - class_counts[0]
            - _count_chars(r"\s", rare_chars),
            "n_symbols": _count_chars(_SYMBOLS, rare_chars),
            "n_dup_lines": _count_duplicate_lines(text),
            "n_repeat_words": _count_repeated_words(words),
        }
        word_shares = _word_distribution(words, reference["common_words"])
        distributions = {
            "char_distance": (
                _to_distribution(class_counts, length(text)),
                reference["class_shares"],
            ),
            "word_distance": (word_shares, reference["word_shares"]),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items()),
            *(
                jensen_shannon_distance(*pair).alias(name)
                for name, pair in distributions.items()
            ),
        )

    def bind_class_counts(words: Column, rare_chars: Column) -> Column:
        return _let(
            _count_char_classes(text, rare_chars),
            partial(build_metrics, words, rare_chars),
        )

    rare_chars_expr = _extract_rare_chars(text)
    return _let(
        split_words(text),
        lambda words: _let(rare_chars_expr, partial(bind_class_counts, words)),
    )


def _apply_quality_rules(
    metrics: Column, reference: Column, rules: QualityRules
) -> Column:
    num_words = metrics["n_words"]

    def exceeds_threshold(
        distance_field: str, shares_field: str, threshold: float
    ) -> Column:
        # Expected divergence from sampling noise. Characters are grouped into words, so the sample
        # size is the word count.
        noise = try_divide(
            F.size(reference[shares_field]) - 1, 8 * math.log(2) * num_words
        )
        is_outlier = (
            metrics[distance_field] ** 2 > threshold**2 + rules.noise_allowance * noise
        )
        return coalesce(is_outlier, lit(False))

    is_repetitive = (
        100 * metrics["n_repeat_words"] > rules.max_repeat_percent * num_words
    )
    base_failed = (num_words < rules.min_words) | is_repetitive
    is_char_outlier = exceeds_threshold(
        "char_distance", "class_shares", rules.max_char_distance
    )
    is_word_outlier = exceeds_threshold(
        "word_distance", "word_shares", rules.max_word_distance
    )
    is_rejected = (
        base_failed
        | (is_char_outlier & (metrics["word_chars"] >= rules.min_tested_chars))
        | (is_word_outlier & (num_words >= rules.min_tested_words))
    )
    return metrics.withField("base_failed", base_failed).withField("kept", ~is_rejected)


def _compute_reference_counts(docs: DataFrame, max_length: int) -> DataFrame:
    """Count occurrences (``uses``) of each ``value`` by language and bucket in a single scan.

    When ``class_no`` is set, the value is that character class's proportion of a text, rounded to
    reduce cardinality. Otherwise it is a word of up to ``max_length`` characters, or null for all
    longer words.
    """
    text = text_or_empty()
    value = col("value")
    is_share = col("place") < _CLASS_COUNT
    shares = _to_distribution(
        _let(_extract_rare_chars(text), partial(_count_char_classes, text)),
        length(text),
    )
    rounded = transform(
        shares, lambda share: F.round(share, _RATIO_DECIMALS).cast("string")
    )
    values = concat(rounded, split_words(text)).alias("values")
    return (
        docs.filter(text != "")
        .select(
            col("lang").cast("string"),
            pmod(F.hash(text), _NUM_BUCKETS).alias("part"),
            values,
        )
        .select("lang", "part", posexplode_outer("values").alias("place", "value"))
        .groupBy(
            "lang",
            "part",
            when(is_share, col("place")).alias("class_no"),
            when(is_share | (length(value) <= max_length), value).alias("value"),
        )
        .agg(F.count("*").alias("uses"))
    )


def _compute_median_class_shares(counts_df: DataFrame) -> DataFrame:
    """Compute each character class's median proportion, which is robust to low-quality texts."""
    medians = col("classes.share")
    normalized = transform(
        medians, lambda share: try_divide(share, _array_sum(medians, 0.0))
    )
    return (
        counts_df.filter(isnotnull("class_no"))
        .withColumn("lang", explode(array_distinct(array("lang", lit(None)))))
        .groupBy("lang", "class_no", "part")
        .agg(
            expr("percentile(double(value), 0.5, uses) AS share"),
            F.sum("uses").alias("uses"),
        )
        .groupBy("lang", "class_no")
        .agg(F.median("share").alias("share"), F.sum("uses").alias("uses"))
        .groupBy("lang")
        .agg(
            F.max("uses").alias("documents"),
            sort_array(collect_list(struct("class_no", "share"))).alias("classes"),
        )
        .select("lang", "documents", normalized.alias("class_shares"))
    )


def _find_common_words(counts_df: DataFrame, top_n: int) -> DataFrame:
    """Return each language's top words by median relative frequency across buckets.

    A word has frequency 0 in buckets where it does not occur.
    """
    word_counts_df = counts_df.filter(isnull("class_no")).withColumnRenamed(
        "value", "word"
    )
    totals_df = word_counts_df.groupBy("lang", "part").agg(F.sum("uses").alias("total"))
    totals_df = totals_df.withColumn(
        "parts", F.count("*").over(Window.partitionBy("lang"))
    )
    median = expr(
        "get(sort_array(collect_list(uses / total), false), int(parts div 2)) AS share"
    )
    candidates_df = (
        word_counts_df.filter(col("word").rlike(rf"^[{_LETTERS}]+\z"))
        .join(totals_df.hint("rebalance"), ["lang", "part"])
        .groupBy("lang", "parts", "word")
        .agg(median)
        .filter("share > 0")
    )
    shares = col("top.share")
    word_shares = array_append(shares, greatest(1 - _array_sum(shares, 0.0), lit(0.0)))
    return (
        top_n_per_key(candidates_df, ["lang"], [desc("share"), "word"], top_n)
        .groupBy("lang")
        .agg(sort_array(collect_list(struct("place", "word", "share"))).alias("top"))
        .select(
            "lang",
            col("top.word").alias("common_words"),
            word_shares.alias("word_shares"),
        )
    )


def build_language_references(
    docs: DataFrame,
    common_words: int = 16,
    max_word_length: int = 5,
    min_documents: int = 10,
) -> DataFrame:
    """Build reference distributions per ``lang`` from all documents, robust to heavy duplication.

    ``class_shares`` is the character class distribution. ``common_words`` are the most frequent
    lowercase words of up to ``max_word_length`` letters, with ties broken alphabetically.
    ``word_shares`` is their distribution, with a final entry for all other words. The row with a
    null ``lang`` holds the corpus-wide character class distribution. Languages with fewer than
    ``min_documents`` texts are omitted.
    """
    counts_df = materialize_with_cleanup(
        _compute_reference_counts(docs, max_word_length)
    ).frame
    return (
        _compute_median_class_shares(counts_df)
        .filter(col("documents") >= min_documents)
        .join(_find_common_words(counts_df, common_words), "lang", "left")
    )


def evaluate_quality(
    docs: DataFrame,
    references: DataFrame | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Compute each document's quality metrics and flag whether it passes (``kept``).

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate
    an earlier line), ``n_repeat_words`` (words covered by repeated 5-grams), and ``char_distance``
    and ``word_distance`` from the reference for its ``lang``. ``base_failed`` flags texts that are
    too short or too repetitive; the rest pass unless a distance violates ``rules``. ``references``
    defaults to :func:`build_language_references` applied to ``docs``.

    Null and empty texts have zero words and null distances, and fail. Long texts are not truncated.
    Documents whose language is null or has no reference are compared only with the corpus-wide
    character class distribution. A value equal to its threshold passes. IDs are not read, and
    duplicate rows get the same result. Existing columns with the same names as the added ones are
    replaced. An empty DataFrame produces an empty result.
    """
    materialized_refs = materialize_with_cleanup(
        build_language_references(docs) if references is None else references
    )
    fields = struct("class_shares", "common_words", "word_shares")
    lang_col, reference_col, result_col = make_temp_column_names(
        docs, "language", "reference", "result"
    )
    lookup_df = materialized_refs.lookup.select(
        col("lang").alias(lang_col), fields.alias(reference_col)
    )
    fallback = (
        materialized_refs.frame.filter(isnull("lang")).select(first(fields)).scalar()
    )

    reference = col(reference_col)
    result = _let(
        _compute_metrics(text_or_empty(), reference),
        partial(_apply_quality_rules, reference=reference, rules=rules),
    )
    # Emit the result through a generator so it is evaluated once, however its fields are used.
    evaluated_df = (
        docs.join(lookup_df, col("lang").cast("string") == col(lang_col), "left")
        .withColumn(reference_col, coalesce(reference, fallback))
        .withColumn(result_col, explode(array(result)))
    )
    output_columns = {
        name: col(result_col)[name]
        for name in evaluated_df.schema[result_col].dataType.names
    }
    return evaluated_df.withColumns(output_columns).drop(
        lang_col, reference_col, result_col
    )


def keep_quality(
    docs: DataFrame,
    references: DataFrame | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with all columns unchanged."""
    wrapped_df = docs.select("lang", "text", struct("*").alias("row"))
    return (
        evaluate_quality(wrapped_df, references, rules).filter("kept").select("row.*")
    )
