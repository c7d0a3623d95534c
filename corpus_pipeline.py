"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the dataset directory. Its result is
checkpointed to shared storage, so losing an executor requires recomputing at most one stage.

All stages process texts without truncation and treat null text as empty. All but the last pass
every column through unchanged, regardless of its name. Empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shoptrail.llm.decontamination import drop_contaminated
from shoptrail.llm.documents import eager_shuffle_cleanup
from shoptrail.llm.mixing import Mixture, MixConfig
from shoptrail.llm.plans import pack_documents, read_table, tiered_weights
from shoptrail.llm.quality import keep_quality
from shoptrail.llm.simhash import drop_near_duplicates
from shoptrail.sources import files
from shoptrail.sources.workspace import Workspace, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are empty, short, repetitive or atypical for their language.

    Documents with a null language are compared with the whole corpus. Values equal to a threshold
    pass, and duplicate rows get the same result.
    """
    return keep_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per group of near-duplicates (SimHash Hamming distance of at most 2).

    The smallest id is kept, with nulls last. Tied or duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the dataset's benchmark, checking each text independently."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to match the target source weights.

    Null counts as a source, and ties in block allocation go to the source that sorts first.
    Duplicate rows are sampled together, and texts with no words are never sampled.
    """
    return Mixture(docs, MixConfig(tiered_weights)).documents(placed=False)


def pack_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the token ids as packed matrices and return one row per sequence.

    Empty text encodes to just the end token, and null ids stay null. Chunks of equal length are
    ordered using a seed, and each duplicate row is packed separately.
    """
    return pack_documents(docs, output=output)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_packing", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the dataset's documents and return the packed sequences.

    Stage results and shards are written to ``output``, which defaults to a new shared directory.
    If it contains an unfinished run, the pipeline resumes after the last completed stage.
    """
    output = output or Workspace(spark, "corpus-pipeline").root
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        if not files.exists(spark, f"{output}/{name}/_SUCCESS"):
            run_stage = partial(stage, output=output) if stage is pack_tokens else stage
            with Workspace(spark, "_draft", output) as staging:
                with scratch_scope(), eager_shuffle_cleanup(spark):
                    run_stage(spark, docs, sf_dir).write.parquet(staging.path(name))
                files.move(spark, staging.path(name), f"{output}/{name}")
        docs = spark.read.parquet(f"{output}/{name}")
    return docs
