"""Pipeline from raw documents to token ids: filter, deduplicate, decontaminate and encode.

Each stage consumes the output of the previous one, and all but the last preserve the schema.
Null and empty texts fail the quality rules, exact duplicate rows collapse to one in the third
stage, and empty input yields empty output. No stage truncates text, and other columns pass through
unchanged regardless of their names. Ties between lines or documents are broken by the smallest id
(nulls last), then by a hash of the text.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from emberline.llm import bpe
from emberline.llm.decontamination import drop_contaminated
from emberline.llm.line_dedup import drop_duplicate_lines
from emberline.llm.near_dedup import drop_near_duplicates
from emberline.llm.quality import drop_low_quality
from emberline.llm.shuffles import stored
from emberline.runtime import new_scratch_path
from emberline.sources.files import Folder
from emberline.sources.tables import Inputs

_SOURCE = "_source"


def apply_quality_rules(
    spark: SparkSession, docs: DataFrame, location: str
) -> DataFrame:
    """Drop the documents that the current quality policy rejects."""
    return drop_low_quality(docs)


def remove_duplicate_lines(
    spark: SparkSession, docs: DataFrame, location: str
) -> DataFrame:
    """Deduplicate similar lines, drop documents left blank, and recompute ``n_chars`` if present."""
    deduped_df = drop_duplicate_lines(docs)
    return (
        deduped_df.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, location: str
) -> DataFrame:
    """Keep one document from each group that shares at least 80% of its five-word shingles."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, location: str
) -> DataFrame:
    """Drop the documents that contain a passage from the ``benchmark`` table."""
    return drop_contaminated(docs, Inputs(spark, location).table("benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """BPE-encode the documents, returning ``doc_id``, ``token_ids``, ``n_tokens`` and a digest of the decoded text."""
    encoded_df = bpe.encode(docs, bpe.Vocabulary.load(), audited=True)
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("bigint"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_duplicate_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table at ``location``, writing each result as Parquet under ``out``.

    Rerunning with the same ``out`` resumes after the last completed stage. Nothing is overwritten: an
    interrupted stage is retried in a new directory, ``<stage>-2`` and so on. Reusing ``out`` with a
    different ``location`` raises ``FileExistsError``.
    """
    out = out or new_scratch_path(spark, "pipeline")
    output_dir = Folder(spark, out)
    docs = Inputs(spark, location).table("documents")
    if not output_dir.holds(_SOURCE):
        output_dir.create(_SOURCE, str(location))
    if output_dir.read(_SOURCE) != str(location):
        raise FileExistsError(f"{out} holds a run over {output_dir.read(_SOURCE)}")
    for name, stage in STAGES:
        if output_dir.holds(f"_{name}"):
            docs = spark.read.parquet(f"{out}/{output_dir.read(f'_{name}')}")
            continue
        candidate_dirs = (
            name if attempt == 1 else f"{name}-{attempt}" for attempt in count(1)
        )
        stage_dir = next(
            candidate for candidate in candidate_dirs if not output_dir.holds(candidate)
        )
        docs = stored(stage(spark, docs, location), f"{out}/{stage_dir}")
        output_dir.create(f"_{name}", stage_dir)
    return docs
