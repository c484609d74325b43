"""Clean raw documents and pack them into training sequences.

Usage: ``python corpus_pipeline.py DATA_DIR OUTPUT_DIR``.

Quality filtering runs first to reduce the input to the expensive similarity join. Secrets are
redacted after deduplication and decontamination, which should compare the original text. Each
stage's output is written to Parquet and read back by the next, so losing an executor requires
recomputing at most part of one stage.
"""

from __future__ import annotations

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylift.llm.corpus import (
    DOCUMENTS,
    read_benchmark,
    read_documents,
    read_training_labels,
)
from skylift.llm.decontamination import find_contamination
from skylift.llm.jaccard_join import deduplicate_by_group, find_near_duplicate_groups
from skylift.llm.packing import assign_slots, tokenize_and_split
from skylift.llm.quality_classifier import (
    KEEP_THRESHOLD,
    fit_quality_model,
    score_quality,
)
from skylift.llm.secret_scan import bootstrap_findings, find_secrets, fit_secret_model
from skylift.llm.tokens import Encoder
from skylift.session import build_session, get_checkpoint_dir


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that score below the quality threshold, have null text or contain no words."""
    model = fit_quality_model(docs, read_training_labels(spark, data_dir, "quality"))
    accepted_df = score_quality(docs, model).filter(F.col("score") >= KEEP_THRESHOLD)
    return accepted_df.select(*DOCUMENTS.columns)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate group (80% Jaccard on five-word shingles)."""
    groups_df = find_near_duplicate_groups(docs, shingle_words=5, percent=80)
    return deduplicate_by_group(docs.select(*DOCUMENTS.columns), groups_df)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents in which less than 5% of the words overlap with benchmark text."""
    flagged_df = find_contamination(docs, read_benchmark(spark, data_dir))
    return flagged_df.filter("NOT contaminated").select(*DOCUMENTS.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace each detected secret with a redaction marker.

    No documents are dropped, and those without secrets are unchanged.
    """
    scanned_df = find_secrets(docs, fit_secret_model(bootstrap_findings(docs)))
    text = F.coalesce("redacted", "text")
    n_chars = F.coalesce(F.length("redacted"), "n_chars")
    return scanned_df.withColumns({"text": text, "n_chars": n_chars}).select(
        *DOCUMENTS.columns
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize and split documents, returning each chunk's token IDs and sequence position."""
    packed_df = assign_slots(tokenize_and_split(docs, Encoder.from_file()))
    return packed_df.select(*packed_df.drop("ids").columns, "ids")


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Run all pipeline stages on the documents and return the final stage's output.

    Each stage writes to a new subdirectory of ``output_dir`` named after the stage. ``output_dir``
    defaults to a new directory under the cluster's shared checkpoint directory. Existing data is
    never overwritten.
    """
    output_dir = output_dir or f"{get_checkpoint_dir(spark)}/corpus_{uuid.uuid4().hex}"
    df = read_documents(spark, data_dir)
    for name, stage in STAGES:
        result_df = stage(spark, df, data_dir)
        result_df.write.parquet(f"{output_dir}/{name}")
        df = spark.read.schema(result_df.schema).parquet(f"{output_dir}/{name}")
    return df


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it for training."
    )
    parser.add_argument(
        "data_dir", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output_dir", help="new folder for the output of each stage")
    given = parser.parse_args()
    run(build_session(), given.data_dir, output_dir=given.output_dir)
