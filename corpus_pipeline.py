"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage reads the full output of the previous one, and its result is written to shared storage before the next
stage starts. All stages except the last preserve the input columns. See the ``shelfstats.llm`` modules for how each
handles nulls, empty and long texts, ties, duplicate rows and extra columns. Empty input produces empty output.
"""

import uuid
from collections.abc import Callable
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, count, xxhash64

from shelfstats import files
from shelfstats.llm.credentials import redact_credentials
from shelfstats.llm.decontamination import drop_contaminated
from shelfstats.llm.near_duplicates import drop_near_duplicates
from shelfstats.llm.packing import pack
from shelfstats.llm.quality_rules import drop_low_quality
from shelfstats.llm.queries import SEQUENCE_TOKENS, pieces_with_checksums, read_table
from shelfstats.workspace import (
    new_app_scoped_folder,
    temporary_folder,
    temporary_steps,
)


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule (including null and empty ones) or come from a rejected host."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate group (five-word shingle similarity of at least 80%)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every credential with a placeholder. No documents are dropped."""
    return redact_credentials(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids``, ``sequence_id`` and ``offset`` in that sequence."""
    return pack(pieces_with_checksums(docs), SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", filter_by_rules),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    If ``output`` is set, each stage is checkpointed there, and an interrupted run resumes after its last completed
    stage, provided the input files are unchanged. Otherwise only the final result is kept, until the application
    exits. A stage's intermediate tables, some of which contain unredacted text, are deleted as soon as it completes.
    """
    with ExitStack() as cleanup_stack:
        docs, inputs = read_table(
            spark, sf_dir, "documents"
        ), output and _fingerprint_inputs(spark, sf_dir)
        for stage_number, (name, stage) in enumerate(STAGES, 1):
            run_stage = partial(stage, spark, docs, sf_dir)
            if output:
                docs = _load_or_compute(spark, f"{output}/{name}", run_stage, inputs)
            elif stage_number < len(STAGES):
                docs = _write_and_read(
                    spark,
                    cleanup_stack.enter_context(temporary_folder(spark, name)),
                    run_stage,
                )
            else:
                docs = _write_and_read(
                    spark, new_app_scoped_folder(spark, name), run_stage
                )
    return docs


def _write_and_read(
    spark: SparkSession, path: str, work: Callable[[], DataFrame]
) -> DataFrame:
    with temporary_steps():
        work().write.parquet(path)
    return spark.read.parquet(path)


def _fingerprint_inputs(spark: SparkSession, sf_dir: str) -> dict[str, list]:
    """Map each input table's path to its file count and a checksum of the file paths, sizes and modification times."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    agg_exprs = count("*"), bit_xor(xxhash64("path", "length", "modificationTime"))
    paths = (
        files.qualify_path(spark, f"{sf_dir}/{name}.parquet")
        for name in ("documents", "benchmark")
    )
    return {path: list(reader.load(path).agg(*agg_exprs).first()) for path in paths}


def _load_or_compute(
    spark: SparkSession,
    folder: str,
    work: Callable[[], DataFrame],
    inputs: dict[str, list],
) -> DataFrame:
    """Load the checkpoint in ``folder``. If missing, compute it into a new subfolder, then write the commit marker."""
    if not files.exists(spark, f"{folder}/finished.json"):
        attempt_id = uuid.uuid4().hex
        _write_and_read(spark, f"{folder}/{attempt_id}", work)
        files.write_json_atomic(
            spark, f"{folder}/finished.json", {"attempt": attempt_id, "inputs": inputs}
        )
    commit_marker = files.read_json(spark, f"{folder}/finished.json")
    if commit_marker.get("inputs") != inputs:
        raise ValueError(
            f"{folder} was made from other input files; give this run an output folder of its own"
        )
    return spark.read.parquet(f"{folder}/{commit_marker['attempt']}")
