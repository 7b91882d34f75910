"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All stages except
the last preserve their input columns, regardless of column names. Texts are never truncated, and empty input
produces empty output.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <output>
"""

import argparse
import hashlib
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from wattloom import build_session
from wattloom.llm.contamination import drop_contaminated
from wattloom.llm.jaccard import drop_near_duplicates
from wattloom.llm.language import filter_by_language_score, train_language_model
from wattloom.llm.packing import pack_documents
from wattloom.llm.pii import replace_pii
from wattloom.llm.queries import read_table, read_texts, surrogate_key, tokenizer_path
from wattloom.llm.stages import ensure_input_manifest, fingerprint_files, run_stages
from wattloom.sources.storage import create_scratch_folder


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language identification model on the documents' labels and drop low-confidence documents.

    Null texts and texts with no letters are dropped. Unlabeled rows are scored like any other row, and
    duplicate rows get the same result.
    """
    return filter_by_language_score(docs, train_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of exact and near-duplicates.

    Null IDs sort last, and identical rows are reduced to one. Null and blank texts never match other documents.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages.

    Null and blank texts are kept. Identical rows are kept or dropped together, while rows that only share an ID
    are evaluated independently.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def anonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogate values. All rows are kept, including null, blank and duplicate ones."""
    return replace_pii(docs, surrogate_key(spark))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each document's tokens into training sequences, returning one row per document piece.

    A null or blank text contributes only its end token. A null source never causes a packing conflict, and
    duplicate rows are packed separately.
    """
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("language_id", filter_languages),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("pii", anonymize),
    ("packing", pack),
]


def _input_fingerprint(spark: SparkSession, sf_dir: str) -> dict:
    """Fingerprint the inputs that determine the stage outputs.

    The surrogate key is hashed with PBKDF2 to slow down brute-force attacks.
    """
    return {
        **{
            name: fingerprint_files(read_table(spark, sf_dir, name))
            for name in ("documents", "benchmark")
        },
        "stages": [name for name, _ in STAGES],
        "surrogates": hashlib.pbkdf2_hmac(
            "sha256", surrogate_key(spark).encode(), b"inputs", 200_000
        ).hex(),
        "tokens": hashlib.sha256(Path(tokenizer_path()).read_bytes()).hexdigest(),
    }


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final stage's output.

    Each stage is written as Parquet to `<output>/<name>` and read back by the next stage, so the texts referenced
    by the packing output are in `<output>/pii`. `output` defaults to a scratch directory. If given, it must be
    empty, new, or the output of an earlier run on the same inputs, in which case completed stages are skipped.
    A stage that was interrupted mid-write is rewritten to `<name>.1`.
    """
    if output:
        ensure_input_manifest(spark, output, _input_fingerprint(spark, sf_dir))
    return run_stages(
        read_texts(spark, sf_dir),
        STAGES,
        sf_dir,
        output or create_scratch_folder(spark, "corpus"),
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output",
        help="a new folder, which gets a table for each stage, or that of a stopped run",
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.tables, arguments.output)
