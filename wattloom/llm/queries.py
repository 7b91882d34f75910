"""Queries that run each corpus operator on its full input table, as functions of `(spark, data_dir)`.

`data_dir` contains `documents` (doc_id, text, lang, source, n_chars), `benchmark` (item_id, text), `labels`
(doc_id, quality) and `pages` (page_id, url, html), each as `<name>.parquet`. Output files go to scratch storage.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.llm.contamination import find_contamination
from wattloom.llm.documents import DOC_ID, TEXT
from wattloom.llm.jaccard import jaccard_join
from wattloom.llm.language import identify_languages, train_language_model
from wattloom.llm.licenses import scan_licenses
from wattloom.llm.packing import pack_documents
from wattloom.llm.pii import replace_pii
from wattloom.llm.quality import BASE_COUNTS, score_quality, train_line_model
from wattloom.llm.sharding import row_bytes, write_shards
from wattloom.llm.token_files import read_token_files, write_token_files
from wattloom.llm.warc import read_warc, write_warc
from wattloom.operators.joins import estimated_bytes, join_lookup
from wattloom.sources.storage import create_scratch_folder

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
# Spark redacts the values of config keys containing "secret" in its logs.
SURROGATE_KEY_SETTING = "spark.wattloom.surrogates.secret"
PUBLIC_SURROGATE_KEY = "wattloom"
# A single-file table up to this size usually has one row group, which only one task can read.
ROW_GROUP_BYTES = 128 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_texts(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a table for expensive per-row processing, repartitioning a single small file across all cores."""
    df = read_table(spark, data_dir, name)
    if estimated_bytes(df) <= ROW_GROUP_BYTES and len(df.inputFiles()) == 1:
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def tokenizer_path() -> str:
    """Return the path of the tokenizer file in the directory set by the `TOKENIZER_DIR` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def surrogate_key(spark: SparkSession) -> str:
    """Return the pseudonymization key from the session config. The default is public, so override it for real PII."""
    return spark.conf.get(SURROGATE_KEY_SETTING, PUBLIC_SURROGATE_KEY)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best-matching license, most restrictive category and all matching passages."""
    scanned = scan_licenses(read_texts(spark, data_dir))
    return scanned.select(
        DOC_ID, "license", "license_dice", "license_category", "license_matches"
    )


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base counts, content share and quality flags, using a CRF trained on `labels`."""
    docs = read_texts(spark, data_dir)
    scored = score_quality(
        docs, train_line_model(docs, read_table(spark, data_dir, "labels"))
    )
    n_content_lines = (
        F.size(F.array_remove("content_lines", False))
        .cast("long")
        .alias("n_content_lines")
    )
    return scored.select(
        DOC_ID, *BASE_COUNTS, "base_failed", "kept", n_content_lines, "content_share"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and degree, at a Jaccard threshold of 0.75 over 5-word shingles."""
    return jaccard_join(read_texts(spark, data_dir))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents, selected by id hash, are held out from training."""
    docs = read_texts(spark, data_dir)
    held_out = F.crc32(F.col(DOC_ID).cast("string")) % 4 == 2
    predictions = identify_languages(docs, train_language_model(docs.where(~held_out)))
    return predictions.select(
        DOC_ID,
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        "lang_pred",
        "score",
    )


def hash_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as shards of at most 64 MiB, read them back and return each document's shard."""
    shards, manifest = write_shards(
        read_table(spark, data_dir, "documents"), create_scratch_folder(spark, "shards")
    )
    shard_totals = manifest.withColumnsRenamed(
        {"n_rows": "shard_rows", "n_bytes": "shard_bytes"}
    )
    assignments = shards.select(DOC_ID, row_bytes().alias("n_bytes"), "shard")
    return join_lookup(assignments, shard_totals, "shard", spread_by=[DOC_ID])


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as WARC archives, read them back and return each page's record. Fails on unreadable data."""
    output_dir = create_scratch_folder(spark, "warc")
    write_warc(read_texts(spark, data_dir, "pages"), output_dir)
    error_message = F.format_string("%s at byte %d of %s", "problem", "offset", "path")
    records = read_warc(spark, output_dir).where(
        F.assert_true(F.col("problem").isNull(), error_message).isNull()
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into 2,048-token training sequences and return the position of each document chunk."""
    return pack_documents(read_texts(spark, data_dir), tokenizer_path())


def pii_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymized text and the list of surrogates inserted."""
    docs = read_texts(spark, data_dir).select(DOC_ID, TEXT)
    pseudonymized = replace_pii(docs, surrogate_key(spark), report_as="surrogates")
    return pseudonymized.select(
        DOC_ID,
        TEXT,
        F.size("surrogates").cast("long").alias("n_replaced"),
        "surrogates",
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write range-coded token files, read them back and return each document's offset and checksum."""
    output_dir = create_scratch_folder(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir, "documents"),
        output_dir,
        tokenizer_path(),
        END_OF_DOCUMENT,
    )
    return read_token_files(spark, output_dir).select(
        DOC_ID, "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 13-grams shared with the benchmark, and summarize the matched items."""
    contamination = find_contamination(
        read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return contamination.select(
        DOC_ID,
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )
