"""Store a corpus as range-coded token ids, in files of blocks that can be verified and decoded independently.

A folder holds `part-*.tokens` files in document order and the Parquet table `blocks`, which indexes the
location of each block. The index is written last. The block layout is little-endian:

    header     magic, document count, token count, vocabulary size, table size in bytes, CRC-32 of the ids
    table      three zlib-compressed int64 arrays: doc_id null flags, doc_id deltas, tokens per document
    ids        see `range_coder`
    checksum   CRC-32 of all the above
"""

import struct
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattloom.llm import range_coder
from wattloom.llm.arrays import from_list_array, lengths_to_offsets, to_list_array
from wattloom.llm.documents import (
    DOC_ID,
    TEXT,
    ColumnBatch,
    map_batches,
    iter_text_slices,
)
from wattloom.llm.files import create_output_dir, open_file, publishing
from wattloom.llm.tokenizing import get_cached_encoder, broadcast_tokenizer
from wattloom.operators.joins import repartition_for_parallelism
from wattloom.sources.storage import is_write_complete, qualify_path, write_table

MAGIC = b"WLT1"
HEADER_FORMAT = "<4sIQIII"
HEADER_BYTES = struct.calcsize(HEADER_FORMAT)
TOKENS_PER_BLOCK = 1 << 21
BLOCK_INDEX_SCHEMA = (
    "file string, offset long, n_bytes long, n_documents long, n_tokens long"
)


def _checksum(data: bytes) -> bytes:
    return zlib.crc32(data).to_bytes(4, "little")


def pack_block(documents: pa.Table) -> bytes:
    """Serialize a table of `doc_id` and `ids` into one block."""
    ids, offsets = from_list_array(documents["ids"])
    doc_id_deltas = np.diff(documents[DOC_ID].fill_null(0).to_numpy(), prepend=0)
    table = zlib.compress(
        np.array(
            [documents[DOC_ID].is_null().to_numpy(), doc_id_deltas, np.diff(offsets)],
            "<i8",
        )
    )
    vocab_size = int(ids.max()) + 1
    header = struct.pack(
        HEADER_FORMAT,
        MAGIC,
        len(documents),
        len(ids),
        vocab_size,
        len(table),
        zlib.crc32(ids.astype("<u4")),
    )
    body = header + table + range_coder.encode(ids, vocab_size)
    return body + _checksum(body)


def unpack_block(block: bytes) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return a block's doc_ids, flattened token ids and document offsets. Raises `ValueError` if it is corrupt."""
    body = block[:-4]
    if not body.startswith(MAGIC) or _checksum(body) != block[-4:]:
        raise ValueError("its bytes do not match their checksum")
    _, n_documents, n_tokens, vocab_size, table_bytes, ids_crc = struct.unpack_from(
        HEADER_FORMAT, body
    )
    table = zlib.decompress(body[HEADER_BYTES : HEADER_BYTES + table_bytes])
    is_null, doc_id_deltas, lengths = np.frombuffer(table, "<i8").reshape(
        3, n_documents
    )
    ids = range_coder.decode(
        body[HEADER_BYTES + table_bytes :], n_tokens, vocab_size
    ).astype("<u4")
    if zlib.crc32(ids) != ids_crc:
        raise ValueError("its ids do not match their checksum")
    return (
        pa.array(doc_id_deltas.cumsum(), mask=is_null > 0),
        ids,
        lengths_to_offsets(lengths),
    )


def _encode_blocks(
    batches: Iterator[pa.RecordBatch], tokenizer: Broadcast, end_id: int, block_ids: int
) -> Iterator[pa.Table]:
    """Tokenize documents and group them into blocks, flushing a block once it has at least `block_ids` tokens."""
    pending: list[pa.RecordBatch] = []
    for rows in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch[TEXT])
    ):
        ids, offsets = get_cached_encoder(tokenizer).encode(rows[TEXT])
        terminated_ids = to_list_array(
            np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
        )
        documents = pa.Table.from_batches(
            [*pending, pa.record_batch({DOC_ID: rows[DOC_ID], "ids": terminated_ids})]
        )
        doc_offsets = lengths_to_offsets(
            np.concatenate([chunk.value_lengths() for chunk in documents["ids"].chunks])
        )
        start = 0
        while (
            stop := int(np.searchsorted(doc_offsets, doc_offsets[start] + block_ids))
        ) < len(doc_offsets):
            yield documents[start:stop]
            start = stop
        pending = documents[start:].to_batches() if start < len(documents) else []
    if pending:
        yield pa.Table.from_batches(pending)


def _write_file(blocks: Iterator[pa.Table], folder: str) -> Iterator[ColumnBatch]:
    if (first_block := next(blocks, None)) is None:
        return
    file_name = f"part-{TaskContext.get().partitionId():08d}.tokens"
    index_rows = []
    with publishing(f"{folder}/{file_name}") as stream:
        for documents in chain([first_block], blocks):
            block = pack_block(documents)
            index_rows.append(
                (
                    file_name,
                    stream.tell(),
                    len(block),
                    *struct.unpack_from(HEADER_FORMAT, block)[1:3],
                )
            )
            stream.write(block)
    yield dict(
        zip(("file", "offset", "n_bytes", "n_documents", "n_tokens"), zip(*index_rows))
    )


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    block_ids: int = TOKENS_PER_BLOCK,
    n_files: int = 0,
) -> DataFrame:
    """Tokenize each text, append `end_id`, and write the token ids ordered by the integer `doc_id`.

    Returns the block index. Writes up to `n_files` files (by default Spark chooses the number), and `folder`
    must be empty or new. A null or blank text produces only `end_id`. Null doc_ids sort first, ties are broken
    by a hash of the text, and duplicate rows are kept. Documents are never split, so a very long one produces
    a larger block. Empty input produces no token files. Other columns are ignored.
    """
    if block_ids < 1 or not 0 <= end_id < range_coder.MAX_IDS:
        raise ValueError(
            f"block_ids must be positive, and end_id at least 0 and below {range_coder.MAX_IDS}"
        )
    spark = docs.sparkSession
    encode_blocks = partial(
        _encode_blocks,
        tokenizer=broadcast_tokenizer(spark, tokenizer_path),
        end_id=end_id,
        block_ids=block_ids,
    )
    folder = create_output_dir(spark, folder)
    sort_keys = (DOC_ID, F.xxhash64(TEXT))
    texts_df = docs.select(F.col(DOC_ID).cast("long"), F.col(TEXT).cast("string"))
    texts_df = texts_df.repartitionByRange(
        *([n_files] if n_files else []), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    blocks_df = map_batches(
        texts_df,
        lambda batches: _write_file(encode_blocks(batches), folder),
        BLOCK_INDEX_SCHEMA,
    )
    return write_table(blocks_df, f"{folder}/blocks")


def _read_blocks(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[ColumnBatch]:
    for block in chain.from_iterable(batch.to_pylist() for batch in batches):
        with open_file(f"{folder}/{block['file']}") as stream:
            stream.seek(block["offset"])
            try:
                doc_ids, ids, offsets = unpack_block(stream.read(block["n_bytes"]))
            except ValueError as error:
                raise ValueError(
                    f"damaged block at byte {block['offset']} of {block['file']}: {error}"
                ) from error
        buffers = [
            None,
            pa.py_buffer((4 * offsets).astype(np.int32)),
            pa.py_buffer(ids),
        ]
        yield {
            DOC_ID: doc_ids,
            "start": block["start"] + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids": pa.Array.from_buffers(pa.binary(), len(doc_ids), buffers),
        }


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document: `doc_id`, `start`, `n_tokens`, and `ids` as little-endian 32-bit integers.

    `start` is the total token count of all preceding documents. Blocks are decoded in parallel. A corrupt
    block or an incompletely written folder fails the job.
    """
    if not is_write_complete(spark, f"{folder}/blocks"):
        raise FileNotFoundError(f"{folder} holds no finished token files")
    blocks_df = spark.read.schema(BLOCK_INDEX_SCHEMA).parquet(f"{folder}/blocks")
    # Aggregate first so that the unpartitioned running total processes only one row per file.
    files_df = blocks_df.groupBy("file").agg(F.sum("n_tokens").alias("total"))
    files_df = files_df.select(
        "file",
        (F.sum("total").over(Window.orderBy("file")) - F.col("total")).alias("start"),
    )
    start_in_file = F.sum("n_tokens").over(
        Window.partitionBy("file").orderBy("offset")
    ) - F.col("n_tokens")
    blocks_df = blocks_df.join(files_df, "file").withColumn(
        "start", F.col("start") + start_in_file
    )
    decode = partial(_read_blocks, folder=qualify_path(spark, folder))
    return map_batches(
        repartition_for_parallelism(blocks_df),
        decode,
        "doc_id long, start long, n_tokens long, ids binary",
    )
