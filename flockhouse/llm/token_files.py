"""Read and write a tokenized corpus as flat binary files that a training job can memory-map.

The output folder contains one pair of files per shard and a Parquet table, `manifest`, that lists the shards in order:

- `<name>.bin` contains the shard's token ids as little-endian unsigned integers of `id_bytes` bytes each.
- `<name>.idx` contains one `INDEX_ENTRY` per document: its id and the 64-bit end offset of its tokens.
- The manifest records each shard's `token_base` and `document_base`, the cumulative counts of the preceding shards.

Each task attempt writes to unique file names, and files are committed only when listed in the manifest. A retried or
failed task therefore leaves at most some orphaned files that are never read.
"""

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from flockhouse.llm.arrays import to_binary_array, flatten_bytes, run_offsets
from flockhouse.llm.tables import shuffle_partitions, stored, sanitized_text
from flockhouse.llm.tokens import END_ID, ID_TYPE, Encoder, load_tokenizer_definition
from flockhouse.llm.workers import ArrayFunction, ship_library, make_text_function
from flockhouse.sources.files import HadoopDirectory

INDEX_ENTRY = np.dtype([("doc_id", "<i8"), ("end", "<u8"), ("has_id", "?")], align=True)
TOKENS_PER_BATCH = 1 << 20


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str | None = None,
    end_id: int = END_ID,
    shards: int | None = None,
) -> DataFrame:
    """Write each document's token ids followed by `end_id`, in ascending `doc_id` order, and return the manifest.

    Token ids use two bytes if the vocabulary fits, and four otherwise. A null or empty text produces only `end_id`.
    No rows are dropped: null `doc_id` values sort first, and ties are ordered by text. The folder must not already
    contain a manifest and must be accessible to PyArrow on every executor. `shards` defaults to the number of shuffle
    partitions.
    """
    spark = docs.sparkSession
    definition = load_tokenizer_definition(tokenizer_path)
    root = HadoopDirectory(spark, folder).root
    encode = make_text_function(spark, partial(Encoder, definition, end_id))
    max_token_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
    texts = docs.select(col("doc_id").cast("long"), sanitized_text().alias("text"))
    partitioned = texts.repartitionByRange(
        shards or shuffle_partitions(spark), "doc_id"
    )
    shard_metadata = partitioned.sortWithinPartitions("doc_id", "text").mapInArrow(
        partial(_write_shard, root, encode, 2 if max_token_id < 1 << 16 else 4),
        "shard long, name string, id_bytes long, n_documents long, n_tokens long",
    )
    cumulative_window = Window.orderBy("shard")
    base_offsets = {
        "token_base": F.sum("n_tokens").over(cumulative_window) - col("n_tokens"),
        "document_base": F.sum("n_documents").over(cumulative_window)
        - col("n_documents"),
    }
    return stored(shard_metadata.withColumns(base_offsets), f"{root}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's `doc_id`, global token offset (`start`), `n_tokens` and `ids` (in `token_ids` format)."""
    ship_library(spark)
    root = HadoopDirectory(spark, folder).root
    manifest = spark.read.parquet(f"{root}/manifest")
    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(
        partial(_read_shards, root),
        "doc_id long, start long, n_tokens long, ids binary",
    )


def open_shard(folder: str, name: str, id_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's token ids and index. Locally mounted files are memory-mapped; others are read into memory."""
    file_system, path = _resolve_filesystem(f"{folder}/{name}")

    def load_array(extension: str, dtype: np.dtype | str) -> np.ndarray:
        if isinstance(file_system, fs.LocalFileSystem):
            return np.memmap(path + extension, dtype, "r")
        with file_system.open_input_file(path + extension) as file:
            return np.frombuffer(file.read_buffer(), dtype)

    return load_array(".bin", f"<u{id_bytes}"), load_array(".idx", INDEX_ENTRY)


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    if location.startswith("file:") or "://" not in location:
        return fs.LocalFileSystem(), location.removeprefix("file:")
    return fs.FileSystem.from_uri(location.replace("s3a://", "s3://", 1))


def _write_shard(
    root: str, encode: ArrayFunction, id_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    batches = filter(len, batches)
    if (first_batch := next(batches, None)) is None:
        return
    shard_id = TaskContext.get().partitionId()
    name = f"shard-{shard_id:06d}-{uuid.uuid4().hex}"
    n_documents = 0
    n_tokens = 0
    file_system, path = _resolve_filesystem(root)
    file_system.create_dir(path)
    with (
        file_system.open_output_stream(f"{path}/{name}.bin") as token_file,
        file_system.open_output_stream(f"{path}/{name}.idx") as index_file,
    ):
        for batch in chain([first_batch], batches):
            ids, offsets = flatten_bytes(encode(batch["text"]))
            index = np.zeros(len(batch), INDEX_ENTRY)
            index["doc_id"] = batch["doc_id"].fill_null(0)
            index["end"] = n_tokens + offsets[1:] // ID_TYPE.itemsize
            index["has_id"] = batch["doc_id"].is_valid()
            token_file.write(ids.view(ID_TYPE).astype(f"<u{id_bytes}"))
            index_file.write(index.tobytes())
            n_documents, n_tokens = n_documents + len(batch), int(index["end"][-1])
    yield pa.RecordBatch.from_pylist(
        [
            {
                "shard": shard_id,
                "name": name,
                "id_bytes": id_bytes,
                "n_documents": n_documents,
                "n_tokens": n_tokens,
            }
        ]
    )


def _read_shards(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
        ids, index = open_shard(root, shard["name"], shard["id_bytes"])
        offsets = np.append(0, index["end"].astype(np.int64))
        batch_boundaries = run_offsets(offsets[:-1] // TOKENS_PER_BATCH)
        for start, end in zip(batch_boundaries[:-1], batch_boundaries[1:]):
            entries = np.array(index[start:end])
            token_offsets = offsets[start : end + 1]
            yield pa.record_batch(
                {
                    "doc_id": pa.array(entries["doc_id"], mask=~entries["has_id"]),
                    "start": shard["token_base"] + token_offsets[:-1],
                    "n_tokens": np.diff(token_offsets),
                    "ids": to_binary_array(
                        ids[token_offsets[0] : token_offsets[-1]].astype(ID_TYPE),
                        token_offsets - token_offsets[0],
                    ),
                }
            )
