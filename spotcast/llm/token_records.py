"""Token ids stored as length-delimited binary records, with an offset index for shuffled reads.

A folder contains ``<shard>.records`` and ``<shard>.records.index`` files, in the format described
in ``record_format``, and a ``manifest`` Parquet table that lists the shards in order.
"""

from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from spotcast.llm.files import (
    MANIFEST,
    create_file,
    resolve_folder_uri,
    new_file_name,
    open_file,
)
from spotcast.llm.record_format import (
    INDEX_ENTRY,
    CorruptRecordError,
    pack_record,
    unpack_record,
)
from spotcast.llm.tasks import Columns, map_slices, map_partition_slices, slice_batches
from spotcast.llm.vocabulary import (
    TextEncoder,
    TokenIds,
    Vocabulary,
    token_ids_type,
    load_library_encoder,
)
from spotcast.llm.words import lengths_to_bounds

SHARD_BYTES = 256 << 20

_INDEX_SCHEMA = "length long, file string, offset long, record long, start long"


def write_token_records(
    docs_df: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    eos_id: int,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Write one token record per row in ascending ``doc_id`` order and return the manifest.

    Each record contains the token ids of the full ``text`` followed by ``eos_id``. Null text is
    treated as empty. Null document ids sort first, and ties are broken by text hash. Other columns
    are ignored. Empty input produces an empty manifest. Fails if the folder already has a manifest.
    """
    spark = docs_df.sparkSession
    uri = resolve_folder_uri(spark, folder, create=True)
    definition = vocabulary.broadcast(spark)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        records = _encode_records(
            batches, _load_encoder(definition.value, vocabulary.by_word), eos_id
        )
        for shard_number, first_record in enumerate(records):
            file_name = new_file_name(shard_number, "records")
            index = _write_shard(
                f"{uri}/{file_name}", chain([first_record], records), shard_bytes
            )
            yield {
                "file": [file_name],
                "n_records": [len(index)],
                "n_tokens": [index["n_tokens"].sum()],
            }

    # Including the text hash spreads a heavily skewed doc_id across partitions.
    sort_keys = ("doc_id", xxhash64("text"))
    sorted_df = docs_df.select("text", col("doc_id").cast("long")).orderBy(*sort_keys)
    shards_df = map_partition_slices(
        sorted_df, write_partition, "file string, n_records long, n_tokens long"
    )
    # The unpartitioned window is cheap because there is only one row per shard.
    running_window = Window.orderBy("file").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    shards_df.select(
        "*",
        (F.sum("n_records").over(running_window) - col("n_records")).alias(
            "first_record"
        ),
        (F.sum("n_tokens").over(running_window) - col("n_tokens")).alias("first_token"),
    ).write.parquet(f"{folder}/{MANIFEST}")
    return spark.read.parquet(f"{folder}/{MANIFEST}")


def read_token_records(
    spark: SparkSession,
    folder: str,
    packed: bool = False,
    shuffle_seed: int | None = None,
) -> DataFrame:
    """Read all records as ``record``, ``doc_id``, ``start``, ``n_tokens`` and ``token_ids``.

    ``record`` is the record number and ``start`` is the total token count of all earlier records.
    With ``packed``, token ids are little-endian 32-bit integers in a binary column. With
    ``shuffle_seed``, rows are returned in a reproducible random order; only index entries are
    shuffled, and each record is then read by offset. A corrupt record or index fails the read.
    """
    uri = resolve_folder_uri(spark, folder)
    manifest_df = spark.read.parquet(f"{folder}/{MANIFEST}")
    shards_df = manifest_df.repartition(max(manifest_df.count(), 1))
    fetch = partial(_fetch_records, uri, packed)
    schema = f"record long, doc_id long, start long, n_tokens long, token_ids {token_ids_type(packed)}"

    def read_indexes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            _read_index(uri, **shard)
            for batch in batches
            for shard in batch.to_pylist()
        )

    def read_sequentially(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            fetch(*batch.columns)
            for batch in slice_batches(map(pa.record_batch, read_indexes(batches)))
        )

    if shuffle_seed is None:
        return map_partition_slices(shards_df, read_sequentially, schema)
    index_df = map_partition_slices(shards_df, read_indexes, _INDEX_SCHEMA)
    return map_slices(
        index_df.orderBy(xxhash64(lit(shuffle_seed), "record")), fetch, schema
    )


@lru_cache(maxsize=1)
def _load_encoder(definition: str, by_word: bool) -> TextEncoder:
    return TextEncoder(load_library_encoder(definition), by_word)


def _encode_records(
    batches: Iterable[pa.RecordBatch], encoder: TextEncoder, eos_id: int
) -> Iterator[tuple[bytes, int]]:
    for batch in batches:
        tokens = encoder.encode(batch["text"])
        ids = np.insert(tokens.ids, tokens.bounds[1:], eos_id)
        bounds = (tokens.bounds + np.arange(len(tokens.bounds))).tolist()
        for doc_id, (start, end) in zip(
            batch["doc_id"].to_pylist(), pairwise(bounds), strict=True
        ):
            yield pack_record(doc_id, ids[start:end]), end - start


def _write_shard(
    uri: str, records: Iterable[tuple[bytes, int]], shard_bytes: int
) -> np.ndarray:
    """Write records until the shard reaches ``shard_bytes``, then write and return its index."""
    entries, offset = [], 0
    with create_file(uri) as shard:
        for record, n_tokens in records:
            shard.write(record)
            entries.append((offset, len(record), n_tokens))
            offset += len(record)
            if offset >= shard_bytes:
                break
    index = np.array(entries, INDEX_ENTRY)
    with create_file(f"{uri}.index") as index_file:
        index_file.write(index.tobytes())
    return index


def _read_index(
    folder: str,
    file: str,
    n_records: int,
    n_tokens: int,
    first_record: int,
    first_token: int,
) -> Columns:
    with open_file(f"{folder}/{file}.index") as index_file:
        index = np.frombuffer(index_file.read(), INDEX_ENTRY)
    token_offsets = lengths_to_bounds(index["n_tokens"])
    if (len(index), token_offsets[-1]) != (n_records, n_tokens):
        raise CorruptRecordError(f"The index of {file} does not match the manifest")
    return {
        "length": index["length"].copy(),
        "file": pa.repeat(file, n_records),
        "offset": index["offset"].copy(),
        "record": first_record + np.arange(n_records),
        "start": first_token + token_offsets[:-1],
    }


def _fetch_records(folder: str, packed: bool, *index: pa.Array) -> Columns:
    """Read and validate the records for the given index entries, coalescing adjacent reads."""
    lengths, files, offsets, record_numbers, token_offsets = (
        c.to_numpy(zero_copy_only=False) for c in index
    )
    is_new_range = (files[1:] != files[:-1]) | (offsets[1:] != (offsets + lengths)[:-1])
    records = []
    for first, end in pairwise(
        [0, *(np.flatnonzero(is_new_range) + 1).tolist(), len(files)]
    ):
        bounds = lengths_to_bounds(lengths[first:end]).tolist()
        with open_file(f"{folder}/{files[first]}") as shard:
            data = memoryview(shard.read_at(bounds[-1], offsets[first]))
        for start, stop in pairwise(bounds):
            try:
                records.append(unpack_record(data[start:stop]))
            except CorruptRecordError as error:
                error.add_note(f"in {files[first]} at byte {offsets[first] + start}")
                raise
    doc_ids, sequences = zip(*records, strict=True)
    token_counts = np.fromiter(map(len, sequences), np.int64)
    tokens = TokenIds(
        np.concatenate(sequences).astype(np.int32), lengths_to_bounds(token_counts)
    )
    return {
        "record": record_numbers,
        "doc_id": doc_ids,
        "start": token_offsets,
        "n_tokens": token_counts,
        "token_ids": tokens.column(packed),
    }
