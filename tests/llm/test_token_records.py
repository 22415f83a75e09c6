"""Round-trip tests for token records. The file corruption is synthetic."""

import shutil
import zlib
from itertools import accumulate

import numpy as np
import pytest
from pyspark.errors import AnalysisException, PythonException
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from spotcast.llm import queries
from spotcast.llm.record_format import CorruptRecordError, pack_record, unpack_record
from spotcast.llm.token_records import read_token_records, write_token_records
from spotcast.llm.vocabulary import word_vocabulary
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    make_documents_with_ids,
    sample_rows,
)
from tests.support import collect_rows

ROWS = [(None, "no id"), (-5, "x"), (-5, "x"), *enumerate(EDGE_CASE_TEXTS)]
ROWS += [(10 * seed, generate_text(seed, 30)) for seed in range(1, 40)]


def reference_token_ids(texts) -> list[list[int]]:
    """Return the token IDs for each text, with the EOS token ID appended."""
    tokenizer = Tokenizer.from_file(word_vocabulary().path)
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write the reversed ``ROWS`` to many small shards and return the output directory."""
    path = tmp_path_factory.mktemp("records") / "with space"
    docs_df = make_documents_with_ids(spark, ROWS[::-1]).withColumn("file", lit(0))
    assert (
        write_token_records(
            docs_df, str(path), word_vocabulary(), 1, shard_bytes=900
        ).count()
        > 5
    )
    return path


@pytest.fixture(scope="module")
def expected():
    """Return the expected token records for ``ROWS``, in order."""
    ids = reference_token_ids(text for _, text in ROWS)
    offsets = [0, *accumulate(map(len, ids))]
    return [(n, row[0], offsets[n], len(ids[n]), ids[n]) for n, row in enumerate(ROWS)]


def test_reads_records_in_id_order_and_ignores_failed_attempt_files(
    spark, folder, expected
):
    (folder / "shard-00000000-000000-lost.records").write_bytes(b"half a record")
    assert collect_rows(read_token_records(spark, str(folder)), "record") == expected


def test_shuffled_read_is_a_deterministic_permutation(spark, folder, expected):
    reads = [
        collect_rows(read_token_records(spark, str(folder), shuffle_seed=seed))
        for seed in (1, 1, 2)
    ]
    assert reads[0] == reads[1] != reads[2]
    assert reads[0] != sorted(reads[0]) == expected


def test_read_fails_on_truncated_shard(spark, folder, tmp_path):
    shard = min(shutil.copytree(folder, tmp_path / "copy").glob("*.index")).with_suffix(
        ""
    )
    shard.write_bytes(shard.read_bytes()[:-1])
    with pytest.raises(PythonException, match="length is damaged"):
        read_token_records(spark, f"{tmp_path}/copy").collect()


@pytest.mark.parametrize(("ids", "size"), [([7, 65_535], 30), ([7, 65_536], 34)])
def test_detects_bit_flip_in_any_record_byte(ids, size):
    record = pack_record(3, np.array(ids))
    assert (len(record), unpack_record(record)[0], list(unpack_record(record)[1])) == (
        size,
        3,
        ids,
    )
    assert record[8:12] != zlib.crc32(record[:8]).to_bytes(4, "little")
    for offset in range(size):
        with pytest.raises(CorruptRecordError):
            unpack_record(
                record[:offset] + bytes([record[offset] ^ 1]) + record[offset + 1 :]
            )


def test_empty_input_writes_no_records_and_existing_output_is_rejected(spark, tmp_path):
    write_token_records(make_documents(spark, []), str(tmp_path), word_vocabulary(), 1)
    assert not read_token_records(spark, str(tmp_path)).collect()
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_records(
            make_documents(spark, ["x"]), str(tmp_path), word_vocabulary(), 1
        )


def test_round_trip_query_matches_reference_tokenizer(spark, sample_dir):
    ids = reference_token_ids(
        row["text"] for row in sample_rows(sample_dir, "documents")
    )
    offsets = accumulate(map(len, ids), initial=0)
    actual = collect_rows(queries.token_record_round_trip(spark, sample_dir), "doc_id")
    assert [row[1:] for row in actual] == [
        (next(offsets), len(tokens), zlib.crc32(np.array(tokens, "<u4")))
        for tokens in ids
    ]
