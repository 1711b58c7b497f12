import io
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tenderlake.llm import corpus, queries
from tenderlake.llm.bit_packing import (
    BLOCK_IDS,
    ShardReader,
    ShardWriter,
    min_bit_width,
    pack_bits,
    unpack_bits,
)
from tenderlake.llm.token_files import read_token_files, write_token_files
from tenderlake.llm.vocabulary import tokenizer_file
from tests.llm.made_up import EDGE_CASE_ROWS


@pytest.fixture(scope="module")
def path():
    return tokenizer_file(corpus.WORD_TOKENIZER)


@pytest.mark.parametrize(
    ("size", "bits"), [(1, 1), (2, 1), (3, 2), (65_536, 16), (65_537, 17)]
)
def test_min_bit_width_for_vocabulary_size(size, bits):
    assert min_bit_width(size) == bits


@pytest.mark.parametrize("bits", range(1, 33))
def test_bit_packing_is_little_endian_and_round_trips(bits):
    for count in (0, 1, 7, 8, 9, 100):
        ids = np.random.default_rng(count).integers(1 << bits, size=count)
        expected_int = sum(
            int(value) << (bits * index) for index, value in enumerate(ids)
        )
        packed = pack_bits(ids, bits)
        assert packed == expected_int.to_bytes(-(-count * bits // 8), "little")
        assert unpack_bits(packed, bits, count).tolist() == ids.tolist()


@pytest.mark.parametrize("size", [3 * BLOCK_IDS, 3 * BLOCK_IDS + 5])
def test_shard_reader_supports_range_reads(size):
    ids = np.random.default_rng(1).integers(1 << 13, size=size)
    sink = pa.BufferOutputStream()
    writer = ShardWriter(sink, 13)
    for doc_id, doc_tokens in enumerate(np.split(ids, [3, 5000])):
        writer.add(pa.array([doc_id]), np.array([len(doc_tokens)]), doc_tokens)
    assert writer.finish() == {"n_tokens": size, "first_doc_id": 0, "last_doc_id": 2}

    reader = ShardReader(pa.BufferReader(sink.getvalue()))
    boundaries = [0, 1, BLOCK_IDS - 1, BLOCK_IDS, BLOCK_IDS + 1, size - 1, size]
    for start in boundaries:
        for stop in boundaries[boundaries.index(start) :]:
            assert reader.ids(start, stop).tolist() == ids[start:stop].tolist()
    with pytest.raises(IndexError):
        reader.ids(0, size + 1)
    with pytest.raises(ValueError, match="not a complete"):
        ShardReader(pa.PythonFile(io.BytesIO(sink.getvalue()[:-1]), "r"))


def test_edge_case_rows_round_trip_in_order(spark, odd_documents, path, tmp_path):
    output_dir = tmp_path / "token corpus"
    write_token_files(odd_documents, str(output_dir), path, end_id=2, shard_documents=1)
    # Simulate a partial file left by a task attempt that lost its executor.
    (output_dir / "shard-000000-lost.tokens").write_bytes(b"torn")

    sorted_rows = sorted(
        EDGE_CASE_ROWS, key=lambda row: (row[0] is None, row[0], row[1] or "")
    )
    tokenizer = Tokenizer.from_file(path)
    ids = [[*tokenizer.encode(text or "").ids, 2] for _, text in sorted_rows]
    starts = accumulate(map(len, ids), initial=0)
    expected = [
        (row[0], start, len(tokens), tokens)
        for row, start, tokens in zip(sorted_rows, starts, ids)
    ]

    def read_rows(doc_ids=None):
        rows = read_token_files(spark, str(output_dir), doc_ids).collect()
        rows.sort(key=lambda row: row.start)
        return [(*row[:3], np.frombuffer(row.ids, "<u4").tolist()) for row in rows]

    assert read_rows() == expected
    assert read_rows((5, 7)) == [row for row in expected if row[0] in (5, 6, 7)]
    with pytest.raises(FileExistsError):
        write_token_files(odd_documents, str(output_dir), path, end_id=2)


def test_empty_input_writes_empty_corpus(spark, no_documents, path, tmp_path):
    write_token_files(no_documents, str(tmp_path), path, end_id=2)
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_index_checksums_match_reference_tokenizer(spark, small_dir, path, tmp_path):
    texts = (
        pq.read_table(f"{small_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    encodings = Tokenizer.from_file(path).encode_batch(texts)
    ids = [np.array([*encoding.ids, 2], "<u4") for encoding in encodings]
    rows = sorted(queries.token_file_index(spark, small_dir, str(tmp_path)).collect())
    assert [row.ids_crc32 for row in rows] == list(map(zlib.crc32, ids))
    total_bytes = sum(file.stat().st_size for file in tmp_path.glob("*.tokens"))
    assert total_bytes == pytest.approx(2 * sum(map(len, ids)), rel=0.02)
