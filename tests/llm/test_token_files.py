import os
from collections import Counter
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quayside.llm import queries, tokens
from quayside.llm.addressable_codes import FrameReader, encode_frame
from quayside.llm.token_files import (
    open_frame,
    read_manifest,
    read_token_files,
    write_token_files,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    with_conflicting_columns,
    make_documents_df,
    ids_of,
    generate_text,
)


class ByteCountingFile:
    def __init__(self, content):
        self.content, self.bytes_read = content, 0

    def read_at(self, size, offset):
        self.bytes_read += size
        return self.content[offset : offset + size]


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_reference_tokenizer(spark, monkeypatch, name, by_word):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 500)
    monkeypatch.setattr(tokens, "CHUNK_BYTES", 40)
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    encoder = tokens.Encoder(spark, path)
    reference_tokenizer = Tokenizer.from_file(path)
    assert encoder.word_by_word == by_word
    edge_cases = [" ", "\n", "\x1c", "\x85", "\xa0", "́", "'s", "Σ", "İ", "z" * 50]
    edge_cases += ["<|endoftext|>", "<|ENDOFTEXT|>", ". ", "?! "]
    latin_text = st.text(st.characters(max_codepoint=0x24F), max_size=6)
    phrases = st.lists(
        st.text(max_size=4) | latin_text | st.sampled_from(edge_cases)
    ).map("".join)

    @settings(deadline=None, max_examples=300)
    @given(st.lists(phrases, max_size=4))
    def assert_token_ids_match(texts):
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        assert list(map(ids_of, encoder(pa.array(texts, pa.binary())))) == expected

    assert_token_ids_match()


@pytest.mark.parametrize(
    "count, distinct", [(1, 1), (512, 257), (4_097, 4_097), (200_001, 70_000)]
)
def test_frame_reader_decodes_arbitrary_token_ranges(count, distinct):
    rng = np.random.default_rng(0)
    token_ids = rng.permutation(np.arange(count) % distinct * 3)
    content = b"before" + encode_frame(
        [5, None], [tokens.pack_token_ids(token_ids), b""]
    )
    frame = FrameReader(pa.BufferReader(content), 6)
    assert (frame.doc_ids, frame.bounds) == ([5, None], [0, count, count])
    for start, stop in [
        (0, count),
        *np.sort(rng.integers(0, count + 1, (40, 2))).tolist(),
    ]:
        assert np.array_equal(frame.tokens(start, stop), token_ids[start:stop])
    with pytest.raises(IndexError):
        frame[count]
    with pytest.raises(ValueError, match="no frame"):
        FrameReader(pa.BufferReader(content))


def test_random_access_reads_few_bytes_and_frequent_tokens_compress():
    token_ids = np.random.default_rng(1).zipf(1.2, 2**20) % 49_408
    file = ByteCountingFile(encode_frame([1], [tokens.pack_token_ids(token_ids)]))
    assert len(file.content) < 0.85 * 2 * len(token_ids)
    frame = FrameReader(file)
    for index in range(0, len(token_ids), 997):
        file.bytes_read = 0
        assert frame[index] == token_ids[index] and file.bytes_read < 150


def test_round_trips_edge_case_rows_across_files_and_frames(
    spark, configure, tmp_path, plain_ids
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = EDGE_CASE_ROWS + [
        (n, generate_text(n, n % 50), "a") for n in range(300, 20, -1)
    ]
    output_dir = tmp_path / "token files"
    write_token_files(
        with_conflicting_columns(make_documents_df(spark, rows)),
        str(output_dir),
        frame_tokens=500,
    )
    assert len(list(output_dir.glob("*.dac"))) > 1
    (output_dir / "part-00000000-0.dac").write_bytes(
        b"what a lost executor might leave"
    )

    actual = read_token_files(spark, str(output_dir)).orderBy("start").collect()
    expected_doc_ids = sorted(
        (row[0] for row in rows), key=lambda doc_id: (doc_id is None, doc_id or 0)
    )
    assert [row.doc_id for row in actual] == expected_doc_ids
    expected = Counter((doc_id, *plain_ids(text)) for doc_id, text, _ in rows)
    assert Counter((row.doc_id, *ids_of(row.tokens)) for row in actual) == expected

    token_stream = ids_of(b"".join(row.tokens for row in actual))
    for entry in read_manifest(spark, str(output_dir)).collect():
        with open_frame(output_dir.as_uri(), entry.file, entry.position) as frame:
            assert (
                frame[entry.n_tokens // 2]
                == token_stream[entry.start + entry.n_tokens // 2]
            )


def test_splits_duplicate_rows_across_files(spark, configure, tmp_path, plain_ids):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs_df = spark.range(400, numPartitions=4).selectExpr(
        "7 AS doc_id", "'over and over' AS text"
    )
    write_token_files(docs_df, str(tmp_path))
    assert len(list(tmp_path.glob("*.dac"))) > 1

    token_ids = plain_ids("over and over")
    actual = read_token_files(spark, str(tmp_path)).collect()
    expected = [(7, n * len(token_ids), token_ids) for n in range(400)]
    assert (
        sorted((row.doc_id, row.start, ids_of(row.tokens)) for row in actual)
        == expected
    )


def test_handles_empty_input_and_rejects_overwrite(spark, tmp_path):
    write_token_files(make_documents_df(spark, []), str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_files(make_documents_df(spark, EDGE_CASE_ROWS), str(tmp_path))


def test_query_round_trips_all_documents(spark, data_dir, corpus, plain_ids):
    token_ids_per_doc = [plain_ids(doc.text) for doc in corpus]
    expected = [
        (doc.doc_id, start, len(token_ids), crc32(tokens.pack_token_ids(token_ids)))
        for doc, token_ids, start in zip(
            corpus,
            token_ids_per_doc,
            accumulate(map(len, token_ids_per_doc), initial=0),
        )
    ]
    assert (
        sorted(map(tuple, queries.token_file_index(spark, data_dir).collect()))
        == expected
    )
