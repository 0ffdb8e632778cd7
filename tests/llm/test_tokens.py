import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallyloom.llm import simple8b
from tallyloom.llm.bpe import MergeQueueEncoder, encode_and_decode, merge_symbols, pack_ids
from tallyloom.llm.common import tokenizer_file
from tallyloom.llm.token_files import token_file_documents, write_token_files
from tests.llm.rows import empty_documents, odd_documents


@pytest.fixture(scope="module")
def specification():
    return tokenizer_file("word_bpe_49k.json")


def test_encodes_and_decodes_like_the_library(spark, specification):
    tokenizer = Tokenizer.from_str(specification)
    docs = odd_documents(spark)
    expected = []
    for r in docs.collect():
        ids = tokenizer.encode(r.text or "", add_special_tokens=False).ids
        expected.append((r.doc_id, pack_ids(ids), tokenizer.decode(ids, skip_special_tokens=False)))
    got = [(r.doc_id, bytes(r.token_ids), r.decoded) for r in encode_and_decode(docs, specification).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_capitals_with_marks_encode_like_the_library(specification):
    tokenizer = Tokenizer.from_str(specification)
    encoder = MergeQueueEncoder(specification)
    names = ["H\u0331amza", "J\u030c", "T\u0308", "W\u030a", "Y\u030a", "J\u0327\u030ca", "I\u0307", "E\u0301", "h\u0331"]
    for text in [*names, "The Name H\u0331amza, and J\u030c.", "\u0331H \u0331"]:
        assert encoder.encode(text.encode()) == pack_ids(tokenizer.encode(text, add_special_tokens=False).ids), text


def test_merges_skip_stale_pairs():
    # a=0 b=1 c=2; "bc" comes before "ab", so the queued "ab" is stale by then.
    merges = {(1, 2): (0, 12), (0, 1): (1, 10), (0, 12): (2, 99)}
    assert merge_symbols([0, 1, 2], merges) == [99]
    assert merge_symbols([0, 1, 0, 1, 2], merges) == [10, 99]
    assert merge_symbols([], merges) == []


@pytest.mark.parametrize("highest", [1, 300, 2**33, 2**60 - 1, 2**60, 2**64 - 1])
@pytest.mark.parametrize("n", [0, 1, 61, 1024, 5000])
def test_simple8b_round_trip(n, highest):
    values = np.random.default_rng(n).integers(0, highest, n, dtype=np.uint64, endpoint=True)
    values[::3] = 0
    words, offsets, escapes = simple8b.pack(values)
    assert (simple8b.unpack(words, escapes) == values).all()
    if n > 3 * simple8b.BLOCK:  # any block decodes on its own
        block = simple8b.unpack(words[offsets[2] : offsets[3]], escapes)
        assert (block == values[2 * simple8b.BLOCK : 3 * simple8b.BLOCK]).all()


def test_token_files_hold_all_documents_in_order(spark, specification):
    tokenizer = Tokenizer.from_str(specification)
    docs = odd_documents(spark).where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    start, expected = 0, []
    for r in sorted(docs.collect(), key=lambda r: r.doc_id):
        ids = np.array(tokenizer.encode(r.text or "", add_special_tokens=False).ids + [1], "<u4")
        expected.append((r.doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    files = write_token_files(docs, specification, end_id=1)
    assert sorted(map(tuple, token_file_documents(files).collect())) == expected


def test_token_files_of_odd_tables(spark, specification):
    assert token_file_documents(write_token_files(empty_documents(spark), specification, 1)).collect() == []
    docs = odd_documents(spark)
    rows = token_file_documents(write_token_files(docs, specification, 1)).collect()
    assert len(rows) == docs.count()
    assert sum(r.doc_id is None for r in rows) == docs.where("doc_id IS NULL").count()


def test_empty_table(spark, specification):
    assert encode_and_decode(empty_documents(spark), specification).collect() == []
