"""Results of the jobs over a data folder, recomputed in plain Python from small made-up tables."""

import os
import re
import zlib
from base64 import b32encode
from hashlib import sha1, sha256
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyloom.llm import jobs
from tests.llm import test_fill_in_middle, test_merkle
from tests.llm.rows import odd_documents

PAGES = ["<p>one</p>", None, "", "<p>one</p>", "żółć" * 500, "<p>two</p>", None, "<p>one</p>"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    docs = odd_documents(spark).where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    docs.withColumn("n_chars", F.length("text")).write.parquet(f"{path}/documents.parquet")
    pages = [(i * 3, f"http://example.org/{i}", html) for i, html in enumerate(PAGES)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{path}/pages.parquet")
    return path


@pytest.fixture(scope="module")
def documents(spark, folder):
    return {r.doc_id: r for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


@pytest.fixture(scope="module")
def tokenizer():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    found = Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"]) / jobs.WORD_TOKENIZER))
    found.no_truncation()
    found.no_padding()
    return found


def rows(df, *columns):
    """The named columns by the first one, of which no value may occur twice."""
    found = df.select(*columns).collect()
    by_key = {r[0]: tuple(r)[1:] for r in found}
    assert len(by_key) == len(found)
    return by_key


def hexed(text):
    return sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def test_exact_copies(spark, folder, documents):
    texts = {i: re.sub(r"[\x20\x09-\x0D]+", " ", r.text or "") for i, r in documents.items()}
    groups = {}
    for i, text in texts.items():
        groups.setdefault(text, []).append(i)
    got = rows(jobs.deduplicate_exact(spark, folder), "doc_id", "keep_id", "group_size", "kept", "text_sha256")
    assert got == {
        i: (min(groups[t]), len(groups[t]), i == min(groups[t]), hexed(t)) for i, t in texts.items()
    }
    assert max(map(len, groups.values())) > 1


def test_encoded_documents(spark, folder, documents, tokenizer):
    expected = {}
    for i, r in documents.items():
        ids = tokenizer.encode(r.text or "", add_special_tokens=False).ids
        expected[i] = len(ids), hexed(np.array(ids, "<u4").tobytes()), hexed(tokenizer.decode(ids, skip_special_tokens=False))
    assert rows(jobs.encode_documents(spark, folder), "doc_id", "n_tokens", "ids_sha256", "decoded_sha256") == expected


def test_token_files(spark, folder, documents, tokenizer):
    expected, start = {}, 0
    for i in sorted(documents):
        ids = [*tokenizer.encode(documents[i].text or "", add_special_tokens=False).ids, jobs.END_OF_DOCUMENT]
        expected[i] = start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert rows(jobs.write_token_ids(spark, folder), "doc_id", "start", "n_tokens", "ids_crc32") == expected


def test_packaged_pages(spark, folder):
    payloads = {i * 3: (html or "").encode() for i, html in enumerate(PAGES)}
    expected = {}
    for i, payload in payloads.items():
        first = max(k for k, other in payloads.items() if other == payload)
        kind = ("response", None) if i == first else ("revisit", first)
        expected[i] = len(payload), b32encode(sha1(payload).digest()).decode(), *kind
    got = rows(jobs.package_pages(spark, folder), "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert got == expected


def test_shards(spark, folder, documents):
    placed = jobs.shard_documents(spark, folder)
    got = rows(placed, "doc_id", "size", "text_crc32", "law", "grown_shard")
    texts = {i: (r.text or "").encode() for i, r in documents.items()}
    assert got == {i: (len(t) + 16, zlib.crc32(t), "bytes", None) for i, t in texts.items()}
    slots = {}
    for shard, slot in rows(placed, "doc_id", "shard", "slot").values():
        slots.setdefault(shard, []).append(slot)
    assert set(slots) <= set(range(40))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_reordered_documents(spark, folder, documents):
    columns = "doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"
    expected = {}
    for i, r in documents.items():
        *cuts, output = test_fill_in_middle.expected(i, r.text)
        expected[i] = *cuts, hexed(output), hexed(r.text or "")
    assert rows(jobs.reorder_documents(spark, folder), *columns) == expected


def test_proofs(spark, folder, documents):
    """Rows whose number of characters is altered fail, unless it is null."""
    expected = {i: (*roots, hexed(siblings)) for i, *roots, siblings in test_merkle.expected(documents.values())}
    proofs = jobs.prove_documents(spark, folder)
    assert rows(proofs, "doc_id", "leaf", "subroot", "root", "proof_sha256") == expected
    for i, (folded, root, verified) in rows(proofs, "doc_id", "folded_root", "root", "verified").items():
        altered = zlib.crc32(str(i).encode()) % jobs.ALTERED_SHARE == 0 and documents[i].n_chars is not None
        assert verified == (folded == root) == (not altered)
