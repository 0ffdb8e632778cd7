import hashlib
import re
from collections import defaultdict

from tallyloom.llm.exact_dedup import exact_duplicates, without_exact_copies
from tests.llm.rows import empty_documents, odd_documents


def normalised(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_matches_brute_force(spark):
    docs = odd_documents(spark)
    groups = defaultdict(list)
    for row in docs.collect():
        groups[normalised(row.text)].append(row.doc_id)
    expected = []
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected += [(i, keep, len(ids), i == keep, digest) for i in ids]
    got = [tuple(r) for r in exact_duplicates(docs, hash_all=True).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_hashes_only_texts_with_a_possible_partner(spark):
    docs = odd_documents(spark)
    full = {r[:4]: r.text_sha256 for r in exact_duplicates(docs, hash_all=True).collect()}
    lazy = exact_duplicates(docs).collect()
    assert {r[:4] for r in lazy} == set(full)
    assert all(r.text_sha256 in (None, full[r[:4]]) for r in lazy)
    assert any(r.text_sha256 is None for r in lazy)
    assert all(r.text_sha256 for r in lazy if r.group_size > 1)


def test_one_row_of_each_text_stays(spark):
    docs = odd_documents(spark)
    kept = without_exact_copies(docs)
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert set(rows) <= set(docs.collect())
    smallest = {}
    for row in docs.collect():
        smallest.setdefault(normalised(row.text), []).append(row.doc_id)
    expected = {text: min((i for i in ids if i is not None), default=None) for text, ids in smallest.items()}
    assert len(rows) == len(expected)
    assert {normalised(r.text): r.doc_id for r in rows} == expected


def test_large_groups_are_reduced_before_they_are_moved(spark, capsys):
    without_exact_copies(odd_documents(spark)).explain()
    assert capsys.readouterr().out.count("WindowGroupLimit") == 2


def test_empty_table(spark):
    assert exact_duplicates(empty_documents(spark)).collect() == []
    assert without_exact_copies(empty_documents(spark)).collect() == []
