import random
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyloom.llm import merkle
from tests.llm.rows import empty_documents, odd_documents


def digest(*values):
    return sha256("".join(values).encode()).hexdigest()


def leaf(r):
    def written(value):
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    return digest(*(written(r[c]) for c in merkle.LEAF_FIELDS))


def tree_root(nodes, steps=None, place=0):
    """Top node, with the siblings met on the way from ``place`` added to ``steps``."""
    while len(nodes) > 1:
        pair = nodes[place & ~1 : (place & ~1) + 2]
        if steps is not None:
            steps += [n for k, n in enumerate(pair) if k != place & 1]
        nodes = [digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
        place >>= 1
    return nodes[0]


def expected(rows):
    """Sorted ``doc_id, leaf, subroot, root, siblings``."""
    trees = {}
    for r in rows:
        trees.setdefault(r.lang, []).append((r.doc_id is not None, r.doc_id or 0, leaf(r)))
    names = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    leaves = {lang: [x[2] for x in sorted(trees[lang])] for lang in names}
    subroots = [tree_root(leaves[lang]) for lang in names]
    found = []
    for k, lang in enumerate(names):
        for place, (named, doc_id, own) in enumerate(sorted(trees[lang])):
            steps = []
            tree_root(leaves[lang], steps, place)
            root = tree_root(subroots, steps, k)
            found.append((doc_id if named else -1, own, subroots[k], root, "".join(steps)))
    return sorted(found)


def check(docs, levels=merkle.LEVELS):
    proofs = merkle.document_proofs(docs, levels=levels)
    got = proofs.withColumn("folded", merkle.folded(F.col("claimed"), F.col("proof"))).collect()
    assert all(r.folded == r.root for r in got)
    found = []
    for r in got:
        siblings = "".join((step.left or "") + (step.right or "") for step in r.proof)
        found.append((-1 if r.doc_id is None else r.doc_id, r.leaf, r.subroot, r.root, siblings))
    assert sorted(found) == expected(docs.collect())


@pytest.mark.parametrize("levels", [2, 10])
def test_matches_trees_built_level_by_level(spark, levels):
    langs = ["en"] * 37 + ["de"] * 16 + [None] * 5 + ["ж"] + [""] * 2
    random.Random(3).shuffle(langs)
    rows = [(i * 31 % 61, f"text {i}", lang, None if i % 7 else "web", i) for i, lang in enumerate(langs)]
    check(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long"), levels)


def test_odd_documents(spark):
    check(odd_documents(spark))
    assert merkle.document_proofs(empty_documents(spark)).collect() == []


def test_changed_row_leads_to_another_root(spark):
    docs = odd_documents(spark)
    claimed = merkle.leaf_digest(*[F.lit("changed") if c == "text" else F.col(c) for c in merkle.LEAF_FIELDS])
    proofs = merkle.document_proofs(docs, claimed)
    assert proofs.where(merkle.folded(F.col("claimed"), F.col("proof")) == F.col("root")).count() == 0


def test_places_follow_the_order_of_completion():
    for leaves in (1, 2, 3, 5, 8, 13, 64, 100):
        for height in ((leaves - 1).bit_length(), 9):
            names = [[str(i) for i in range(leaves)]]
            while len(names) <= height:
                below = names[-1]
                names.append([digest(*below[i : i + 2]) for i in range(0, len(below), 2)])
            log = np.array(merkle.completed_nodes(names[0], height))
            assert len(log) == sum(map(len, names))
            for level, row in enumerate(names):
                assert log[merkle.log_places(level, leaves)].tolist() == row
