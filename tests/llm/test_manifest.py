"""The manifest against a tree built level by level. All documents are made up for the tests."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest

from pluvia.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, found string, leaf string"


def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf(*values):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def raised(nodes, width=16):
    """The root over ``nodes`` and, for each, its levels of (left siblings, right siblings)."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, k in enumerate(at):
            run = k // width * width
            paths[i].append((nodes[run:k], nodes[k + 1:run + width]))
            at[i] = k // width
        nodes = [sha(*nodes[k:k + width]) for k in range(0, len(nodes), width)]
    return nodes[0], paths


def brute_force(rows):
    trees = defaultdict(list)
    for doc, source, lang, n, text, found, _ in rows:
        trees[source].append((doc, leaf(doc, source, lang, n, text), leaf(doc, source, lang, n, found)))
    order = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    built = {s: raised([x[1] for x in sorted(trees[s])]) for s in order}
    root, tops = raised([built[s][0] for s in order])
    out = []
    for source, top in zip(order, tops):
        subroot, paths = built[source]
        for (doc, own, claimed), path in zip(sorted(trees[source]), paths):
            folded = claimed
            for left, right in path + top:
                folded = sha(*left, folded, *right)
            proof = sha(*(s for left, right in path + top for s in left + right))
            out.append((doc, own, subroot, root, proof, folded, folded == root))
    return sorted(out)


def audit(spark, rows, levels=3):
    return manifest.audit_documents(spark.createDataFrame(rows, SCHEMA), {"text": "found"}, levels)


@pytest.mark.parametrize("levels", [1, 3])
def test_manifest_equals_brute_force(spark, levels):
    sizes = {None: 1, "": 16, "a": 17, "é": 273, "z": 2, "hot": 4200} | {f"s{i}": 1 for i in range(20)}
    rows, doc = [], 0
    for source, n in sizes.items():
        for _ in range(n):
            doc += 1
            text = None if doc % 50 == 0 else "Ab" * (doc % 7)
            rows.append((doc, source, None if doc % 3 else "en", doc % 5 or None, text, text.lower() if text and doc % 4 == 0 else text, "x"))
    assert sorted(map(tuple, audit(spark, rows, levels).collect())) == brute_force(rows)


def test_places_in_the_log():
    for leaves in [1, 2, 16, 17, 255, 256, 257, 300, 4095, 4096]:
        for height in {manifest.height_of(leaves), 3}:
            log = manifest.append_nodes([b"%064d" % i for i in range(leaves)], height)
            level = [b"%064d" % i for i in range(leaves)]
            for k in range(height + 1):
                assert [log[manifest.postorder_place(k, i, leaves, height)] for i in range(len(level))] == level
                level = [manifest.digest(b"".join(level[i:i + 16])) for i in range(0, len(level), 16)]


def test_one_document_repeated_rows_and_empty_table(spark):
    one = [(1, None, None, None, None, None, None)]
    row = audit(spark, one).first()
    assert row.leaf == row.root == row.subroot == row.folded_root == leaf(1, None, None, None, None) and row.verified
    twice = [(1, "a", "en", 1, "x" * 100_000, "x", "")] * 2 + [(None, "a", "en", 1, "y", "y", "")]
    assert [r.verified for r in audit(spark, twice).orderBy("doc_id").collect()] == [True, False, False]
    assert audit(spark, one).limit(0).count() == 0
    assert manifest.audit_documents(spark.createDataFrame([], SCHEMA)).count() == 0
