"""The Merkle manifest against trees built in plain Python, for many group sizes and odd rows."""

from __future__ import annotations

import hashlib

import pytest

from revscope.llm import merkle_manifest
from revscope.llm.merkle_manifest import DatasetManifest, path_digest

COLUMNS = ["doc_id", "lang", "text"]


def h(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row, columns=COLUMNS) -> str:
    values = [row[c] for c in columns]
    return h("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes: list[str], fan_out: int) -> tuple[str, list[list[str]]]:
    """The top of a tree, and for each bottom node its siblings, level by level."""
    siblings, line = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(line):
            low = at - at % fan_out
            siblings[i] += nodes[low:at] + nodes[at + 1 : low + fan_out]
            line[i] = at // fan_out
        nodes = [h("".join(nodes[i : i + fan_out])) for i in range(0, len(nodes), fan_out)]
    return nodes[0], siblings


def expected(rows, fan_out=2, columns=COLUMNS):
    """Key, leaf, subroot, root and digest of siblings of each row."""
    first = lambda value: (value is not None, value)
    groups, out = {}, []
    for row in sorted(rows, key=lambda r: (first(r["doc_id"]), leaf(r, columns))):
        groups.setdefault(row["lang"], []).append((row["doc_id"], leaf(row, columns)))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {name: tree([x for _, x in groups[name]], fan_out) for name in names}
    root, above = tree([trees[name][0] for name in names], fan_out)
    for name, rest in zip(names, above):
        subroot, siblings = trees[name]
        out += [(*node, subroot, root, h("".join(own + rest))) for node, own in zip(groups[name], siblings)]
    return sorted(out, key=str)


@pytest.mark.parametrize("fan_out", [2, 3])
def test_trees_match_plain_python(spark, scratch, monkeypatch, fan_out):
    monkeypatch.setattr(merkle_manifest, "BLOCK_LEVELS", 2)
    sizes = {"en": 70, "de": 17, "é": 16, "z": 9, "fr": 5, "es": 4, "it": 3, "pt": 2, "nl": 1, None: 6, "": 3}
    rows = [{"doc_id": i * 7 % 1009, "lang": g, "text": f"text {i}"} for i, g in enumerate(g for g, n in sizes.items() for _ in range(n))]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    manifest = DatasetManifest.write(docs, f"{scratch}/manifest", COLUMNS, fan_out=fan_out)
    checked = manifest.verify(docs).withColumn("proof", path_digest("path")).collect()
    assert sorted([(r.key, r.leaf, r.subroot, r.root, r.proof) for r in checked], key=str) == expected(rows, fan_out)
    assert all(r.verified and r.folded_root == r.root for r in checked)


def test_changed_missing_and_odd_rows(spark, scratch):
    rows = [(1, "en", "a"), (2, "en", None), (3, "en", ""), (4, None, "x" * 3_000_000), (None, "en", "b"), (5, "de", "c"), (5, "de", "c"), (6, "de", "d"), (6, "de", "e")]
    extra = lambda rows: spark.createDataFrame([(*r, 0, "p", "l") for r in rows], "doc_id long, lang string, text string, position int, leaf string, tree string")
    manifest = DatasetManifest.write(extra(rows), f"{scratch}/manifest", COLUMNS)
    copy = [(1, "en", "A"), (2, "en", ""), *rows[3:]]
    checked = manifest.verify(extra(copy)).collect()
    status = sorted([(str(r.key), r.verified, r.folded_root is None) for r in checked])
    assert status == [
        ("1", False, False), ("2", False, False), ("3", False, True), ("4", True, False), ("5", True, False), ("5", True, False),
        ("6", False, False), ("6", True, False), ("None", True, False),
    ]
    names = [dict(zip(COLUMNS, r)) for r in rows]
    assert sorted([(r.key, r.leaf, r.subroot, r.root) for r in checked], key=str) == [e[:4] for e in expected(names)]


def test_empty_table(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, lang string, text string")
    manifest = DatasetManifest.write(docs, f"{scratch}/manifest", COLUMNS)
    assert manifest.verify(docs).count() == 0
