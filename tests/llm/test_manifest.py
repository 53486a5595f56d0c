import hashlib

import pytest
from pyspark.sql import functions as F

from quarry.llm import manifest

COLUMNS = "doc_id long, source string, lang string, n_chars long, text string, size int, tree string"


def sha(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    fields = [row[0], row[1], row[2], row[3], text]
    return sha("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields)


def climb(nodes):
    """The last node over these, and each one's siblings: lists of (run, place) from its own run upwards."""
    paths, level = [[] for _ in nodes], list(nodes)
    at = list(range(len(nodes)))
    while len(level) > 1:
        runs = [level[i:i + 16] for i in range(0, len(level), 16)]
        for path, i in zip(paths, at):
            path.append((runs[i // 16], i % 16))
        at, level = [i // 16 for i in at], [sha(run) for run in runs]
    return level[0], paths


def expected(rows, changed):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in order:
        held = sorted(groups[source], key=lambda r: r[0])
        trees.append((held, *climb([leaf(r, r[4]) for r in held])))
    root, tops = climb([top for _, top, _ in trees])
    found = {}
    for (held, top, paths), above in zip(trees, tops):
        for row, path in zip(held, paths):
            folded = leaf(row, changed(row))
            siblings = []
            for run, i in path + above:
                siblings += run[:i] + run[i + 1:]
                folded = sha(run[:i] + [folded] + run[i + 1:])
            found[row[0]] = (leaf(row, row[4]), top, root, sha(siblings), folded, folded == root)
    return found


@pytest.mark.parametrize("climbers", [4096, 3])
@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 40}, {"a": 1, None: 1}, {"b": 300, "a": 16, None: 17, "é": 1, "Z": 5},
                                   {f"s{i}": 1 + i % 3 for i in range(40)}])
def test_proofs_equal_direct_computation(spark, monkeypatch, sizes, climbers):
    monkeypatch.setattr(manifest, "CLIMBERS", climbers)
    rows, texts = [], ["Some Text", "", None, "plain", "É und ß\n"]
    for source, size in sizes.items():
        rows += [(7 * len(rows) % 1009 + i * 1009, source, "en" if i % 4 else None, i, texts[i % 5], 1, "x") for i in range(size)]
    docs = spark.createDataFrame(rows, COLUMNS).repartition(5)
    changed = F.translate("text", "ST", "st")
    found = manifest.leaf([F.col(name) for name in manifest.FIELDS[:-1]] + [changed])
    got = {r.doc_id: tuple(r)[1:] for r in manifest.verify(docs, found).collect()}
    assert got == expected(rows, lambda r: r[4] and r[4].replace("S", "s").replace("T", "t"))


def test_empty_table_and_repeated_rows(spark):
    row = (3, "a", None, None, "x" * 100_000, 1, "y")
    docs = spark.createDataFrame([row, row, (None, *row[1:])], COLUMNS)
    digest = manifest.leaf([F.col(name) for name in manifest.FIELDS])
    assert [r.verified for r in manifest.verify(docs, digest).collect()] == [True] * 3
    assert manifest.verify(docs.limit(0), digest).count() == 0
