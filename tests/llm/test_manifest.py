import hashlib

import pytest
from pyspark.sql import functions as F

from propensity.llm import manifest


def _hash(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(leaves, fanout):
    """Root of a plain tree and, for each leaf, its siblings by level."""
    level, places, siblings = leaves, list(range(len(leaves))), [[] for _ in leaves]
    while len(level) > 1:
        for k, place in enumerate(places):
            start = place // fanout * fanout
            siblings[k] += [d for at, d in enumerate(level[start : start + fanout], start) if at != place]
            places[k] = place // fanout
        level = [_hash(level[at : at + fanout]) for at in range(0, len(level), fanout)]
    return level[0], siblings


def _expected(rows, fanout):
    """(key, group) -> leaf, subroot, root and digest of the proof, by plain loops."""
    def leaf(row):
        return _hash("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row)
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
        groups.setdefault(row[1], []).append((row, leaf(row)))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: _tree([d for _, d in groups[g]], fanout) for g in names}
    root, above = _tree([trees[g][0] for g in names], fanout)
    return sorted((repr(row), digest, trees[g][0], root, _hash(below + above[k])) for k, g in enumerate(names)
                  for (row, digest), below in zip(groups[g], trees[g][1]))


@pytest.mark.parametrize("fanout", [2, 3, 16])
def test_proofs_equal_those_of_a_plain_tree_and_lead_to_the_root(spark, fanout):
    sizes = {None: 1, "b": 2, "hot": 83, "é": 17, "": 3, "c": 16, "d": 9}
    rows = [(k, g, f"tëxt {k % 7}" if k % 5 else None) for k, g in enumerate(g for g, n in sizes.items() for _ in range(n))]
    rows += [rows[20], (None, "hot", "unnumbered"), (None, "hot", "unnumbered too")]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string").repartition(4)
    docs = docs.withColumn("leaf", manifest.row_digest(["doc_id", "source", "text"])).withColumn("root", F.lit("mine"))
    found = manifest.build_manifest(docs, fanout=fanout).withColumn("proof_sha256", manifest.proof_digest(F.col("proof")))
    found = found.withColumn("folded", manifest.fold(F.col("leaf"), F.col("proof"))).collect()
    assert sorted((repr((r.doc_id, r.source, r.text)), r.leaf, r.subroot, r.root, r.proof_sha256) for r in found) == _expected(rows, fanout)
    assert all(r.folded == r.root for r in found)


def test_a_changed_row_no_longer_leads_to_the_root(spark):
    docs = spark.range(40).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"), manifest.row_digest(["id"]).alias("leaf"))
    changed = F.when(F.col("doc_id") == 7, F.sha2(F.lit("x"), 256)).otherwise(F.col("leaf"))
    found = manifest.build_manifest(docs).filter(manifest.fold(changed, F.col("proof")) != F.col("root"))
    assert [r.doc_id for r in found.collect()] == [7]


def test_a_single_row_is_its_own_root_and_no_rows_have_none(spark):
    docs = spark.range(1).select(F.col("id").alias("doc_id"), F.lit(None).cast("string").alias("source"),
                                 manifest.row_digest(["id"]).alias("leaf"))
    row = manifest.build_manifest(docs).first()
    assert row.leaf == row.subroot == row.root and row.proof == []
    assert manifest.build_manifest(docs.filter("doc_id > 5")).collect() == []
