import random
from collections import defaultdict

import numpy as np
import pyarrow.dataset as ds
import pytest

from tests.llm.support import edge_case_documents, table
from tests.support.compare import assert_same_rows
from tillroll.llm import sharding
from tillroll.storage.workspace import checkpoint


def group_by_shard(sharded):
    shards = defaultdict(list)
    ordered = sharded.orderBy("shard", "slot").collect()
    for row in ordered:
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    assert [row.curve_index for row in ordered] == sorted(
        row.curve_index for row in ordered
    )
    return shards


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(dimensions, bits):
    cells = np.indices([2**bits] * dimensions).reshape(dimensions, -1)
    index = sharding.hilbert_index(cells, bits)
    assert sorted(index) == list(range(cells.shape[1]))
    assert (np.abs(np.diff(cells[:, index.argsort()])).sum(axis=0) == 1).all()


@pytest.mark.parametrize("law", ["bytes", "rows"])
def test_shards_are_balanced_with_skewed_keys(spark, large_data, law):
    rng = random.Random(0)
    sources = (None, "a", "b", "é")
    scores = (None, float("nan"), -1.5, 0.0, 9.0)
    records = [
        (n, "é" * (n % 20), rng.choice(sources), rng.choice(scores)) for n in range(700)
    ]
    records += [(0, "hot", "a", 0.0)] * 350
    docs = table(spark, records, "doc_id long, text string, source string, mark double")
    shards = group_by_shard(
        sharding.assign_shards(docs, ["source", "mark", "doc_id"], 16, law=law)
    )
    assert sorted(shards) == list(range(16)) and sum(map(len, shards.values())) == len(
        records
    )
    if law == "rows":
        assert set(map(len, shards.values())) == {65, 66}
    else:
        sizes = [
            sum(len(row.text.encode()) + 1 for row in shard)
            for shard in shards.values()
        ]
        assert np.abs(sizes - np.mean(sizes)).max() <= 39


def test_filter_on_either_dimension_skips_most_files(spark, tmp_path):
    grid = spark.range(1024).selectExpr(
        "id as doc_id", "'' as text", "id % 32 x", "id div 32 y"
    )
    sharded = checkpoint(sharding.assign_shards(grid, ["x", "y"], 16))
    for bounds in sharding.shard_bounds(sharded, ["x", "y"]).collect():
        assert (
            bounds.rows,
            bounds.x.max - bounds.x.min,
            bounds.y.max - bounds.y.min,
        ) == (64, 7, 7)
    sharding.write_shards(sharded, str(tmp_path / "shards"))
    dataset = ds.dataset(tmp_path / "shards")
    assert dataset.count_rows() == 1024
    for column in "xy":
        pruned = (
            fragment.subset(ds.field(column) == 9)
            for fragment in dataset.get_fragments()
        )
        assert sum(bool(fragment.row_groups) for fragment in pruned) == 4


def test_assigns_every_edge_case_row_to_a_shard(odd_docs):
    shards = group_by_shard(sharding.assign_shards(odd_docs, ["doc_id"], 16))
    assigned_rows = [
        (row.doc_id, row.text) for shard in shards.values() for row in shard
    ]
    assert_same_rows(assigned_rows, edge_case_documents())
    assert set(shards) <= set(range(16))


def test_handles_empty_corpus_and_rejects_index_overflow(no_docs):
    assert not sharding.assign_shards(no_docs, ["doc_id"], 4).collect()
    with pytest.raises(ValueError, match="63 bits"):
        sharding.assign_shards(no_docs, ["doc_id", "text"], 4, bits=32)
