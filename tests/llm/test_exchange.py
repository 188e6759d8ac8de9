"""What chunks and shards exchange grows with the keys, not with the number of shards."""

import numpy as np

from retention.llm.exchange import by_shard, question, shard_of


def test_only_shards_with_keys_are_asked():
    keys = np.array([5, 9, 5, 1 << 40, -3])
    asked = question(7, keys, 1_000_000)
    assert asked.num_rows <= 4 and asked["chunk"].to_pylist() == [7] * asked.num_rows
    told = {k: (s, m) for s, own, many in zip(*(asked[c].to_pylist() for c in ("shard", "keys", "many"))) for k, m in zip(own, many)}
    distinct = np.unique(keys)
    assert told == {k: (s, k == 5) for k, s in zip(distinct.tolist(), shard_of(distinct, 1_000_000).tolist())}


def test_a_shard_gets_all_of_its_share_and_no_keys_give_no_rows():
    table = by_shard(1, np.array([4, 2, 4]), {"x": np.array([10, 20, 30])})
    assert table.to_pydict() == {"chunk": [1, 1], "shard": [2, 4], "x": [[20], [10, 30]]}
    assert question(1, np.zeros(0, np.int64), 9).num_rows == 0
