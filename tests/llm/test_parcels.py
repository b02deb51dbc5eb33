import numpy as np
import pyarrow as pa
import pytest

from framelytics.llm.parcels import ShuffleRoute, unpack_messages
from framelytics.runtime import ship_library


@pytest.mark.parametrize("size, fan_out", [(1, 1), (10, 10), (10, 3), (16, 3)])
def test_delivers_each_entry_exactly_once_with_sender_id(spark, size, fan_out):
    route = ShuffleRoute("id", "target", {"value": "bigint"}, size, fan_out)

    def pack_messages(group):
        values = np.arange(7 * group["id"][0].as_py())
        return route.pack(group, values**2 % size, value=values)

    ship_library(spark)
    delivered = route.deliver(
        spark.range(size).groupBy("id").applyInArrow(pack_messages, route.schema)
    ).toArrow()
    expected = [
        (value, sender, value**2 % size)
        for sender in range(size)
        for value in range(7 * sender)
    ]
    assert sorted(zip(*unpack_messages(delivered, "value", "id", "target"))) == sorted(
        expected
    )


def test_batches_entries_with_millions_of_receivers():
    n_receivers, n_entries = 25_000_000, 700_000
    receivers = np.random.default_rng(0).integers(0, n_receivers, n_entries)
    packed = ShuffleRoute("id", "target", {"value": "bigint"}, n_receivers).pack(
        pa.table({"id": [3]}), receivers, value=receivers
    )
    assert packed.num_rows <= n_entries / 100
    assert np.array_equal(
        np.sort(unpack_messages(packed, "value")[0]), np.sort(receivers)
    )
