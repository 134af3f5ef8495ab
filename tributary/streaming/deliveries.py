"""Publishing every message of a topic once, however often it is delivered."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

_DIGEST = 16


def first_deliveries(log: DataFrame, memory_seconds: int = 24 * 3600, groups: int = 64) -> DataFrame:
    """The messages of a topic stream without redeliveries: rows of a partition with an earlier key and value.

    Deliveries are remembered for ``memory_seconds`` of their partition's broker
    time, as 24 bytes each; a redelivery after that may be published again. A
    partition that lags behind the others loses nothing, because its memory
    follows its own time. ``groups`` per partition share the work and the
    memory; choose it so that a group sees some ten thousand messages in that time.
    """
    part = lambda name: F.coalesce(F.md5(name), F.lit("null"))
    digest = F.unhex(F.md5(F.concat(part("key"), part("value"))))
    rows = log.withColumn("_digest", digest).withColumn("_group", F.pmod(F.xxhash64("_digest"), F.lit(groups)))
    published = StructType(log.schema.fields)
    columns = log.columns

    def publish(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        known = _remembered(*state.get) if state.exists else {}
        rows = pd.concat(list(batches)).sort_values("offset")
        times = rows["timestamp"].astype("datetime64[us]").astype("int64").to_numpy()
        first = []
        for digest, time in zip(rows["_digest"], times):
            before = known.get(digest)
            first.append(before is None or time - before > memory_seconds * 1_000_000)
            if first[-1]:
                known[digest] = time
        since = max(times.max(), *known.values()) - memory_seconds * 1_000_000
        kept = {digest: time for digest, time in known.items() if time >= since}
        state.update((b"".join(kept), np.fromiter(kept.values(), np.int64, len(kept)).tobytes()))
        yield rows.loc[np.array(first), columns]

    return (rows.groupBy("partition", "_group")
            .applyInPandasWithState(publish, published, "digests binary, times binary", "append", GroupStateTimeout.NoTimeout))


def _remembered(digests: bytes, times: bytes) -> dict[bytes, int]:
    return {digests[n * _DIGEST:(n + 1) * _DIGEST]: int(time) for n, time in enumerate(np.frombuffer(times, np.int64))}
