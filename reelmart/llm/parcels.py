"""Hash-partition billions of small records without creating a Spark row for each.

Records for the same bucket are shuffled together as a compressed batch, called a parcel. With very many buckets, each
sender would have too few records per bucket, so parcels are routed through intermediate relays, as in a tree
aggregation. Each sender and relay processes about one bucket's worth of records and emits a bounded number of parcels.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from reelmart.llm.arrays import pack, runs, unpack
from reelmart.llm.tasks import map_groups

PARCEL_SCHEMA = "bucket long, kind int, content binary"
_PARCEL_TYPE = pa.struct(
    {"bucket": pa.int64(), "kind": pa.int32(), "content": pa.binary()}
)


@dataclass(frozen=True)
class BucketRouter:
    """Routes several ``kinds`` of records to ``buckets`` by the unsigned 64-bit hashes that ``address`` returns."""

    kinds: tuple[np.dtype, ...]
    address: Callable[[np.ndarray], np.ndarray]
    buckets: int
    fan_out: int

    def send(self, sender_id: int, *records: np.ndarray) -> pa.RecordBatch:
        """Pack one record array per kind into parcels. Sender ids should be evenly distributed."""
        return self._parcels(sender_id, records, self._spans()[0])

    def deliver(
        self, parcels: DataFrame, func: Callable[..., pa.Table], schema: str
    ) -> DataFrame:
        """Shuffle parcels to their buckets, then call ``func`` with each bucket id and one record array per kind."""
        for span in self._spans()[1:]:
            parcels = map_groups(
                parcels, ["bucket"], partial(self._relay, span=span), PARCEL_SCHEMA
            )
        return map_groups(
            parcels,
            ["bucket"],
            lambda bucket_parcels: func(*self._open(bucket_parcels)),
            schema,
        )

    def _spans(self) -> list[int]:
        """Return, per hop, how many adjacent buckets share a parcel. The same number of relays serves those buckets."""
        spans = [math.ceil(self.buckets / self.fan_out)]
        while spans[-1] > 1:
            spans.append(math.ceil(spans[-1] / self.fan_out))
        return spans

    def _parcels(
        self, sender_id: int, records: Sequence[np.ndarray], span: int
    ) -> pa.RecordBatch:
        rows = []
        for kind, kind_records in enumerate(records):
            buckets = (
                (self.address(kind_records) >> 32) * np.uint64(self.buckets) >> 32
            ).astype(np.int64)
            next_hops = buckets - buckets % span + sender_id % span
            order = np.argsort(next_hops, kind="stable")
            for start, size in zip(*runs(next_hops[order])):
                rows.append(
                    (
                        int(next_hops[order[start]]),
                        kind,
                        pack(kind_records.take(order[start : start + size])),
                    )
                )
        return pa.RecordBatch.from_struct_array(pa.array(rows, _PARCEL_TYPE))

    def _relay(self, parcels: pa.Table, span: int) -> pa.Table:
        relay_id, *records = self._open(parcels)
        return pa.table(self._parcels(relay_id, records, span))

    def _open(self, parcels: pa.Table) -> tuple:
        def unpack_records(kind: int, dtype: np.dtype) -> np.ndarray:
            payloads = parcels.filter(pc.equal(parcels["kind"], kind))["content"]
            return np.frombuffer(
                b"".join(unpack(payload.as_py(), dtype) for payload in payloads), dtype
            )

        return parcels["bucket"][0].as_py(), *(
            unpack_records(kind, dtype) for kind, dtype in enumerate(self.kinds)
        )
