"""Group the spans of a corpus by key, for workloads with far more spans than documents.

An occurrence is a numpy record. Most have a unique key and are eventually discarded, so they are shuffled in
compressed blocks, and only those that share a key become rows.

Key skew cannot overload a task. Before the shuffle, and again while a bucket is read, the caller's ``thin`` may flag
the occurrences of a hot key as ``crowded``, and all but a few as ``loose``. Those flagged ``loose`` no longer need to
be co-located by key: they are distributed across all buckets and reported as they arrive.

With millions of buckets, a task would write a single record to each. The fan-out of one shuffle is therefore capped at
a few hundred, and more buckets take more shuffles: three for a hundred million. Hot keys are capped at each hop.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from viewtide.llm.arrays import TextBuffer, mix64, is_duplicated, run_starts
from viewtide.llm.tasks import SLICE_BYTES, map_slices, iter_slices
from viewtide.session import get_shuffle_partitions

PLACE = ["doc_id", "version", "start", "end"]
OCCURRENCE = [
    ("doc_id", np.int64),
    ("version", np.int32),
    ("loose", bool),
    ("crowded", bool),
    ("key", np.uint64),
    ("start", np.int32),
    ("end", np.int32),
]

_BLOCK_TEXT_BYTES = 1 << 22
_MOST_PER_KEY_AND_BLOCK = 16
_BUCKET_OCCURRENCES = 1 << 19
_MOST_FAN_OUT = 512
_BLOCKS = "bucket long, block binary"

_BatchBuilder = Callable[[np.ndarray], pa.RecordBatch]


class Route(NamedTuple):
    """A multi-hop shuffle plan for buckets whose ids have ``hops`` digits in base ``fan_out``.

    Each hop shifts one digit of an occurrence's routing hash into its current bucket id, as in a de Bruijn network.
    It reaches its target bucket after the last hop from any starting bucket, and the load is balanced at every hop.
    """

    fan_out: int
    hops: int

    @classmethod
    def to_at_least(cls, bucket_count: int) -> "Route":
        hops = next(hops for hops in count(1) if _MOST_FAN_OUT**hops >= bucket_count)
        return cls(next(base for base in count(1) if base**hops >= bucket_count), hops)

    def next_buckets(
        self, bucket: int, routing_hashes: np.ndarray, hop: int
    ) -> np.ndarray:
        """Return the bucket that follows ``bucket`` at the zero-based ``hop`` for each of ``routing_hashes``."""
        digits = routing_hashes // self.fan_out**hop % self.fan_out
        return bucket * self.fan_out % self.fan_out**self.hops + digits


class Matcher(ABC):
    """Base class for extracting occurrences from texts and reporting those that share a key."""

    fields: list[tuple[str, type]] = OCCURRENCE
    order: list[str] = ["key", *PLACE]
    schema: str
    most_per_key: int = 4096

    @abstractmethod
    def extract(self, batch: pa.RecordBatch) -> np.ndarray:
        """Extract the occurrences from a batch with a binary ``text`` column."""

    @abstractmethod
    def thin(self, occurrences: np.ndarray, limit: int) -> None:
        """Flag sorted occurrences in place so that at most ``limit`` per key are not ``loose``."""

    @abstractmethod
    def report(self, occurrences: np.ndarray) -> pa.RecordBatch:
        """Build output rows. The input is either only ``loose`` occurrences, or all those that share a key, sorted."""

    def match(
        self,
        texts: DataFrame,
        expected_occurrences: float,
        block_bytes: int = _BLOCK_TEXT_BYTES,
    ) -> DataFrame:
        """Report all occurrences in ``texts`` that share a key. ``expected_occurrences`` sets the bucket count."""
        required_buckets = math.ceil(expected_occurrences / _BUCKET_OCCURRENCES)
        route = Route.to_at_least(
            max(required_buckets, get_shuffle_partitions(texts.sparkSession))
        )

        def report_bucket(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return self._sifted(
                batches,
                self.report,
                lambda buffered: self.report(buffered.take(self._in_company(buffered))),
            )

        # An occurrence's route depends on the texts in its block. Sort so that a task retried after executor loss
        # produces the same blocks, regardless of the order of its input rows.
        sorted_texts = texts.sortWithinPartitions(
            *texts.drop("text").columns, length("text")
        )
        blocks = map_slices(
            sorted_texts, partial(self._deal, route=route), _BLOCKS, block_bytes
        )
        for hop in range(1, route.hops):
            blocks = self._relayed(blocks, route, hop)
        return blocks.groupBy("bucket").applyInArrow(report_bucket, self.schema)

    def new_occurrences(
        self,
        batch: pa.RecordBatch,
        texts: TextBuffer,
        starts: np.ndarray,
        ends: np.ndarray,
        **columns: np.ndarray
    ) -> np.ndarray:
        """Build occurrences for spans in a batch's ``texts``. Document fragments need an ``offset`` column."""
        rows = np.searchsorted(texts.ends, starts)
        doc_starts = (
            texts.starts
            - (batch["offset"].to_numpy() if "offset" in batch.column_names else 0)
        )[rows]
        doc_keys = {
            name: batch[name].to_numpy()[rows] for name in ("doc_id", "version")
        }
        occurrences = np.zeros(len(rows), self.fields)
        for name, values in (
            doc_keys
            | {"start": starts - doc_starts, "end": ends - doc_starts}
            | columns
        ).items():
            occurrences[name] = values
        return occurrences

    def _deal(self, batch: pa.RecordBatch, route: Route) -> pa.RecordBatch:
        occurrences = self._joined(
            [self.extract(batch[row_slice]) for row_slice in iter_slices(batch["text"])]
        )
        occurrences = self._thinned(
            occurrences, min(_MOST_PER_KEY_AND_BLOCK, self.most_per_key)
        )
        return _build_shuffle_blocks(
            occurrences,
            route,
            bucket=int(_locality_hashes(occurrences[:1]).sum()),
            hop=0,
        )

    def _relayed(self, blocks: DataFrame, route: Route, hop: int) -> DataFrame:
        def forward_bucket(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            build_blocks = partial(
                _build_shuffle_blocks, route=route, bucket=key[0].as_py(), hop=hop
            )
            return self._sifted(batches, build_blocks, build_blocks)

        return blocks.groupBy("bucket").applyInArrow(forward_bucket, _BLOCKS)

    def _sifted(
        self,
        batches: Iterator[pa.RecordBatch],
        build_loose_batch: _BatchBuilder,
        build_buffered_batch: _BatchBuilder,
    ) -> Iterator[pa.RecordBatch]:
        """Cap hot keys while reading a bucket. Emit ``loose`` occurrences immediately and the rest at the end."""
        buffered = np.empty(0, self.fields)
        for incoming in self._unpacked(
            block.as_py() for batch in batches for block in batch["block"]
        ):
            buffered = self._thinned(
                self._joined([buffered, *incoming]), self.most_per_key
            )
            yield build_loose_batch(buffered.compress(buffered["loose"]))
            buffered = buffered.compress(~buffered["loose"])
        yield build_buffered_batch(buffered)

    def _unpacked(self, blocks: Iterator[bytes]) -> Iterator[list[np.ndarray]]:
        """Decompress blocks and yield their occurrences in batches of up to about twice the target bucket size."""
        arrays, record_count = [], 0
        for block in blocks:
            arrays.append(np.frombuffer(zstandard.decompress(block), self.fields))
            record_count += len(arrays[-1])
            if record_count > 2 * _BUCKET_OCCURRENCES:
                yield arrays
                arrays, record_count = [], 0
        yield arrays

    def _thinned(self, occurrences: np.ndarray, limit: int) -> np.ndarray:
        indices = self._in_company(occurrences)
        matched, passthrough_mask = occurrences.take(indices), np.ones(
            len(occurrences), bool
        )
        passthrough_mask[indices] = False
        # Deduplicate: duplicate rows yield identical occurrences, which must not count as matches.
        matched = matched.compress(run_starts(*(matched[name] for name in self.order)))
        self.thin(matched, limit)
        return self._joined([occurrences.compress(passthrough_mask), matched])

    def _in_company(self, occurrences: np.ndarray) -> np.ndarray:
        """Return the indices, in sort order, of non-``loose`` occurrences that share a key here or are ``crowded``."""
        indices = np.flatnonzero(~occurrences["loose"])
        indices = indices[
            is_duplicated(occurrences["key"][indices]) | occurrences["crowded"][indices]
        ]
        crowded_first = ~occurrences["crowded"][indices]
        return indices[
            np.lexsort(
                [
                    crowded_first,
                    *(occurrences[name][indices] for name in reversed(self.order)),
                ]
            )
        ]

    def _joined(self, arrays: list[np.ndarray]) -> np.ndarray:
        # Concatenate as raw bytes, since numpy would otherwise copy records field by field.
        return np.concatenate([array.view(np.uint8) for array in arrays]).view(
            self.fields
        )


def total_text_bytes(texts: DataFrame) -> int:
    return texts.agg(F.sum(length("text"))).first()[0] or 0


def _build_shuffle_blocks(
    occurrences: np.ndarray, route: Route, bucket: int, hop: int
) -> pa.RecordBatch:
    """Build a compressed block per destination bucket, routing ``loose`` occurrences by location and others by key."""
    routing_hashes = occurrences["key"].copy()
    is_loose = occurrences["loose"]
    routing_hashes[is_loose] = _locality_hashes(occurrences.compress(is_loose))
    buckets = route.next_buckets(bucket, routing_hashes, hop)
    order = np.argsort((buckets % route.fan_out).astype(np.uint16), kind="stable")
    bucket_starts = np.flatnonzero(run_starts(buckets[order]))
    compress = zstandard.ZstdCompressor(level=1).compress
    blocks = [
        compress(part.tobytes())
        for part in np.split(occurrences.take(order), bucket_starts)[1:]
    ]
    return pa.record_batch(
        {
            "bucket": buckets[order[bucket_starts]].view(np.int64),
            "block": pa.array(blocks, pa.binary()),
        }
    )


def _locality_hashes(occurrences: np.ndarray) -> np.ndarray:
    """Hash nearby occurrences in a document to the same value, so that they compress well together."""
    return mix64(
        mix64(occurrences["doc_id"].astype(np.uint64))
        + (occurrences["start"] // SLICE_BYTES).astype(np.uint64)
    )
