"""A distributed count-min sketch that scales with the corpus and is never collected on a single node.

Keys are partitioned into shards, one per document block. Each block sketches its own keys and sends the non-zero
counters to their shards. Each shard sums the partial counts and responds to each block with the totals for that
block's counters. A key's estimate is the minimum of its counters, so it never undercounts (Cormode and Muthukrishnan,
2005). Regardless of its frequency, a key uses one counter per sketch row in each block.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tapledger.llm.arrays import mix64, lengths_to_offsets, find_runs
from tapledger.llm.blocks import (
    DocumentBlocks,
    pack,
    pack_ascending,
    unpack,
    unpack_ascending,
)
from tapledger.llm.routing import Route

_MAX_COUNT = np.iinfo(np.int32).max


@dataclass(frozen=True)
class CountMin:
    """The layout of a sharded sketch: each shard of ``route`` has ``depth`` rows of ``shard_width`` counters."""

    route: Route
    shard_width: int
    depth: int

    @classmethod
    def sized_for(cls, blocks: DocumentBlocks, depth: int) -> "CountMin":
        """Size each sketch row at one counter per byte of text. For prose, about one word in seven then collides."""
        return cls(Route.among(blocks.count), blocks.mean_bytes, depth)

    def totals(
        self, blocks: DocumentBlocks, key_func: Callable[[pa.Table], np.ndarray]
    ) -> DataFrame:
        """Sketch the 64-bit keys of every block and merge the sketches. Pass the result to :meth:`estimates`."""
        sketches = blocks.apply(
            lambda block: self._sketch(block, key_func(block)),
            "block long, shard long, counters binary, counts binary",
        )
        return self.route.there_and_back(
            sketches, self._relay, self._answer, "block long, shard long, counts binary"
        )

    def estimates(self, keys: np.ndarray, totals: pa.Table) -> np.ndarray:
        """Return an upper bound on the corpus frequency of each key in a block, given its rows of :meth:`totals`."""
        estimates = np.empty(len(keys), np.int32)
        responses = totals.sort_by("shard")["counts"].to_pylist()
        for (_, key_indices, counters), counts in zip(
            self._by_first_digit(keys), responses, strict=True
        ):
            inverse = np.unique(counters, return_inverse=True)[1].reshape(
                counters.shape
            )
            estimates[key_indices] = unpack(counts)[inverse].min(axis=0)
        return estimates

    def _by_first_digit(
        self, keys: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Group keys by their shard's first routing digit and yield ``(digit, key_indices, counters)``.

        ``counters`` holds each key's counter index per sketch row. The indices span all shards still reachable.
        """
        fan_out = np.uint64(self.route.fan)
        n_reachable = self._reached_after(0)
        digits = (keys % fan_out).astype(np.min_scalar_type(self.route.fan))
        order = np.argsort(digits, kind="stable")
        rows = np.arange(self.depth, dtype=np.uint64)[:, None]
        width = np.uint64(self.shard_width)
        shard_size = self.depth * width
        for run in find_runs(digits[order]):
            group = keys[order[run]]
            counters = (
                group // fan_out % (n_reachable // shard_size) * shard_size
                + rows * width
                + mix64(group + rows) % width
            )
            yield int(digits[order[run.start]]), order[run], counters.astype(
                np.min_scalar_type(n_reachable)
            )

    def _reached_after(self, hop: int) -> int:
        """Return the total number of counters in the shards reachable from the receiver of ``hop``."""
        return (
            self.depth
            * self.shard_width
            * self.route.fan ** (self.route.hops - 1 - hop)
        )

    def _sketch(self, block: pa.Table, keys: np.ndarray) -> pa.Table:
        digits = []
        packed_counters = []
        packed_counts = []
        for digit, _, counters in self._by_first_digit(keys):
            unique_counters, counts = np.unique(counters, return_counts=True)
            digits.append(digit)
            packed_counters.append(pack_ascending(unique_counters))
            packed_counts.append(pack(counts))
        return self.route.rows(
            block["block"][0].as_py(),
            0,
            digits,
            counters=packed_counters,
            counts=packed_counts,
        )

    def _relay(self, sketches: pa.Table, hop: int) -> pa.Table:
        unique_counters, indices_by_sketch = _index_counters(sketches)
        totals = _sum_counts(sketches, indices_by_sketch, len(unique_counters))
        digits, counters = np.divmod(unique_counters, self._reached_after(hop))
        digit_runs = find_runs(digits)
        return self.route.rows(
            sketches["shard"][0].as_py(),
            hop,
            [digits[run.start] for run in digit_runs],
            counters=[pack_ascending(counters[run]) for run in digit_runs],
            counts=[pack(totals[run]) for run in digit_runs],
        )

    def _answer(
        self, sketches: pa.Table, downstream_responses: pa.Table | None
    ) -> pa.Table:
        if downstream_responses is None:
            indices_by_sketch = _unpack_counter_indices(sketches)
            totals = _sum_counts(
                sketches, indices_by_sketch, self.depth * self.shard_width
            )
        else:
            _, indices_by_sketch = _index_counters(sketches)
            totals = np.concatenate(
                [
                    *map(
                        unpack,
                        downstream_responses.sort_by("shard")["counts"].to_pylist(),
                    )
                ]
            )
        responses = pa.array(
            [pack(totals[indices]) for indices in indices_by_sketch], pa.binary()
        )
        return pa.table(
            {
                "block": sketches["block"],
                "shard": sketches["shard"],
                "counts": responses,
            }
        )


def _unpack_counter_indices(sketches: pa.Table) -> list[np.ndarray]:
    return [unpack_ascending(counters) for counters in sketches["counters"].to_pylist()]


def _index_counters(sketches: pa.Table) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the sorted unique counters of the partial sketches, and each sketch's indices into that array."""
    counters_by_sketch = _unpack_counter_indices(sketches)
    unique_counters, inverse = np.unique(
        np.concatenate(counters_by_sketch), return_inverse=True
    )
    return unique_counters, np.split(
        inverse, lengths_to_offsets([*map(len, counters_by_sketch)])[1:-1]
    )


def _sum_counts(
    sketches: pa.Table, indices_by_sketch: list[np.ndarray], n_counters: int
) -> np.ndarray:
    totals = np.zeros(n_counters, np.int32)
    for indices, counts in zip(indices_by_sketch, sketches["counts"].to_pylist()):
        totals[indices] = np.minimum(totals[indices] + unpack(counts), _MAX_COUNT)
    return totals
