"""Route packed keys from blocks to the shards that own them, and route the responses back.

If each of n blocks sent a row to each of n shards, a large corpus would shuffle n^2 rows of a few keys each. Above
``MAX_FAN`` blocks, keys are therefore routed in multiple hops. Addresses are base-``fan`` numbers, and hop h replaces
digit h of the sender's address with a digit of the key. Each shard then receives from ``fan`` senders, merges duplicate
keys and forwards about one block's worth of data, regardless of corpus size.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate, count

import pyarrow as pa
from pyspark.sql import DataFrame

MAX_FAN = 8192


@dataclass(frozen=True)
class Route:
    """A routing plan that reaches any of ``fan ** hops`` shards in ``hops`` hops, each with a fan-out of ``fan``."""

    fan: int
    hops: int

    @classmethod
    def among(cls, n_blocks: int) -> "Route":
        """Return the route to at least ``n_blocks`` shards with the fewest hops, then the smallest fan-out."""
        hops = next(hops for hops in count(1) if MAX_FAN**hops >= n_blocks)
        return cls(next(fan for fan in count(1) if fan**hops >= n_blocks), hops)

    def rows(
        self, sender: int, hop: int, digits: list[int], **payloads: list[bytes | None]
    ) -> pa.Table:
        """Build one row per key digit, with the sender's address in ``block`` and the receiver's in ``shard``."""
        place_value = self.fan**hop
        receivers = [
            sender + (int(digit) - sender // place_value % self.fan) * place_value
            for digit in digits
        ]
        addresses = {
            "block": pa.array([sender] * len(digits), pa.int64()),
            "shard": pa.array(receivers, pa.int64()),
        }
        return pa.table(
            addresses
            | {name: pa.array(values, pa.binary()) for name, values in payloads.items()}
        )

    def there_and_back(
        self,
        requests: DataFrame,
        relay: Callable[[pa.Table, int], pa.Table],
        respond: Callable[[pa.Table, pa.Table | None], pa.Table],
        response_schema: str,
    ) -> DataFrame:
        """Route the requests to their shards and return the responses, keyed by the requesting ``block``.

        ``relay(received, hop)`` returns the rows that an intermediate shard forwards. ``respond(received, downstream)``
        builds a shard's responses from those of the next hop; ``downstream`` is None at the final hop. Both callbacks
        see the received rows in the same order.
        """

        def forward_requests(df: DataFrame, hop: int) -> DataFrame:
            return df.groupBy("shard").applyInArrow(
                lambda received: relay(received.sort_by("block"), hop), requests.schema
            )

        *intermediate_requests, final_requests = accumulate(
            range(1, self.hops), forward_requests, initial=requests
        )
        responses = final_requests.groupBy("shard").applyInArrow(
            lambda received: respond(received, None), response_schema
        )
        for hop_requests in reversed(intermediate_requests):
            cogrouped = hop_requests.groupBy("shard").cogroup(
                responses.groupBy("block")
            )
            responses = cogrouped.applyInArrow(
                lambda received, downstream: respond(
                    received.sort_by("block"), downstream
                ),
                response_schema,
            )
        return responses
