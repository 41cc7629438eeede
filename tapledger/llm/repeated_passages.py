"""Remove passages that duplicate earlier text in the corpus.

Nearly all word windows in a corpus are unique, and grouping them all would shuffle several times the corpus size. A
count-min sketch filters most of them out. It never underestimates, so every duplicate window reaches the second pass,
which groups the candidates by a 128-bit hash of their words and finds the first occurrence in each group.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tapledger.llm.arrays import (
    to_binary_array,
    combine,
    hash_strings,
    is_run_start,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    find_runs,
    sliding_reduce,
    split_words,
    to_utf8_bytes,
)
from tapledger.llm.blocks import (
    get_block_texts,
    partition_into_blocks,
    pack,
    pack_ascending,
    unpack,
    unpack_ascending,
)
from tapledger.llm.count_min import CountMin
from tapledger.llm.routing import Route

_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_MAX_ID = np.iinfo(np.int64).max


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 20,
    *,
    sketch_depth: int = 2,
    block_bytes: int | None = None
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also starts earlier in the corpus.

    Words are split on ASCII whitespace and compared without normalization. Occurrences are ordered by document id,
    then by offset in the document. Returns ``(doc_id, text, n_words, n_removed)`` for each row, where ``text``
    excludes the removed words and their trailing whitespace. ``sketch_depth`` and ``block_bytes`` affect only
    performance.

    Null text is treated as empty, and texts are never truncated. Rows with the same id are ordered by text, so only
    the first copy of a duplicate row keeps its passages. Null ids sort last. Other columns are ignored, and empty
    input produces an empty result.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    blocks = partition_into_blocks(docs, block_bytes)
    sketch = CountMin.sized_for(blocks, sketch_depth)
    totals = sketch.totals(blocks, lambda block: _Windows(block, window).keys(0))
    candidates = blocks.apply_with(
        totals,
        lambda block, block_totals: _emit_candidate_windows(
            block, block_totals, sketch, window
        ),
        "block long, shard long, starts binary, keys binary, doc_ids binary, positions binary",
    )
    duplicates = sketch.route.there_and_back(
        candidates,
        lambda received, hop: _relay(received, sketch.route, hop),
        _resolve_duplicate_windows,
        "block long, starts binary",
    )
    return blocks.apply_with(
        duplicates,
        lambda block, block_duplicates: _remove_repeats(
            block, block_duplicates, window
        ),
        "doc_id long, text string, n_words long, n_removed long",
    )


class _Windows:
    """Sliding word windows over a block, each identified by its word offset from the start of the block."""

    def __init__(self, block: pa.Table, width: int) -> None:
        self._width = width
        self._words = split_words(get_block_texts(block))
        self._hashes = hash_strings(self._words.vocabulary)
        self.per_document = np.maximum(self._words.counts - width + 1, 0)
        self.starts = concat_ranges(self._words.offsets[:-1], self.per_document)

    def keys(self, half: int) -> np.ndarray:
        """Return one of the two independent 64-bit halves of each window's hash."""
        return sliding_reduce(
            self._hashes[half][self._words.codes], self._width, combine
        )[self.starts]


class _Suspects(NamedTuple):
    """Candidate duplicate windows: hash halves, document ids and positions, and sender-local window indices."""

    high: np.ndarray
    low: np.ndarray
    doc_ids: np.ndarray
    positions: np.ndarray
    starts: np.ndarray

    @classmethod
    def of_rows(cls, rows: pa.Table) -> "_Suspects":
        """Deserialize the windows in the received rows and reindex them from 0."""
        keys = np.frombuffer(b"".join(rows["keys"].to_pylist()), np.uint64).reshape(
            -1, 2
        )
        sort_keys = (
            _unpack_column(rows[name], unpack) for name in ("doc_ids", "positions")
        )
        return cls(*keys.T, *sort_keys, np.arange(len(keys)))

    def sent(self, mask: np.ndarray, route: Route, sender: int, hop: int) -> pa.Table:
        """Build the rows that route the windows selected by ``mask`` one hop towards the shards owning their keys."""
        digits = (self.high // np.uint64(route.fan**hop) % np.uint64(route.fan)).view(
            np.int64
        )
        order = np.flatnonzero(mask)
        order = order[np.argsort(digits[order], kind="stable")]
        groups = [order[run] for run in find_runs(digits[order])]
        return route.rows(
            sender,
            hop,
            [digits[group[0]] for group in groups],
            starts=[pack_ascending(self.starts[group]) for group in groups],
            keys=[
                np.column_stack([self.high[group], self.low[group]]).tobytes()
                for group in groups
            ],
            doc_ids=[pack(self.doc_ids[group]) for group in groups],
            positions=[pack(self.positions[group]) for group in groups],
        )


def _unpack_column(
    column: pa.ChunkedArray, unpack_fn: Callable[[bytes], np.ndarray]
) -> np.ndarray:
    return np.concatenate([np.empty(0, np.int64), *map(unpack_fn, column.to_pylist())])


def _emit_candidate_windows(
    block: pa.Table, totals: pa.Table, sketch: CountMin, width: int
) -> pa.Table:
    """Deduplicate the block's candidate windows and route each towards the shard that owns its key.

    Later occurrences within the block are confirmed duplicates, so they are emitted in one extra row with null keys.
    """
    windows = _Windows(block, width)
    high = windows.keys(0)
    is_candidate = sketch.estimates(high, totals) > 1
    high = high[is_candidate]
    low = windows.keys(1)[is_candidate]
    starts = windows.starts[is_candidate]
    doc_indices = lengths_to_segment_ids(windows.per_document)[is_candidate]
    doc_ids = block["doc_id"].fill_null(_MAX_ID).to_numpy()
    positions = block["position"].to_numpy()

    is_duplicate = _mark_duplicates(high, low, starts)
    route = sketch.route
    sender = block["block"][0].as_py()
    candidate_rows = _Suspects(
        high, low, doc_ids[doc_indices], positions[doc_indices], starts
    ).sent(~is_duplicate, route, sender, 0)
    null_payloads = dict.fromkeys(("keys", "doc_ids", "positions"), [None])
    confirmed_rows = route.rows(
        sender,
        0,
        [sender % route.fan],
        starts=[pack_ascending(starts[is_duplicate])],
        **null_payloads
    )
    return pa.concat_tables([candidate_rows, confirmed_rows])


def _mark_duplicates(
    high: np.ndarray, low: np.ndarray, *sort_keys: np.ndarray
) -> np.ndarray:
    """Flag all but the first occurrence of each hash, ordered by ``sort_keys``. Later sort keys break ties."""
    order = np.lexsort((*reversed(sort_keys), low, high))
    is_duplicate = np.empty(len(order), bool)
    is_duplicate[order] = ~is_run_start(high[order], low[order])
    return is_duplicate


def _relay(received: pa.Table, route: Route, hop: int) -> pa.Table:
    """Forward only the first occurrence of each received key to the next hop."""
    windows = _Suspects.of_rows(received.drop_null())
    return windows.sent(
        ~_mark_duplicates(*windows[:-1]), route, received["shard"][0].as_py(), hop
    )


def _resolve_duplicate_windows(received: pa.Table, heard: pa.Table | None) -> pa.Table:
    """Return each sender's duplicate windows. Across blocks, occurrences are ordered by document id and position."""
    confirmed_rows = received.filter(received["keys"].is_null())
    candidate_rows = received.drop_null()
    is_duplicate = _mark_duplicates(*_Suspects.of_rows(candidate_rows)[:-1])
    if heard is not None:
        is_duplicate[_unpack_column(heard["starts"], unpack_ascending)] = True
    duplicate_starts = confirmed_rows["starts"].to_pylist()
    for starts in map(unpack_ascending, candidate_rows["starts"].to_pylist()):
        duplicate_starts.append(pack_ascending(starts[is_duplicate[: len(starts)]]))
        is_duplicate = is_duplicate[len(starts) :]
    senders = confirmed_rows["block"].to_pylist() + candidate_rows["block"].to_pylist()
    return pa.table(
        {
            "block": pa.array(senders, pa.int64()),
            "starts": pa.array(duplicate_starts, pa.binary()),
        }
    )


def _remove_repeats(block: pa.Table, duplicates: pa.Table, width: int) -> pa.Table:
    data, offsets = to_utf8_bytes(get_block_texts(block))
    is_space = _IS_SPACE[data]
    is_text_start = np.zeros(len(data) + 1, bool)
    is_text_start[offsets] = True
    # A span is either a word with its trailing whitespace or the leading whitespace of a text.
    bounds = np.append(
        np.flatnonzero(is_text_start[:-1] | (~is_space & np.roll(is_space, 1))),
        len(data),
    )
    is_word = ~is_space[bounds[:-1]]

    is_duplicate_start = np.zeros(width - 1 + np.count_nonzero(is_word), bool)
    for starts in duplicates["starts"].to_pylist():
        is_duplicate_start[width - 1 + unpack_ascending(starts)] = True
    is_removed = np.zeros(len(is_word), bool)
    is_removed[is_word] = sliding_reduce(is_duplicate_start, width, np.logical_or)

    span_sizes = np.diff(bounds)
    first_span = np.searchsorted(bounds, offsets)
    cleaned_texts = to_binary_array(
        data[np.repeat(~is_removed, span_sizes)],
        lengths_to_offsets(span_sizes * ~is_removed)[first_span],
    )
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "text": cleaned_texts.view(pa.string()),
            "n_words": np.diff(lengths_to_offsets(is_word)[first_span]),
            "n_removed": np.diff(lengths_to_offsets(is_removed)[first_span]),
        }
    )
