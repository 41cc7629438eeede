"""A ternary search tree over integer sequences (Bentley and Sedgewick, 1997), for use within a single task."""

from collections import deque
from collections.abc import Iterator, Sequence

NO_NODE = -1


class TernaryTree:
    """A tree with one node per distinct prefix of sorted, non-empty sequences. Sequence i ends at node ``ends[i]``.

    Siblings form a binary search tree through ``lower`` and ``higher``, and ``equal`` links to the next symbol.
    The median sequence is inserted first, followed by the medians of each half, so a search follows at most
    log2(n) sibling links in total, regardless of how many children a prefix has.
    """

    def __init__(self, sequences: Sequence[Sequence[int]]) -> None:
        self.symbol: list[int] = []
        self.lower: list[int] = []
        self.equal: list[int] = []
        self.higher: list[int] = []
        self._top = [NO_NODE]
        self.ends = [NO_NODE] * len(sequences)
        for index in median_first_order(len(sequences)):
            self.ends[index] = self._insert(sequences[index])

    def __len__(self) -> int:
        return len(self.symbol)

    def _insert(self, sequence: Sequence[int]) -> int:
        links, prev_node = self._top, 0
        for symbol in sequence:
            while (node := links[prev_node]) != NO_NODE and self.symbol[node] != symbol:
                links = self.lower if symbol < self.symbol[node] else self.higher
                prev_node = node
            if node == NO_NODE:
                node = links[prev_node] = len(self)
                self.symbol.append(symbol)
                for child_links in (self.lower, self.equal, self.higher):
                    child_links.append(NO_NODE)
            links, prev_node = self.equal, node
        return prev_node

    def walk(self) -> Iterator[tuple[int, int]]:
        """Yield each node with its parent prefix's node, parents first. Iterates to avoid the recursion limit."""
        stack = [(self._top[0], NO_NODE)]
        while stack:
            node, parent = stack.pop()
            if node != NO_NODE:
                yield node, parent
                stack += (
                    (self.higher[node], parent),
                    (self.equal[node], node),
                    (self.lower[node], parent),
                )


def median_first_order(count: int) -> Iterator[int]:
    """Yield the indices in ``range(count)`` breadth-first: the median, then the median of each half, and so on."""
    ranges = deque([(0, count)])
    while ranges:
        start, end = ranges.popleft()
        if start < end:
            middle = (start + end) // 2
            yield middle
            ranges += (start, middle), (middle + 1, end)
