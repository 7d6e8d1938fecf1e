"""Finding stretches of text that repeat with a period, and collapsing them to one copy.

A run is a stretch of words in which every word equals the one ``period`` words before it, at
least twice the period long, and which no neighbouring word extends.  Every run holds a Lyndon
word of its period's length that is the longest one at its place, in one of two opposite orders
of the words.  So the candidates are two per word: the longest Lyndon words.  Each is extended
in both directions by a longest common extension, which the suffix trees of the words and of
their reversal answer: it is the depth of the lowest common ancestor of two leaves, a range
minimum over the tree's Euler tour.

Trees are only built where a run can lie.  In a run of ``n`` words, ``n / 2`` or more words in
a row stand there twice; stretches without such repeats are skipped, which leaves little of
ordinary prose.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestflow.llm.bpe import slices

MIN_LENGTH = 12


class SuffixTree:
    """Ukkonen's suffix tree of a list of numbers above 0, which a single 0 closes."""

    def __init__(self, symbols: list[int]):
        text = [*symbols, 0]
        self.size, self.width = len(text), max(text) + 1
        size, width = self.size, self.width
        edges: dict[int, int] = {}  # node * width + first symbol of an edge: the node below it
        start, end, link = [0], [0], [0]  # text[start:end] labels the edge above a node

        node = edge = length = waiting = 0
        for at, symbol in enumerate(text):
            waiting += 1
            unlinked = 0  # inner node that still needs its suffix link; the root's own is never read
            while waiting:
                if not length:
                    edge = at
                key = node * width + text[edge]
                below = edges.get(key)
                if below is None:
                    edges[key] = len(start)
                    start.append(at), end.append(size), link.append(0)
                    link[unlinked], unlinked = node, 0
                else:
                    span = end[below] - start[below]
                    if length >= span:
                        node, edge, length = below, edge + span, length - span
                        continue
                    if text[start[below] + length] == symbol:
                        link[unlinked] = node
                        length += 1
                        break
                    inner = len(start)
                    edges[key], edges[inner * width + symbol] = inner, inner + 1
                    start += [start[below], at]
                    end += [start[below] + length, size]
                    link += [0, 0]
                    start[below] += length
                    edges[inner * width + text[start[below]]] = below
                    link[unlinked], unlinked = inner, inner
                waiting -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = at - waiting + 1
        self.edges, self.start, self.end = edges, start, end

    def tour(self, descending: bool = False) -> tuple[list[int], list[int]]:
        """Start positions of all suffixes in order, and the depth of the branching above each and the one before.

        A suffix comes before those that it begins, whichever way the symbols are ordered.
        """
        edges = np.fromiter(self.edges, np.int64, len(self.edges))
        below = np.fromiter(self.edges.values(), np.int64, len(self.edges))
        parent, symbol = np.divmod(edges, self.width)
        order = np.argsort(parent * self.width + (-symbol % self.width if descending else symbol))
        children = below[order].tolist()
        first = np.searchsorted(parent[order], np.arange(len(self.start) + 1)).tolist()

        suffixes, branchings, start, end = [], [], self.start, self.end
        stack = [(0, 0, 0)]
        while stack:
            node, depth, branching = stack.pop()
            low, high = first[node], first[node + 1]
            if low == high:
                suffixes.append(start[node] - depth)
                branchings.append(branching)
                continue
            depth += end[node] - start[node]
            stack += [(child, depth, depth) for child in children[high - 1:low:-1]]
            stack.append((children[low], depth, branching))
        return suffixes, branchings


def ranks(suffixes: list[int]) -> np.ndarray:
    """The place of each suffix in their order."""
    out = np.empty(len(suffixes), np.int64)
    out[suffixes] = np.arange(len(suffixes))
    return out


class CommonExtension:
    """Number of equal symbols from two positions on, for arrays of position pairs."""

    def __init__(self, suffixes: list[int], branchings: list[int]):
        self.rank = ranks(suffixes)
        self.minima = [np.array(branchings, np.int32)]  # of 1, 2, 4, ... branchings from each place on
        while (step := 1 << len(self.minima) - 1) * 2 <= len(suffixes):
            low = self.minima[-1]
            self.minima.append(np.minimum(low[:-step], low[step:]))

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        a, b = self.rank[a], self.rank[b]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp(high - low)[1] - 1
        out = np.empty(len(a), np.int64)
        for k in np.unique(level):
            own = level == k
            out[own] = np.minimum(self.minima[k][low[own]], self.minima[k][high[own] - (1 << k)])
        return out


def lyndon_ends(rank: np.ndarray) -> np.ndarray:
    """Where the longest Lyndon word from each position ends: at the next smaller suffix."""
    order = rank.tolist()
    ends = [0] * (len(order) - 1)
    for at in range(len(ends) - 1, -1, -1):
        end, own = at + 1, order[at]
        while order[end] > own:
            end = ends[end]
        ends[at] = end
    return np.array(ends, np.int64)


def runs_of(symbols: list[int], min_length: int) -> np.ndarray:
    """Rows ``(start, length, period)`` of all runs in a list of numbers above 0."""
    n, tree = len(symbols), SuffixTree(symbols)
    forward = CommonExtension(*tree.tour())
    backward = CommonExtension(*SuffixTree(symbols[::-1]).tour())
    found, begins = [], np.arange(n)
    for rank in (forward.rank, ranks(tree.tour(descending=True)[0])):
        ends = lyndon_ends(rank)
        stop = ends + forward(begins, ends)
        start = begins - backward(n - begins, n - ends)
        length, period = stop - start, ends - begins
        good = length >= np.maximum(2 * period, min_length)
        found.append(np.stack([start, length, period], 1)[good])
    return np.unique(np.concatenate(found), axis=0)


def repetitive_stretches(hashes: np.ndarray, min_length: int) -> Iterator[tuple[int, int]]:
    """Stretches ``(begin, end)`` outside which no run can lie: all their words stand in repeated windows."""
    width = (min_length + 1) // 2
    stack = [(0, len(hashes))]
    while stack:
        begin, end = stack.pop()
        if end - begin < min_length:
            continue
        windows = np.zeros(end - begin - width + 1, np.int64)
        for k in range(width):
            windows = windows * 0x100000001B3 + hashes[begin + k:begin + k + len(windows)]
        order = np.argsort(windows)
        equal = windows[order][1:] == windows[order][:-1]
        if not equal.any():
            continue
        change = np.zeros(end - begin + 1, np.int64)
        repeated = np.unique(np.concatenate([order[1:][equal], order[:-1][equal]]))
        change[repeated] += 1
        change[repeated + width] -= 1
        edges = np.flatnonzero(np.diff(np.cumsum(change[:-1]) > 0, prepend=False, append=False))
        parts = [(begin + int(a), begin + int(b)) for a, b in edges.reshape(-1, 2)]
        if parts == [(begin, end)]:
            yield begin, end
        else:
            stack += parts


def find_runs(words: list[bytes], min_length: int = MIN_LENGTH) -> list[tuple[int, int, int]]:
    """All runs ``(start, length, period)`` of ``min_length`` words or more, by start, then period."""
    if len(words) < min_length:
        return []
    runs = []
    with np.errstate(over="ignore"):
        stretches = list(repetitive_stretches(np.fromiter(map(hash, words), np.int64, len(words)), min_length))
    for begin, end in stretches:
        numbers: dict[bytes, int] = {}
        symbols = [numbers.setdefault(w, len(numbers) + 1) for w in words[begin:end]]
        runs += [(begin + start, length, period) for start, length, period in runs_of(symbols, min_length).tolist()]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without those that a run repeats from its first period."""
    if not runs:
        return words
    dropped = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        dropped[start + period] += 1
        dropped[start + length] -= 1
    return [w for w, d in zip(words, np.cumsum(dropped).tolist()) if not d]


def collapse_runs(docs: DataFrame, min_length: int = MIN_LENGTH, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id_column, runs, text)``: the runs of every row's whole text, and its words without the repeats.

    ``runs`` holds ``(start, length, period)`` in words, by start, then period; a null text counts
    as empty and has none.  Words are separated by ASCII white space and come back with one space
    between them.  Each input row gives one output row, also when ids repeat or are null; other
    input columns are not carried along.  A task holds the tree of one stretch of a text at a
    time, about 500 bytes a word.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found, texts = [], []
                for text in part.column(1):
                    words = (text.as_py() or "").encode().split()
                    runs = find_runs(words, min_length)
                    found.append([dict(zip(("start", "length", "period"), r)) for r in runs])
                    texts.append(b" ".join(collapse(words, runs)).decode())
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found, pa.list_(run)), pa.array(texts, pa.string())],
                                                 [id_column, "runs", "text"])

    key = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(
        judge, f"`{id_column}` {key}, runs array<struct<start: long, length: long, period: long>>, text string")


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one, and SHA-256 digests of all runs and of the collapsed text."""
    longest = F.element_at(F.array_sort(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("order"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length")))), 1)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (collapse_runs(docs)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), F.when(F.size("runs") > 0, longest).alias("longest"),
                    F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
                    F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"))
            .select("doc_id", "n_runs", "longest.start", "longest.length", "longest.period",
                    F.expr("longest.length * 1000 div longest.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256"))
