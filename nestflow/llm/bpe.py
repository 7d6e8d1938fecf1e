"""Byte-pair encoding and decoding with a deterministic token automaton.

A BPE vocabulary with its ordered merges accepts exactly one token sequence per
word.  ``MergeAutomaton`` builds the automaton of all those sequences: it starts
with one arc per single symbol and applies one gadget per merge ``(u, v)``.  The
gadget lets every state that may read ``u`` also read ``uv``, and forbids ``v``
straight after ``u``.  A state is fully known from the token read last, so the
automaton is a table of bits: which tokens may follow which.

Encoding a word walks that table.  At most one path of allowed arcs leads to any
position, so a position that turned out a dead end is never tried again and the
walk takes time in proportion to the word's length.  Decoding emits the labels of
the arcs.

Texts are normalised and split into words by the tokenizer file's own rules.
White space always separates words, so tasks remember the ids of each chunk
between white space.  The automaton depends on the vocabulary alone (about 40 MB
for 49,000 tokens), is compiled once per process on the driver and broadcast.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from nestflow.llm.words import ChunkCache, WordRules, chunks, keep_in_worker, tokenizer_file
from nestflow.sources.tables import read_table


class MergeAutomaton:
    """The automaton of correct token sequences; ``encode`` gives a word's ids."""

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]], word_end: str = ""):
        made = {a + b for a, b in merges}
        symbols = [t for t in vocab if t not in made]
        order = {t: k for k, t in enumerate([*symbols, *(a + b for a, b in merges)])}
        states = {t: k for k, t in enumerate(t for t in order if not (word_end and t.endswith(word_end)))}
        self.start = len(states)

        # One row of bits per token, in the order in which merges make them: the states that have an arc for it.
        arcs = np.zeros((len(order), self.start // 8 + 1), np.uint8)
        begin = np.zeros(arcs.shape[1] * 8, np.uint8)
        begin[[states[t] for t in symbols if t in states] + [self.start]] = 1
        arcs[: len(symbols)] = np.packbits(begin, bitorder="little")
        for left, right in merges:
            u, v, uv = order[left], order[right], order[left + right]
            after_u, bit_u = divmod(states[left], 8)
            if not arcs[v, after_u] >> bit_u & 1:
                continue  # an earlier merge already takes these symbols apart
            if left + right in states:
                # After uv the same tokens may follow as after v.
                source, bit = divmod(states[right], 8)
                target, to = divmod(states[left + right], 8)
                arcs[:uv, target] |= (arcs[:uv, source] >> bit & 1) << to
            arcs[uv] = arcs[u]
            arcs[v, after_u] &= 255 - (1 << bit_u)
            if u == v:
                arcs[uv, after_u] &= 255 - (1 << bit_u)

        # Many tokens have arcs from the same states; they share a row.
        self.arcs, row, seen = [], {}, {}
        for t, k in order.items():
            if (bits := arcs[k].tobytes()) not in seen:
                seen[bits] = len(self.arcs)
                self.arcs.append(bits)
            row[t] = self.arcs[seen[bits]]
        self.inner = {t: (vocab[t], row[t], k) for t, k in states.items()}
        self.final = {t.removesuffix(word_end): (vocab[t], row[t], 0) for t in order if t.endswith(word_end)}
        # Length of the longest token that begins with the same four characters.
        self.reach: dict[str, int] = {}
        for t in (*self.inner, *self.final):
            self.reach[t[:4]] = max(self.reach.get(t[:4], 3), len(t))

    def encode(self, word: str) -> list[int]:
        """Token ids of one pre-split word, given as the vocabulary's own symbols."""
        n = len(word)
        final, inner, reach = self.final, self.inner, self.reach
        path: list[tuple[int, int, int]] = []  # position, token and state before it of each arc taken
        dead = set()
        at, state, end = 0, self.start, min(n, reach.get(word[:4], 3))
        while at < n:
            while end > at:
                arc = final.get(word[at:]) if end == n else inner.get(word[at:end])
                if arc is not None and arc[1][state >> 3] >> (state & 7) & 1 and end not in dead:
                    break
                end -= 1
            else:
                if not path:
                    raise ValueError(f"the vocabulary has no tokens for {word!r}")
                dead.add(at)
                end = at - 1
                at, _, state = path.pop()
                continue
            path.append((at, arc[0], state))
            at, state = end, arc[2]
            end = min(n, end + reach.get(word[end:end + 4], 3))
        return [token for _, token, _ in path]


@lru_cache(maxsize=2)
def compile_tokenizer(path: str) -> tuple[str, MergeAutomaton]:
    """The tokenizer file's text without its merges, and the automaton of its merges."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    model = spec["model"]
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
    automaton = MergeAutomaton(model["vocab"], merges, model.get("end_of_word_suffix") or "")
    model["merges"] = []
    return json.dumps(spec), automaton


class TextEncoder:
    """Encodes whole texts: special tokens first, then normalised and split words."""

    def __init__(self, spec: str, automaton: MergeAutomaton):
        rules = Tokenizer.from_str(spec)
        self.normalizer, self.splitter, self.automaton = rules.normalizer, rules.pre_tokenizer, automaton
        self.special = {t["content"]: t["id"] for t in json.loads(spec)["added_tokens"]}
        self.marks = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))).join("()"))
        self.rules = WordRules(rules)
        self.ids = ChunkCache(self._chunk)

    def _plain(self, text: str) -> list[int]:
        if self.normalizer:
            text = self.normalizer.normalize_str(text)
        return [i for word, _ in self.splitter.pre_tokenize_str(text) for i in self.automaton.encode(word)]

    def _chunk(self, chunk: str) -> bytes:
        if parts := self.rules.parts(chunk):
            return b"".join([self.ids[p] for p in parts])
        if word := self.rules.symbols(chunk):
            return array("I", self.automaton.encode(word)).tobytes()
        ids: list[int] = []
        for part in self.marks.split(chunk):
            ids += [self.special[part]] if part in self.special else self._plain(part)
        return array("I", ids).tobytes()

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        ids = self.ids
        return b"".join([ids[c] for c in chunks(self.rules.folded(text))])


class TextDecoder:
    """Gives the labels of token ids, one space between them.

    That is what the tokenizers library gives for files without a decoder of their own,
    special tokens included.
    """

    def __init__(self, spec: str):
        rules = json.loads(spec)
        self.labels = {i: t for t, i in rules["model"]["vocab"].items()} | {t["id"]: t["content"] for t in rules["added_tokens"]}

    def decode(self, ids: bytes) -> str:
        return " ".join(map(self.labels.__getitem__, memoryview(ids).cast("I")))


def slices(batch: pa.RecordBatch, rows: int = 256) -> Iterator[pa.RecordBatch]:
    """A batch in small parts, so that a task holds few texts in Python at a time."""
    return (batch.slice(at, rows) for at in range(0, batch.num_rows, rows))


def encode_texts(docs: DataFrame, tokenizer_path: str, decoded: bool = False, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """``(id_column, ids)``: the token ids of every row's whole text.

    ``ids`` is binary: little-endian unsigned 32-bit integers.  With ``decoded`` a column
    of that name holds the text that the ids give back.  A null or empty text has no ids.
    Each input row gives one output row, also when ids repeat or are null; other input
    columns are not carried along.
    """
    shared = docs.sparkSession.sparkContext.broadcast(compile_tokenizer(tokenizer_path))
    job = uuid4().hex
    names = [id_column, "ids", "decoded"][: 2 + decoded]

    def coders() -> tuple[TextEncoder, TextDecoder]:
        spec, automaton = shared.value
        return TextEncoder(spec, automaton), TextDecoder(spec)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = keep_in_worker(job, coders)
        for batch in batches:
            for part in slices(batch):
                ids = [encoder.encode(text.as_py() or "") for text in part.column(1)]
                columns = [part.column(0), pa.array(ids, pa.binary())]
                if decoded:
                    columns.append(pa.array(map(decoder.decode, ids), pa.string()))
                yield pa.RecordBatch.from_arrays(columns, names)

    key = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(run, f"`{id_column}` {key}, ids binary" + ", decoded string" * decoded)


def decode_ids(encoded: DataFrame, tokenizer_path: str, id_column: str = "doc_id") -> DataFrame:
    """``(id_column, text)``: the text of each row's ``ids``; no ids (or null) give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(compile_tokenizer(tokenizer_path)[0])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = TextDecoder(shared.value)
        for batch in batches:
            for part in slices(batch):
                texts = pa.array([decoder.decode(ids.as_py() or b"") for ids in part.column(1)], pa.string())
                yield pa.RecordBatch.from_arrays([part.column(0), texts], [id_column, "text"])

    key = encoded.schema[id_column].dataType.simpleString()
    return encoded.select(id_column, "ids").mapInArrow(run, f"`{id_column}` {key}, text string")


def token_digests(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Per document the number of tokens and SHA-256 digests of its ids and its decoded text."""
    return encode_texts(docs, tokenizer_path, decoded=True).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every text of ``documents``; see ``token_digests``."""
    return token_digests(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json", tokenizer_dir))
