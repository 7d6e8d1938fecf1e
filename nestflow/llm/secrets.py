"""Finding secrets, such as keys and passwords, in texts.

Three patterns find the usual forms: a secret assigned to a telling name, cloud access keys and
long hexadecimal strings.  Other secrets are found by novelty.  A string that follows a telling
word is compressed together with the text around it, by zstandard with a dictionary of the
identifiers that stand around such strings in the corpus.  What the string adds to the compressed
size is what neither its surroundings nor known identifiers explain.  Names and paths add
little; random characters add about as many bytes as they have.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.llm.bpe import slices
from nestflow.runtime import cut_lineage
from nestflow.sources.tables import read_table

#: Kinds of secrets in the order in which they are listed at one place.
KINDS = ("assign", "access", "hex", "novel")

#: Identifiers in the dictionary: at most 8,000 of 4 to 24 characters, under 200 KB.
IDENTIFIERS = 8_000
#: Share of its own length that a string must add to the compressed size.
MIN_NOVELTY = 0.8
#: Characters on each side of a string that count as its surroundings.
AROUND = 200

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")

# A telling word, then the string within 40 characters of the same line.
_STRING = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
_TELLING = re.compile(r"(?i)(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|credentials?|auth(?:orization)?|bearer|signature|private|key)(?![a-z])[^\n]{0,40}$")
_IDENTIFIER = "[A-Za-z][a-z]{3,23}|[A-Z]{4,24}"
_WITH_DIGIT = "[A-Za-z0-9+/_=-]*[0-9][A-Za-z0-9+/_=-]*"


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of what the three patterns find, by start, then kind."""
    spans = []
    lower = text.lower()
    if any(name in lower for name in _NAMES):
        spans += [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        spans += [(*m.span(), "access") for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    spans += [(*m.span(), "hex") for m in _HEX.finditer(text)]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def telling_strings(text: str, known: list[tuple[int, int, str]]) -> Iterator[tuple[int, int]]:
    """Strings with letters and digits after a telling word that overlap no known span."""
    for m in _STRING.finditer(text):
        start, end = m.span()
        if (any(map(str.isdigit, m[0])) and any(map(str.isalpha, m[0])) and _TELLING.search(text, max(0, start - 60), start)
                and not any(a < end and start < b for a, b, _ in known)):
            yield start, end


def scan(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``(id_column, spans, strings)``: pattern matches, and strings to judge with their surroundings."""
    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())])
    string = pa.struct([("start", pa.int64()), ("before", pa.string()), ("value", pa.string()), ("after", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                spans, strings = [], []
                for text in part.column(1):
                    text = text.as_py() or ""
                    found = pattern_spans(text)
                    spans.append([dict(zip(("start", "end", "kind"), s)) for s in found])
                    strings.append([{"start": a, "before": text[max(0, a - AROUND):a], "value": text[a:b], "after": text[b:b + AROUND]}
                                    for a, b in telling_strings(text, found)])
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(spans, pa.list_(span)), pa.array(strings, pa.list_(string))],
                                                 [id_column, "spans", "strings"])

    key = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(
        run, f"`{id_column}` {key}, spans array<struct<start: long, end: long, kind: string>>, "
             "strings array<struct<start: long, before: string, value: string, after: string>>")


def identifier_dictionary(scanned: DataFrame, identifiers: int = IDENTIFIERS) -> bytes:
    """The identifiers around the most different strings, the most frequent ones last, where they are cheapest to refer to.

    Strings with digits are left out and copies of a string count once, so that no secret enters the dictionary.
    """
    around = F.regexp_replace(F.concat_ws(" ", "s.before", "s.after"), _WITH_DIGIT, " ")
    around = F.regexp_extract_all(around, F.lit(_IDENTIFIER), F.lit(0))
    words = (scanned.select(F.explode("strings").alias("s")).select("s.value", F.explode(around).alias("word")).distinct()
             .groupBy("word").count().where("count > 1").orderBy(F.desc("count"), "word").limit(identifiers))
    return " ".join(row["word"] for row in reversed(words.collect())).encode()


class Novelty:
    """Bytes that a string adds to its compressed surroundings, per character."""

    def __init__(self, dictionary: bytes):
        known = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT) if len(dictionary) >= 8 else None
        self.compressor = zstandard.ZstdCompressor(level=9, dict_data=known, write_content_size=False)

    def __call__(self, before: str, value: str, after: str) -> float:
        without = len(self.compressor.compress((before + after).encode()))
        return (len(self.compressor.compress((before + value + after).encode())) - without) / len(value)


def find_secrets(docs: DataFrame, min_novelty: float = MIN_NOVELTY, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id_column, spans)``: the secrets in every row's whole text.

    ``spans`` holds ``(start, end, kind)`` in characters, end exclusive, by start, then in the order
    of ``KINDS``.  A null text counts as empty.  Each input row gives one output row, also when
    ids repeat or are null; other input columns are not carried along.
    """
    scanned = cut_lineage(scan(docs, id_column, text_column), "secret-candidates")
    shared = docs.sparkSession.sparkContext.broadcast(identifier_dictionary(scanned))
    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        novelty = Novelty(shared.value)
        for batch in batches:
            for part in slices(batch):
                spans = []
                for known, strings in zip(part.column(1).to_pylist(), part.column(2).to_pylist()):
                    known += [{"start": s["start"], "end": s["start"] + len(s["value"]), "kind": "novel"} for s in strings
                              if novelty(s["before"], s["value"], s["after"]) >= min_novelty]
                    spans.append(sorted(known, key=lambda s: (s["start"], KINDS.index(s["kind"]))))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(spans, pa.list_(span))], [id_column, "spans"])

    key = docs.schema[id_column].dataType.simpleString()
    judged = scanned.where(F.size("strings") > 0).mapInArrow(run, f"`{id_column}` {key}, spans array<struct<start: long, end: long, kind: string>>")
    return scanned.where(F.size("strings") == 0).select(id_column, "spans").unionByName(judged)


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def documents_with_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every row of ``documents``: numbers by pattern, a digest of the pattern matches, and all spans."""
    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    by_pattern = F.filter("spans", lambda s: s["kind"] != "novel")
    return find_secrets(read_table(spark, tables_dir, "documents")).select(
        "doc_id", number("assign"), number("access"), number("hex"),
        F.sha2(listed(by_pattern).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
