"""Line-first quality rules for web text.

Rules judge each line; failing lines are removed, and a document that loses more
than half of its words is rejected.  Two document rules come first: texts under 50
words and texts in which more than half of the words stand in repeated three-word
windows are rejected whatever their lines look like.

Line rules:

* symbols: more than 3 in 10 words carry one of ``# * $ % & | < >``;
* navigation: three or more menu separators, one per four words at least;
* shouting: more than half of the words end in ``!`` or ``?``;
* boilerplate: the line is short and holds a stock phrase of web pages;
* punctuation: no sentence ends anywhere in a line of more than eight words.
"""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from nestflow.llm.words import release_kept
from nestflow.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_SHARE = 0.5
MAX_LOST_SHARE = 0.5

_SYMBOL = re.compile(f"[{re.escape(SYMBOLS)}]")
_SPACES = " \t\n\v\f\r"
_MENU = re.compile(r"(?:^|\s)[|»›>•·/](?=\s|$)")
_SENTENCE_END = re.compile(r"[.!?:;…。！？।؟]")
_STOCK_PHRASES = re.compile(
    r"all rights reserved|cookie policy|accept (?:all )?cookies|uses cookies|enable javascript|"
    r"privacy policy|terms of (?:use|service)|skip to (?:main )?content|click here to|"
    r"subscribe to our newsletter|share (?:this )?on (?:facebook|twitter)|read more$",
    re.IGNORECASE)
_STOCK_LINE_WORDS = 15

FIGURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "lost_words")
VERDICT = StructType([*(StructField(name, LongType()) for name in FIGURES), StructField("base_failed", BooleanType()),
                      StructField("kept", BooleanType()), StructField("text", StringType())])


def line_fault(line: str, words: list[bytes]) -> str | None:
    """The first rule that a line with words breaks, or ``None``."""
    n = len(words)
    marked = sum(1 for w in words if _SYMBOL.search(w.decode())) if _SYMBOL.search(line) else 0
    if marked > 0.3 * n:
        return "symbols"
    if 3 <= (menu := len(_MENU.findall(line))) and 4 * menu >= n:
        return "navigation"
    if 2 * sum(w.endswith((b"!", b"?")) for w in words) > n > 2:
        return "shouting"
    if n <= _STOCK_LINE_WORDS and _STOCK_PHRASES.search(line):
        return "boilerplate"
    if n > 8 and not _SENTENCE_END.search(line):
        return "punctuation"
    return None


def repeated_words(words: list[bytes]) -> int:
    """Words that stand in a three-word window found twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    times = Counter(windows)
    if len(times) == len(windows):
        return 0
    total = covered = 0  # words before ``covered`` are counted already
    for at, window in enumerate(windows):
        if times[window] > 1:
            total += at + 3 - max(at, covered)
            covered = at + 3
    return total


def judge(text: str) -> dict:
    """All figures and the verdict for one whole text."""
    words = text.encode().split()
    seen, kept_lines, dups, lost = set(), [], 0, 0
    for line in text.split("\n"):
        if own := line.encode().split():
            dups += line in seen
            seen.add(line)
            if line_fault(line, own):
                lost += len(own)
                continue
        kept_lines.append(line)
    repeats = repeated_words(words)
    failed = len(words) < MIN_WORDS or repeats > MAX_REPEATED_SHARE * len(words)
    return {
        "n_words": len(words),
        "word_chars": len(text) - sum(map(text.count, _SPACES)),
        "n_symbols": sum(map(text.count, SYMBOLS)),
        "n_dup_lines": dups,
        "n_repeat_words": repeats,
        "base_failed": failed,
        "kept": not failed and lost <= MAX_LOST_SHARE * len(words),
        "lost_words": lost,
        "text": "\n".join(kept_lines) if lost else text,
    }


@arrow_udf(VERDICT)
def quality_verdict(text: pa.Array) -> pa.Array:
    """Column function: figures, verdict and cleaned text of a text column (null counts as empty).

    ``text`` in the result lacks the failing lines; a text without such lines comes back as it was.
    """
    release_kept()
    kind = to_arrow_type(VERDICT)
    # Few texts at a time are Python objects; their results wait as Arrow data.
    parts = [pa.array([judge(t.as_py() or "") for t in text.slice(at, 256)], kind) for at in range(0, len(text), 256)]
    return pa.concat_arrays(parts) if parts else pa.array([], kind)


def clean_documents(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents that pass, with failing lines removed from their text.

    All columns stay; a column ``n_chars`` is brought up to date where there is one.
    Every row is judged alone, so repeated rows and null ids need no special care; null
    and empty texts are rejected, being shorter than ``MIN_WORDS``.
    """
    judged = docs.select(F.struct(*docs.columns).alias("doc"), quality_verdict(F.col(text_column)).alias("verdict"))
    columns = {c: F.col("doc")[c] for c in docs.columns} | {text_column: F.col("verdict.text")}
    if "n_chars" in columns:
        columns["n_chars"] = F.when(F.col("verdict.lost_words") > 0,
                                    F.char_length("verdict.text").cast(docs.schema["n_chars"].dataType)
                                    ).otherwise(columns["n_chars"])
    return judged.where("verdict.kept").select(*(c.alias(name) for name, c in columns.items()))


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Figures and verdict for every row of ``documents``."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", quality_verdict("text").alias("v"))
    return docs.select("doc_id", "v.n_words", "v.word_chars", "v.n_symbols", "v.n_dup_lines", "v.n_repeat_words",
                       "v.base_failed", "v.kept", "v.lost_words")
