"""Splitting text for per-word work inside tasks."""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from string import punctuation
from typing import Any
from unicodedata import is_normalized

from tokenizers import Tokenizer

#: Characters that ``str.split`` takes for white space although tokenizers keep them as symbols.
_SEPARATORS = re.compile("[\x1c-\x1f]")
_SPACE = re.compile(r"[^\S\x1c-\x1f]+")


def chunks(text: str) -> list[str]:
    """The parts of ``text`` between white space, as Unicode defines it."""
    if _SEPARATORS.search(text):
        return [c for c in _SPACE.split(text) if c]
    return text.split()


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the environment's ``TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


class WordRules:
    """Takes chunks apart where a tokenizer surely does, so that fewer different ones need encoding.

    Case and closing punctuation make many chunks of one word.  Whether the tokenizer folds case
    and parts letters from punctuation is read from its own rules.
    """

    def __init__(self, tokenizer: Tokenizer):
        normalizer, splitter = tokenizer.normalizer, tokenizer.pre_tokenizer
        self.special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        if any(re.search(r"[^\W\d_]$", s) or not re.search(r"[^\W\d_]", s) for s in self.special):
            normalizer = splitter = None  # a special token could look like a word
        self.folds_case = bool(normalizer) and normalizer.normalize_str("AbyZ") == "abyz"
        self.splitter, self.closings = splitter, {}
        self.letters = _Letters(normalizer, splitter) if normalizer and splitter else None

    def parts(self, chunk: str) -> tuple[str, ...] | None:
        """Chunks whose ids, one after the other, are those of ``chunk``; ``None`` if it is simple already."""
        word = chunk.rstrip(punctuation)
        closing = chunk[len(word):]
        if closing and len(closing) <= 3 and word.isalpha() and self._parts_from_words(closing):
            return word, closing
        if self.folds_case and chunk.isascii() and chunk.isalpha() and not chunk.islower():
            return (chunk.lower(),)
        return None

    def _parts_from_words(self, closing: str) -> bool:
        """Whether the tokenizer takes ``closing``, up to three punctuation marks, as a piece of its own after a word."""
        if closing not in self.closings:
            self.closings[closing] = bool(self.splitter) and [p for p, _ in self.splitter.pre_tokenize_str("ab" + closing)] == ["ab", closing]
        return self.closings[closing]

    def folded(self, text: str) -> str:
        """``text`` in lower case if the tokenizer surely gives it the same ids."""
        if not self.folds_case or "Σ" in text or "İ" in text:
            return text
        lower = text.lower()
        # A letter and its mark can have a common character in lower case only.
        plain = is_normalized("NFC", text) and is_normalized("NFC", lower)
        return lower if plain and not any(s in lower for s in self.special) else text

    def symbols(self, chunk: str) -> str | None:
        """The vocabulary's symbols for a word of lower-case letters, which needs no other rule; ``None`` for other chunks."""
        if self.letters is None or not chunk.isalpha():
            return None
        try:
            return chunk.translate(self.letters)
        except ValueError:
            return None


class _Letters(dict):
    """Translates Latin, Greek and Cyrillic letters that the tokenizer keeps as they are to its symbols."""

    def __init__(self, normalizer: Any, splitter: Any):
        self.normalizer, self.splitter = normalizer, splitter

    def __missing__(self, code: int) -> str:
        letter = chr(code)
        around = [p for p, _ in self.splitter.pre_tokenize_str(f"a{letter}a")]
        # Beyond these scripts, letters can change with the letters beside them.
        if code >= 0x530 or self.normalizer.normalize_str(letter) != letter or len(around) != 1:
            raise ValueError(f"{letter!r} needs the tokenizer's own rules")
        self[code] = around[0][1:-1]
        return self[code]


_kept: dict[str, Any] = {}


def keep_in_worker(key: str, make: Callable[[], Any]) -> Any:
    """The result of ``make``, kept by this Python worker for the later tasks of a job.

    ``key`` is unique to the job; another key replaces what is kept.
    """
    if key not in _kept:
        _kept.clear()
        _kept[key] = make()
    return _kept[key]


def release_kept() -> None:
    """Free what an earlier job left in this Python worker; for jobs that keep nothing themselves."""
    _kept.clear()


class ChunkCache(dict):
    """Remembers what ``compute`` gives for a chunk.

    When the cache holds ``limit`` entries it starts afresh, but takes over entries of the
    previous one that are still asked for.  Chunks longer than ``longest`` characters are
    computed each time.  So memory is bounded, at about 250 bytes for each of twice ``limit``
    entries, and results never depend on what is cached.
    """

    def __init__(self, compute, limit: int = 500_000, longest: int = 64):
        super().__init__()
        self.compute, self.limit, self.longest, self.previous = compute, limit, longest, {}

    def __missing__(self, chunk: str):
        value = self.previous.get(chunk)
        if value is None:
            value = self.compute(chunk)
        if len(chunk) <= self.longest:
            if len(self) >= self.limit:
                self.previous = dict(self)
                self.clear()
            self[chunk] = value
        return value
