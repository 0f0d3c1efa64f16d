"""Token counts of whole texts without running the tokenizer over them.

A byte-level BPE tokenizer first splits a text into pieces (a word with the space
before it, a number, a run of punctuation) and then merges the bytes of each piece
into tokens.  Most pieces of ordinary text are themselves in the vocabulary.  For
each vocabulary string it is settled once, before any text is read, whether it
stands as one piece and merges into exactly one token.  Such pieces are counted by
a look-up; only the others are merged.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from operator import methodcaller

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from carepath.llm.text import materialize_texts
from carepath.sources.tables import table_scan

VOCABULARY = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
#: Merged pieces are remembered up to this length and number, so that a task's memory stays bounded.
REMEMBERED_CHARS, REMEMBERED_PIECES = 64, 1_000_000

_SCHEMA = "doc_id long, n_bytes long, n_tokens long"
_HIGH = iter(range(256, 512))
#: The character by which a byte-level vocabulary writes each byte: its own if printable, else one from 256 on.
BYTE_CHARS = {b: b if chr(b).isprintable() and b != 32 else next(_HIGH) for b in range(256)}
_CHAR_BYTES = {c: b for b, c in BYTE_CHARS.items()}


def piece_pattern(unknown: str = "") -> regex.Pattern:
    """How the tokenizer splits a text; characters of the class body ``unknown`` are no letters or digits to it."""
    letter, digit = (rf"[\p{{{kind}}}--[{unknown}]]" if unknown else rf"\p{{{kind}}}" for kind in "LN")
    return regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?{letter}+| ?{digit}+| ?[^\s{letter}{digit}]+|\s+(?!\S)|\s+", regex.V1)


def unknown_characters(tokenizer: Tokenizer) -> str:
    """Letters and digits of newer Unicode versions that the tokenizer does not know as such, as a class body.

    A character that it knows stays in one piece with the letter or digit before it.
    """
    everything = "".join(map(chr, [*range(128, 0xD800), *range(0xE000, 0x110000)]))
    unknown = set()
    for kind, lead in (("L", "a"), ("N", "1")):
        chars = regex.findall(rf"\p{{{kind}}}", everything)
        pieces = tokenizer.pre_tokenizer.pre_tokenize_str("\n".join(lead + c for c in chars))
        unknown |= {ord(chars[start // 3]) for _, (start, _) in pieces if start % 3 == 1}
    firsts, lasts = (sorted(c for c in unknown if c + step not in unknown) for step in (-1, 1))
    return "".join(f"{chr(a)}-{chr(b)}" for a, b in zip(firsts, lasts))


class TokenCounter(dict):
    """Tokens of each piece: filled with the proven vocabulary strings, merging any other piece when asked for it."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        settings = json.loads(self.tokenizer.to_str())
        splitter, added = settings["pre_tokenizer"] or {}, settings["added_tokens"]
        if (settings["normalizer"] or settings["model"]["type"] != "BPE" or splitter.get("type") != "ByteLevel"
                or splitter["add_prefix_space"] or not splitter["use_regex"]
                or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added)):
            raise ValueError(f"{path} is no plain byte-level BPE vocabulary")
        unknown = unknown_characters(self.tokenizer)
        self.pieces = piece_pattern()
        self.unknown, self.careful_pieces = (regex.compile(f"[{unknown}]"), piece_pattern(unknown)) if unknown else (None, self.pieces)
        longest_first = sorted((t["content"] for t in added), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, longest_first))) if added else None
        super().__init__(dict.fromkeys(self.whole_tokens(settings["model"]["vocab"]), 1))

    def whole_tokens(self, vocabulary: Iterable[str]) -> Iterator[str]:
        """The vocabulary strings that are one piece and merge into one token."""
        for token in vocabulary:
            try:
                piece = bytes(_CHAR_BYTES[ord(c)] for c in token).decode()
            except (KeyError, UnicodeDecodeError):
                continue
            if self.careful_pieces.match(piece).end() == len(piece) and self.merged(piece) == 1:
                yield piece

    def merged(self, piece: str) -> int:
        """Number of tokens that the bytes of a piece merge into."""
        return len(self.tokenizer.model.tokenize(piece.encode().decode("latin-1").translate(BYTE_CHARS)))

    def __missing__(self, piece: str) -> int:
        n = self.merged(piece)
        if len(piece) <= REMEMBERED_CHARS and len(self) < REMEMBERED_PIECES:
            self[piece] = n
        return n

    def count(self, text: str) -> int:
        """Tokens of a whole text; a special token's string counts as that one token."""
        parts = self.special.split(text) if self.special else [text]
        pieces = self.careful_pieces if self.unknown and not text.isascii() and self.unknown.search(text) else self.pieces
        return len(parts) - 1 + sum(sum(map(self.__getitem__, map(methodcaller("group"), pieces.finditer(part)))) for part in parts)


@lru_cache(maxsize=2)
def token_counter(path: str) -> TokenCounter:
    """The counter of a tokenizer file, made once per Python process."""
    return TokenCounter(path)


def token_counts(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` for each row of ``docs``, over whole texts.

    The counts are those of the tokenizer file at ``tokenizer_path`` (by default
    ``VOCABULARY`` in the folder ``TOKENIZER_DIR``) without begin or end tokens.
    Null and empty texts have none.  Every row gets its own result, repeated rows
    and rows without a ``doc_id`` too; other columns play no part.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [token_counter(path).count(text or "") for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_bytes"], pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    size = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), size.alias("n_bytes"), "text").mapInArrow(measure, _SCHEMA)


def token_report(docs: DataFrame, limit: int = TOKEN_LIMIT, tokenizer_path: str | None = None) -> DataFrame:
    """``token_counts`` with ``over_limit``: whether a text has more than ``limit`` tokens."""
    return materialize_texts(token_counts(docs, tokenizer_path), "token-counts").withColumn("over_limit", F.col("n_tokens") > limit)


def run_token_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return token_report(table_scan(spark, tables_dir, "documents"))
