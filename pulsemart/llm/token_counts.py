"""Token counts by batch encoding in an Arrow function that returns nothing but lengths.

Texts are taken in batches of equal bytes and cut at safe boundaries: at the ends of words, where
the tokenizer starts a new token in any case. A long text thus never reaches the tokenizer whole,
and each different fragment of a batch is encoded once.
"""

import json
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from pulsemart.llm.arrays import list_sums
from pulsemart.llm.columns import doc_id, utf8_bytes
from pulsemart.llm.texts import Texts, map_blocks

# The libraries take some hundred bytes for each byte that they encode at once.
_ENCODE_BATCH_SIZE = 1 << 15


def count_tokens(
    documents: DataFrame, tokenizer_file: str, batch_bytes: int = 16 << 20
) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every document.

    The tokenizer is a ``tokenizers`` .json file or a SentencePiece .model file, which is read here
    and sent to the tasks. No special tokens are added, and nothing is truncated or padded. A
    tokenizer whose settings do not prove the boundaries safe is given whole texts.

    A null or empty text has 0 bytes and 0 tokens. Repeated rows and rows without an id are counted
    like any other, and further columns are ignored.
    """
    kinds = {".json": _JsonTokenizer, ".model": _SentencePieceTokenizer}
    path = Path(tokenizer_file)
    if path.suffix not in kinds:
        raise ValueError(f"{path} is neither a .json nor a .model tokenizer")
    kind = kinds[path.suffix]
    content = path.read_bytes()

    @F.arrow_udf("long")
    def n_tokens(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = kind(content)
        for column in columns:
            yield map_blocks(
                lambda texts: pa.array(_count_text_tokens(tokenizer, texts)),
                column,
                batch_bytes,
            )

    return documents.select(
        doc_id(),
        F.octet_length(utf8_bytes()).cast("long").alias("n_bytes"),
        n_tokens(utf8_bytes()).alias("n_tokens"),
    )


class _JsonTokenizer:
    # Besides a space, these end a word for the byte-level split pattern.
    marks = b"\n.,;:!?"

    def __init__(self, content: bytes) -> None:
        # A task has one core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        settings = json.loads(content)
        splitter = settings.get("pre_tokenizer") or {}
        self.cuts_are_safe = (
            splitter.get("type") == "ByteLevel"
            and splitter.get("use_regex", True)
            and not splitter.get("add_prefix_space")
            and not settings.get("normalizer")
            and not any(
                token["rstrip"]
                or set(token["content"].encode()) & set(b" " + self.marks)
                for token in settings["added_tokens"]
            )
        )

    def lengths(self, texts: list[str], after_word: bool) -> list[int]:
        return [
            *map(
                len, self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            )
        ]


class _SentencePieceTokenizer:
    marks = b""

    def __init__(self, content: bytes) -> None:
        self._model = SentencePieceProcessor(model_proto=content, num_threads=1)
        pieces = self._model.id_to_piece(list(range(len(self._model))))
        self.cuts_are_safe = not any("▁" in piece.lstrip("▁") for piece in pieces)

    def lengths(self, texts: list[str], after_word: bool) -> list[int]:
        # The start of a text is encoded differently, so a later fragment gets a word to follow.
        word = "a" if after_word else ""
        extra = len(self._model.encode(word))
        return [
            len(ids) - extra
            for ids in self._model.encode([word + text for text in texts])
        ]


def _count_text_tokens(
    tokenizer: _JsonTokenizer | _SentencePieceTokenizer, texts: Texts
) -> np.ndarray:
    def lengths(fragments: Texts, after_word: bool) -> np.ndarray:
        different, places = fragments.deduplicated()
        found = []
        for batch in different.blocks(_ENCODE_BATCH_SIZE):
            found += tokenizer.lengths(batch.to_strings(), after_word)
        return np.array(found, np.int64)[places]

    if not tokenizer.cuts_are_safe:
        return lengths(texts, after_word=False)
    fragments, offsets = texts.cut_after_words(tokenizer.marks)
    counts = lengths(fragments, after_word=True)
    first = offsets[:-1][texts.sizes > 0]
    counts[first] = lengths(fragments.take(first), after_word=False)
    return list_sums(counts, offsets)
