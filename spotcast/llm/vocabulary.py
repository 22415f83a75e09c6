"""Tokenizer loading and text encoding, with an optional per-word cache."""

import os
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from spotcast.llm.words import (
    to_list_array,
    lengths_to_bounds,
    split_words,
    flatten_text_bytes,
)

# Words per cache generation. Each worker keeps two generations, about 150 MB in total.
REMEMBERED_WORDS = 600_000

_PROBE_TEXT = "It's 42,\tcafé  au\nlait! "

type EncodeEach = Callable[[list[str]], list[bytes]]


@dataclass(frozen=True)
class Vocabulary:
    """A ``tokenizers`` JSON file, which only needs to exist on the driver.

    Set ``by_word`` if the tokenizer drops whitespace and no token spans it. Each word is then
    encoded once and cached, which is several times faster.
    """

    path: str
    by_word: bool = False

    def broadcast(self, spark: SparkSession) -> Broadcast:
        """Broadcast the tokenizer JSON to the executors.

        Raises ``ValueError`` if ``by_word`` is set but changes the encoding of a probe text.
        """
        definition = Path(self.path).read_text(encoding="utf-8")
        if self.by_word:
            encoded_text, *encoded_words = load_library_encoder(definition)(
                [_PROBE_TEXT, *_PROBE_TEXT.split()]
            )
            if encoded_text != b"".join(encoded_words):
                raise ValueError(f"{self.path} cannot encode a text word by word")
        return spark.sparkContext.broadcast(definition)


def word_vocabulary(folder: str | None = None) -> Vocabulary:
    """Return the standard vocabulary in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return Vocabulary(os.path.join(folder, "word_bpe_49k.json"), by_word=True)


def load_library_encoder(definition: str) -> EncodeEach:
    """Build a batch encoder that returns packed ids, with no special tokens, truncation or padding."""
    # Disable tokenizer parallelism by default, as Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_each(texts: list[str]) -> list[bytes]:
        encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return TokenIds.of(
            pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))
        ).each()

    return encode_each


@dataclass(frozen=True)
class TokenIds:
    """Flattened token ids for a batch of texts, with the offsets that delimit each text."""

    ids: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "TokenIds":
        """Build from a column of id lists or packed ids. Null rows become empty and null ids -1."""
        if pa.types.is_list(column.type):
            lengths = column.value_lengths().fill_null(0).to_numpy()
            return cls(
                column.flatten().fill_null(-1).to_numpy(), lengths_to_bounds(lengths)
            )
        data, bounds = flatten_text_bytes(column)
        return cls(data.view("<i4"), bounds // 4)

    def column(self, packed: bool) -> pa.Array:
        """Return an Arrow array of id lists or, if ``packed``, of little-endian int32 bytes."""
        if not packed:
            return to_list_array(self.ids, self.bounds)
        buffers = map(
            pa.py_buffer, (4 * self.bounds, np.ascontiguousarray(self.ids, "<i4"))
        )
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.bounds) - 1, [None, *buffers]
        )

    def each(self) -> list[bytes]:
        """Return the packed token ids for each text."""
        return self.column(packed=True).to_numpy(zero_copy_only=False).tolist()


def token_ids_type(packed: bool) -> str:
    """Return the Spark SQL type of a token ids column."""
    return "binary" if packed else "array<int>"


class TextEncoder:
    """Encodes whole texts or, with ``by_word``, individual words through a two-generation cache."""

    def __init__(self, encode_each: EncodeEach, by_word: bool) -> None:
        self._encode_each = encode_each
        self._by_word = by_word
        self._recent: dict[bytes, bytes] = {}
        self._older: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> TokenIds:
        """Encode each text to token ids, treating nulls as empty."""
        if not self._by_word:
            encoded_texts = self._encode(
                texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
            )
            return TokenIds.of(pa.array(encoded_texts, pa.large_binary()))
        words = split_words(texts)
        encoded_words = pa.array(self._recall(words.distinct), pa.large_binary())
        word_tokens = TokenIds.of(encoded_words.take(words.codes))
        return TokenIds(word_tokens.ids, word_tokens.bounds[words.bounds])

    def _recall(self, words: list[bytes]) -> list[bytes]:
        if len(self._recent) > REMEMBERED_WORDS:
            self._older, self._recent = self._recent, {}
        recent_cache = self._recent
        older_cache = self._older
        cache_misses = []
        for word in words:
            if word not in recent_cache:
                if (ids := older_cache.pop(word, None)) is None:
                    cache_misses.append(word)
                else:
                    recent_cache[word] = ids
        recent_cache.update(zip(cache_misses, self._encode(cache_misses), strict=True))
        return [recent_cache[word] for word in words]

    def _encode(self, texts: list[bytes]) -> list[bytes]:
        return self._encode_each([text.decode(errors="replace") for text in texts])
