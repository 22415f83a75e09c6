"""Byte-pair encoding (BPE) and decoding of documents, in one pass without a shuffle.

Text is split into words by the vocabulary file's own normaliser and pre-tokenizer, so Unicode
handling matches the rules the vocabulary was built with. This module does the merging and decoding.
"""

import json
import re
from collections.abc import Mapping
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from spotcast.llm.merges import MergeTable
from spotcast.llm.tasks import Columns, with_computed_columns
from spotcast.llm.vocabulary import TextEncoder, TokenIds, Vocabulary, token_ids_type
from spotcast.llm.words import to_list_array, lengths_to_bounds

_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def encode(
    docs_df: DataFrame, vocabulary: Vocabulary, packed: bool = False
) -> DataFrame:
    """Encode ``text`` into ``token_ids`` and ``n_tokens``, replacing those columns if present.

    Null or empty text yields no tokens. Special tokens are not inserted, but those that appear
    literally in the text are mapped to their ids. With ``packed``, ids are stored as little-endian
    32-bit integers in a binary column. Raises ``ValueError`` if the vocabulary is not plain BPE.
    """
    codec = _Codec(docs_df.sparkSession, vocabulary, packed)
    return with_computed_columns(docs_df, codec.encode, codec.schema, "text")


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids``, packed or unpacked, into a ``decoded`` column.

    Special tokens are included, out-of-vocabulary ids are skipped, and null decodes to an empty
    string. If the vocabulary defines no decoder, tokens are joined with spaces.
    """
    codec = _Codec(df.sparkSession, vocabulary)
    return with_computed_columns(df, codec.decode, "decoded string", "token_ids")


def round_trip(
    docs_df: DataFrame, vocabulary: Vocabulary, packed: bool = False
) -> DataFrame:
    """Apply ``encode`` and then ``decode``, using one Python worker per task instead of two."""
    codec = _Codec(docs_df.sparkSession, vocabulary, packed)
    return with_computed_columns(
        docs_df, codec.round_trip, f"{codec.schema}, decoded string", "text"
    )


class BpeEncoder:
    """Encodes strings into token ids using a BPE vocabulary."""

    def __init__(self, definition: str) -> None:
        config = _parse_tokenizer_config(definition)
        model = config["model"]
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._table = MergeTable(model["vocab"], merges)
        self._inner = _build_symbol_lookup(model["vocab"], "")
        self._final = _build_symbol_lookup(
            model["vocab"], model["end_of_word_suffix"] or ""
        )
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        added_token_pattern = "|".join(
            map(re.escape, sorted(self._added, key=len, reverse=True))
        )
        self._around_added = re.compile(f"({added_token_pattern or '(?!)'})").split

        stripped_config = config | {
            "model": model | {"vocab": {}, "merges": []},
            "added_tokens": [],
        }
        tokenizer = Tokenizer.from_str(json.dumps(stripped_config))
        self._normalise = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str

    def encode_each(self, texts: list[str]) -> list[bytes]:
        """Return the packed token ids for each string."""
        pieces_by_text = [self._pieces(text) for text in texts]
        unique_words = list(
            {
                piece
                for pieces in pieces_by_text
                for piece in pieces
                if isinstance(piece, str)
            }
        )
        ids_by_piece = dict(
            zip(
                unique_words,
                self._table.apply(self._symbols(unique_words)).each(),
                strict=True,
            )
        )
        ids_by_piece |= {
            token_id: token_id.to_bytes(4, "little")
            for token_id in self._added.values()
        }
        return [
            b"".join([ids_by_piece[piece] for piece in pieces])
            for pieces in pieces_by_text
        ]

    def _pieces(self, text: str) -> list[str | int]:
        """Pre-tokenize text into words for merging, replacing added tokens with their ids."""
        pieces: list[str | int] = []
        for part in self._around_added(text):
            if part in self._added:
                pieces.append(self._added[part])
            elif part:
                pieces += [piece for piece, _ in self._split(self._normalise(part))]
        return pieces

    def _symbols(self, words: list[str]) -> TokenIds:
        """Map each character to its token id, dropping out-of-vocabulary characters."""
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        bounds = lengths_to_bounds(np.fromiter(map(len, words), np.int64))
        ids = self._inner.take(code_points, mode="clip")
        last_char_idx = bounds[1:] - 1
        ids[last_char_idx] = self._final.take(code_points[last_char_idx], mode="clip")
        return _filter_tokens(TokenIds(ids, bounds), ids >= 0)


class BpeDecoder:
    """Decodes token ids into text."""

    def __init__(self, definition: str) -> None:
        config = _parse_tokenizer_config(definition)
        self._byte_level = config["decoder"] is not None
        to_bytes = _token_to_bytes if self._byte_level else str.encode
        tokens = {
            token_id: to_bytes(token)
            for token, token_id in config["model"]["vocab"].items()
        }
        tokens |= {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        self._tokens = pa.array(
            [tokens.get(token_id) for token_id in range(max(tokens) + 2)]
        )
        self._known = self._tokens.is_valid().to_numpy(zero_copy_only=False)

    def decode(self, tokens: TokenIds) -> pa.Array:
        """Decode each token sequence into a string."""
        tokens = _filter_tokens(
            tokens, (tokens.ids >= 0) & self._known.take(tokens.ids, mode="clip")
        )
        token_bytes = to_list_array(self._tokens.take(tokens.ids), tokens.bounds)
        if not self._byte_level:
            return pc.binary_join(token_bytes, b" ").cast(pa.string())
        joined = pc.binary_join(token_bytes, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())


class _Codec:
    """Per-task codec state. The word cache is freed with the task so idle workers don't keep it."""

    def __init__(
        self, spark: SparkSession, vocabulary: Vocabulary, packed: bool = False
    ) -> None:
        self._definition = vocabulary.broadcast(spark)
        _parse_tokenizer_config(self._definition.value)
        self._by_word = vocabulary.by_word
        self._packed = packed
        self.schema = f"token_ids {token_ids_type(packed)}, n_tokens long"

    def encode(self, texts: pa.Array) -> Columns:
        tokens = self._text_encoder.encode(texts)
        return {
            "token_ids": tokens.column(self._packed),
            "n_tokens": np.diff(tokens.bounds),
        }

    def decode(self, ids: pa.Array) -> Columns:
        return {
            "decoded": _load_decoder(self._definition.value).decode(TokenIds.of(ids))
        }

    def round_trip(self, texts: pa.Array) -> Columns:
        encoded = self.encode(texts)
        return encoded | self.decode(encoded["token_ids"])

    @cached_property
    def _text_encoder(self) -> TextEncoder:
        return TextEncoder(
            _load_encoder(self._definition.value).encode_each, self._by_word
        )


@lru_cache(maxsize=1)
def _load_encoder(definition: str) -> BpeEncoder:
    return BpeEncoder(definition)


@lru_cache(maxsize=1)
def _load_decoder(definition: str) -> BpeDecoder:
    return BpeDecoder(definition)


def _parse_tokenizer_config(definition: str) -> dict:
    config = json.loads(definition)
    model = config["model"]
    added_tokens = config["added_tokens"]
    unsupported = [name for name in _UNSUPPORTED_MODEL_OPTIONS if model.get(name)]
    unsupported += [
        name
        for name in _UNSUPPORTED_TOKEN_OPTIONS
        if any(token[name] for token in added_tokens)
    ]
    if model["type"] != "BPE" or config["pre_tokenizer"] is None:
        unsupported.append("a model other than BPE over split words")
    if config["decoder"] and config["decoder"]["type"] != "ByteLevel":
        unsupported.append(f"the {config['decoder']['type']} decoder")
    if unsupported:
        raise ValueError(
            f"The vocabulary uses {', '.join(unsupported)}, which is not supported"
        )
    return config


def _build_symbol_lookup(vocab: Mapping[str, int], suffix: str) -> np.ndarray:
    """Build a lookup table from code point to the token id of that character plus ``suffix``.

    Missing characters map to -1, as does the last entry, which catches out-of-range lookups.
    """
    symbols = {
        ord(token[0]): token_id
        for token, token_id in vocab.items()
        if token and token[1:] == suffix
    }
    table = np.full(max(symbols, default=0) + 2, -1, np.int32)
    table[list(symbols)] = list(symbols.values())
    return table


def _filter_tokens(tokens: TokenIds, keep_mask: np.ndarray) -> TokenIds:
    if keep_mask.all():
        return tokens
    return TokenIds(tokens.ids[keep_mask], lengths_to_bounds(keep_mask)[tokens.bounds])


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_unicode_to_byte_table()).encode("latin-1")


@lru_cache(maxsize=1)
def _unicode_to_byte_table() -> dict[int, int]:
    """Map byte-level BPE code points (256 and up) back to space and the non-printable bytes."""
    remapped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return dict(enumerate(remapped_bytes, start=256))
