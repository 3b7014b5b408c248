"""Encode texts as token ids using a tokenizer file from the `tokenizers` library."""

import os
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer, models, pre_tokenizers

from flockhouse.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    sizes_to_offsets,
    slice_by_bytes,
)
from flockhouse.llm.workers import WordCache, text_udf_column

ID_TYPE = np.dtype("<u4")
END_ID = 0


def load_tokenizer_definition(path: str | None = None) -> str:
    """Read a tokenizer file. Defaults to the byte-level BPE tokenizer in `$TOKENIZER_DIR`."""
    return Path(
        path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ).read_text(encoding="utf-8")


def token_ids(
    spark: SparkSession, tokenizer_path: str | None = None, end_id: int = END_ID
) -> Column:
    """Return a binary column with the token ids of `text` followed by `end_id`, packed as little-endian uint32."""
    return text_udf_column(
        spark,
        partial(Encoder, load_tokenizer_definition(tokenizer_path), end_id),
        "binary",
    )


class Encoder:
    """Tokenizes each text without adding special tokens, then appends `end_id`.

    Byte-level BPE never merges a non-whitespace character with the whitespace after it. Texts can therefore be split
    at those boundaries and each distinct word tokenized once, with the same result as tokenizing the whole text.
    Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str, end_id: int = END_ID):
        # Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        self._memo = None
        if _encodes_words_independently(self._tokenizer):
            added_tokens = self._tokenizer.get_added_tokens_decoder()
            tokens = map(
                self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
            )
            # Unlike added tokens, regular tokens represent each byte as one character.
            self._token_bytes = np.array(
                [
                    len(t.encode() if i in added_tokens else t or "")
                    for i, t in enumerate(tokens)
                ]
            )
            self._memo = WordCache(self._encode_words)

    def __call__(self, texts: pa.Array) -> pa.Array:
        ids, offsets = (
            self._word_by_word(texts) if self._memo else self._encode(texts.to_pylist())
        )
        return to_binary_array(
            np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(len(offsets))
        )

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        ]
        return np.fromiter(chain.from_iterable(encoded), ID_TYPE), sizes_to_offsets(
            [len(ids) for ids in encoded]
        )

    def _word_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = flatten_bytes(texts)
        whitespace_positions = np.flatnonzero(_is_space_or_newline(data))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[
            whitespace_positions[_follows_non_whitespace(data, whitespace_positions)]
        ] = True
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        encodings, indices = self._memo(
            to_binary_array(data, word_offsets).view(pa.string())
        )
        ids, offsets = flatten_bytes(encodings.take(indices))
        return (
            ids.view(ID_TYPE),
            offsets[np.searchsorted(word_offsets, text_offsets)] // ID_TYPE.itemsize,
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words, concatenating adjacent ones at safe split boundaries to reduce tokenizer calls."""
        encoded = []
        for chunk in slice_by_bytes(words, 1 << 16):
            data, offsets = flatten_bytes(chunk)
            starts = offsets[:-1]
            joins_previous = (
                _is_space_or_newline(data[starts])
                & _follows_non_whitespace(data, starts)
                & (np.arange(len(starts)) % 64 > 0)
            )
            concatenated = to_binary_array(
                data, np.append(starts[~joins_previous], len(data))
            ).view(pa.string())
            ids, _ = self._encode(concatenated.to_pylist())
            encoded.append(
                to_binary_array(
                    ids,
                    np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets),
                )
            )
        return pa.concat_arrays(encoded)


def _encodes_words_independently(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(
            tokenizer.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
        and not any(
            token.lstrip or token.rstrip or token.content.split() != [token.content]
            for token in added_tokens
        )
    )


def _is_space_or_newline(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | (data == ord("\n"))


def _follows_non_whitespace(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return whether the character before each position is guaranteed not to be whitespace.

    In UTF-8, non-ASCII whitespace has a leading byte of C2, E1, E2 or E3.
    """
    prev1, prev2, prev3 = (data.take(positions - lag, mode="clip") for lag in (1, 2, 3))
    is_visible_ascii = (prev1 > 0x20) & (prev1 < 0x7F)
    return (
        is_visible_ascii
        | ((prev2 >= 0xC3) & (prev2 <= 0xDF))
        | (prev3 == 0xE0)
        | ((prev3 >= 0xE4) & (prev3 <= 0xEF))
    )
