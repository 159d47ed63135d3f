"""Text encoding with a ``tokenizers`` vocabulary, caching token ids per distinct word in a task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from loadbay.llm.batches import (
    flat,
    to_list_array,
    byte_mask,
    lengths_to_offsets,
    to_binary_like_array,
    text_bytes,
)

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_SPACE_LEAD_BYTES = {0xC2, 0xE1, 0xE2, 0xE3}
_CACHE_BYTES = 32 << 20
_CHUNKS_PER_CALL = 128


class TokenEncoder:
    """Faster equivalent of ``Tokenizer.encode(text, add_special_tokens=False)`` with identical ids.

    A byte-level tokenizer never merges a word's leading space with the preceding text. Texts are
    therefore split before those spaces, and each chunk's token ids are stored in a size-limited
    cache. Other tokenizer types fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._is_cuttable = _splits_before_words(tokenizer)
        added_tokens = {
            n: t.content.encode()
            for n, t in tokenizer.get_added_tokens_decoder().items()
        }
        unsafe_bytes = {
            *range(ord(" ") + 1),
            *_SPACE_LEAD_BYTES,
            *(text[0] for text in added_tokens.values()),
        }
        self._word_starts = bytes(value not in unsafe_bytes for value in range(256))
        # A byte-level vocabulary represents each byte as one character.
        id_to_token = {
            token_id: text for text, token_id in tokenizer.get_vocab().items()
        } | added_tokens
        self._token_bytes = np.zeros(max(id_to_token) + 1, np.int64)
        self._token_bytes[list(id_to_token)] = list(map(len, id_to_token.values()))
        self._chunks = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts and return the flattened token ids and per-text offsets."""
        if not self._is_cuttable:
            return self._encode_each(texts)
        data, text_offsets = text_bytes(texts)
        is_boundary = self._safe_cuts(data)
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = to_binary_like_array(
            data, chunk_offsets, pa.large_string()
        ).dictionary_encode()
        ids, offsets = flat(self._recall(chunks.dictionary).take(chunks.indices))
        return ids, offsets[np.searchsorted(chunk_offsets, text_offsets)]

    def _safe_cuts(self, data: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (data[:-1] == ord(" ")) & byte_mask(
            data[1:], self._word_starts
        )
        return is_boundary

    def _recall(self, chunks: pa.Array) -> pa.Array:
        """Return the token ids of distinct chunks, encoding any cache misses.

        Entries are never evicted, since the chunks seen first tend to be the most frequent.
        """
        matches = pc.index_in(self._chunks, chunks).fill_null(-1).to_numpy()
        cache_indices = np.full(len(chunks), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = chunks.filter(pa.array(cache_indices < 0))
        cache_indices[cache_indices < 0] = len(self._chunks) + np.arange(len(misses))
        all_ids = pa.concat_arrays([self._ids, self._encode_chunks(misses)])
        if self._chunks.nbytes + misses.nbytes + all_ids.nbytes <= _CACHE_BYTES:
            self._chunks, self._ids = pa.concat_arrays([self._chunks, misses]), all_ids
        return all_ids.take(cache_indices)

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        """Batch-encode chunks joined at safe boundaries, then split the ids by byte offset."""
        data, offsets = text_bytes(chunks)
        can_merge = self._safe_cuts(data)[offsets]
        can_merge[:-1] &= np.diff(offsets) > 1
        can_merge[::_CHUNKS_PER_CALL] = False
        ids, _ = self._encode_each(
            to_binary_like_array(data, offsets[~can_merge], pa.large_string())
        )
        return to_list_array(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
            for text in texts.to_pylist()
        )
        ids = [np.array(encoding.ids, np.uint32) for encoding in encodings]
        return np.concatenate([np.zeros(0, np.uint32), *ids]), lengths_to_offsets(
            list(map(len, ids))
        )


def _splits_before_words(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not getattr(tokenizer.model, "continuing_subword_prefix", None)
        and not getattr(tokenizer.model, "end_of_word_suffix", None)
        and all(
            tokenizer.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
        and not any(
            " " in token.content or token.lstrip or token.rstrip
            for token in added_tokens
        )
    )
