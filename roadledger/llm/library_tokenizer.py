"""Text encoding with the ``tokenizers`` library, cached per pre-token."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from roadledger.llm.characters import find_pretoken_bounds
from roadledger.llm.ragged import as_binary, as_lists, flatten_bytes, flat_values

# Size limit of the pre-token cache. Frequent pre-tokens are cached long before it fills up.
MEMORY_BYTES = 48 << 20

_ID_LIST_TYPE = pa.list_(pa.int32())


class LibraryTokenizer:
    """Caching wrapper that returns the same ids as the library, without adding special tokens.

    A plain byte-level BPE encodes each pre-token independently, so only cache misses are sent to
    the model. Other tokenizer configurations, and texts that contain an added token, fall back to
    encoding the full text.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._added = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        pre_tokenizer = tokenizer.pre_tokenizer
        self._goes_by_piece = (
            tokenizer.normalizer is None
            and isinstance(tokenizer.model, models.BPE)
            and not tokenizer.model.dropout
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )
        self._pieces = pa.array([], pa.large_binary())
        self._piece_ids = pa.array([], _ID_LIST_TYPE)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. ``texts`` must not contain nulls."""
        use_fallback = np.full(len(texts), not self._goes_by_piece)
        for token in self._added:
            use_fallback |= np.asarray(pc.match_substring(texts, token))
        if not use_fallback.any():
            return self._encode_by_piece(texts)
        fallback_ids = [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.filter(use_fallback).to_pylist()
        ]
        encoded = [
            self._encode_by_piece(texts.filter(~use_fallback)),
            pa.array(fallback_ids, _ID_LIST_TYPE),
        ]
        return pa.concat_arrays(encoded).take(
            np.argsort(np.argsort(use_fallback, kind="stable"))
        )

    def _encode_by_piece(self, texts: pa.Array) -> pa.ListArray:
        data, text_bounds = flatten_bytes(texts)
        pretoken_bounds = find_pretoken_bounds(data, text_bounds)
        pretokens = as_binary(data, pretoken_bounds).dictionary_encode()
        ids, bounds = flat_values(
            self._recall(pretokens.dictionary).take(pretokens.indices)
        )
        return as_lists(ids, bounds[np.searchsorted(pretoken_bounds, text_bounds)])

    def _recall(self, pretokens: pa.Array) -> pa.ListArray:
        input_indices = pc.index_in(self._pieces, pretokens)
        cache_indices = np.full(len(pretokens), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = np.flatnonzero(
            input_indices.is_valid()
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._pieces) + np.arange(len(misses))
        uncached = pretokens.take(misses)
        token_ids = pa.concat_arrays([self._piece_ids, self._ask_model(uncached)])
        if self._pieces.nbytes + uncached.nbytes + token_ids.nbytes <= MEMORY_BYTES:
            self._pieces, self._piece_ids = (
                pa.concat_arrays([self._pieces, uncached]),
                token_ids,
            )
        return token_ids.take(cache_indices)

    def _ask_model(self, pretokens: pa.Array) -> pa.ListArray:
        data, bounds = flatten_bytes(pretokens)
        byte_level_text = (
            data.tobytes().decode("latin-1").translate(_bytes_to_unicode())
        )
        tokenize = self._tokenizer.model.tokenize
        ids = []
        id_bounds = [0]
        for start, end in pairwise(bounds.tolist()):
            ids += [token.id for token in tokenize(byte_level_text[start:end])]
            id_bounds.append(len(ids))
        return as_lists(np.array(ids, np.int32), np.array(id_bounds))


def _bytes_to_unicode() -> list[int]:
    """Map each byte to the model's code point: itself if printable, else the next one above 255."""
    alphabet = set(map(ord, pre_tokenizers.ByteLevel.alphabet()))
    extra_code_points = iter(sorted(alphabet - set(range(256))))
    return [
        byte if byte in alphabet else next(extra_code_points) for byte in range(256)
    ]
