"""Batch tokenization that produces the same token ids as encoding each text separately with `tokenizers`."""

import codecs
import json
import string
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from weirline.llm.arrays import array_from_buffers, to_utf8_buffers

TOKEN_DTYPE = np.dtype("<u4")

# Size limit of each encoder's cache. It keeps the first words seen, which include the common ones.
_CACHE_BYTES = 24 << 20

# Byte-level vocabularies map printable bytes to themselves and all other bytes to code points starting at U+0100.
_UNPRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = "".join(
    chr(0x100 + _UNPRINTABLE_BYTES.index(byte) if byte in _UNPRINTABLE_BYTES else byte)
    for byte in range(256)
)

# An optional space followed by ASCII or Latin-1 letters, in UTF-8. The byte-level pre-tokenizer never splits this.
_PLAIN_WORD_REGEX = r"\A ?(?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+\z"

# Punctuation that ends a word. Excludes apostrophes, which can start contractions, and special token characters.
_IS_SPLIT_PUNCTUATION = bytes(
    chr(byte) in set(string.punctuation) - set("'<>|_[]") for byte in range(256)
)

# Plain words are encoded in batches, delimited by a byte that appears in no BPE merge.
_WORD_DELIMITER = b"\0"
_WORDS_PER_CALL = 32


def _bytes_to_unicode(content: bytes) -> str:
    return codecs.charmap_decode(content, "strict", _BYTE_TO_UNICODE)[0]


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of byte offsets at which `data` can be split without changing its byte-level pre-tokenization."""
    is_ascii_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    starts_word = is_ascii_letter | (data - np.uint8(0xC3) < 0xE0 - 0xC3)
    ends_letter = is_ascii_letter.copy()
    ends_letter[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    is_punct = np.frombuffer(data.tobytes().translate(_IS_SPLIT_PUNCTUATION), bool)
    is_newline = data == ord("\n")
    split_mask = np.zeros(len(data) + 1, bool)
    split_mask[:-2] = (data[:-1] == ord(" ")) & starts_word[1:]
    split_mask[1:-1] |= ends_letter[:-1] & (
        is_punct[1:] | is_newline[1:] | (data[1:] == ord(" "))
    )
    split_mask[2:-1] |= (
        (is_punct[:-2] | ends_letter[:-2]) & is_newline[1:-1] & starts_word[2:]
    )
    return split_mask


def _is_split_sensitive(added_token: dict) -> bool:
    """Return whether splitting could break an added token or change its match, or a plain word could contain it."""
    content = added_token["content"]
    is_split = _safe_split_mask(np.frombuffer(f"a{content}a".encode(), np.uint8))[
        2:-2
    ].any()
    return (
        is_split
        or content.strip().isalpha()
        or any(map(added_token.get, ("lstrip", "rstrip", "single_word")))
    )


def _supports_splitting(config: dict) -> bool:
    """Return whether the tokenizer config describes standard byte-level BPE."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    delimiter = _bytes_to_unicode(_WORD_DELIMITER)
    unsupported_options = (
        "dropout",
        "ignore_merges",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    return (
        (
            pre_tokenizer.get("type"),
            pre_tokenizer.get("use_regex", True),
            model.get("type"),
        )
        == ("ByteLevel", True, "BPE")
        and not (
            pre_tokenizer["add_prefix_space"]
            or config.get("normalizer")
            or any(map(model.get, unsupported_options))
        )
        and [token for token in model["vocab"] if delimiter in token] == [delimiter]
        and not any(map(_is_split_sensitive, config["added_tokens"]))
    )


class Encoder:
    """Encodes texts using a `tokenizer.json` definition, without adding special tokens, padding or truncation.

    For byte-level BPE, texts are split into words and each distinct word is encoded once, which is several times
    faster. Other tokenizers receive the texts unsplit.
    """

    def __init__(self, definition: str):
        self._may_cut = _supports_splitting(json.loads(definition))
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._merger = Tokenizer(self._tokenizer.model)
        self._known = self._known_ids = pa.array([], pa.large_binary())

    def _encode_plain(self, chunks: pa.Array) -> pa.Array:
        """Encode words that need no further splitting, bypassing most of the tokenizer pipeline."""
        words = chunks.to_numpy(zero_copy_only=False).tolist()
        groups = (
            words[start : start + _WORDS_PER_CALL]
            for start in range(0, len(words), _WORDS_PER_CALL)
        )
        batches = (
            [_bytes_to_unicode(_WORD_DELIMITER.join(group) + _WORD_DELIMITER)]
            for group in groups
        )
        ids = np.fromiter(
            chain.from_iterable(
                self._merger.encode_batch_fast(batch)[0].ids for batch in batches
            ),
            TOKEN_DTYPE,
        )
        is_delimiter = ids == self._merger.token_to_id(
            _bytes_to_unicode(_WORD_DELIMITER)
        )
        offsets = np.append(0, np.flatnonzero(is_delimiter) - np.arange(len(words)))
        return array_from_buffers(
            ids[~is_delimiter].view(np.uint8), offsets * TOKEN_DTYPE.itemsize
        )

    def _encode_whole(self, chunks: pa.Array) -> pa.Array:
        texts = (chunk.decode(errors="replace") for chunk in chunks.to_pylist())
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False) for text in texts
        )
        return pa.array(
            [np.array(encoding.ids, TOKEN_DTYPE).tobytes() for encoding in encodings],
            pa.large_binary(),
        )

    def _encode_distinct(self, chunks: pa.Array) -> pa.Array:
        """Return the token ids of each of the distinct `chunks` as bytes, using the cache where possible."""
        cached_ids = self._known_ids.take(pc.index_in(chunks, self._known))
        cache_misses = chunks.filter(cached_ids.is_null())
        is_plain = pc.and_(
            pc.match_substring_regex(cache_misses, _PLAIN_WORD_REGEX), self._may_cut
        )
        plain_words = cache_misses.filter(is_plain)
        other_chunks = cache_misses.filter(pc.invert(is_plain))
        new_chunks = pa.concat_arrays([plain_words, other_chunks])
        new_ids = pa.concat_arrays(
            [self._encode_plain(plain_words), self._encode_whole(other_chunks)]
        )
        if (
            sum(
                array.nbytes
                for array in (self._known, self._known_ids, new_chunks, new_ids)
            )
            <= _CACHE_BYTES
        ):
            self._known = pa.concat_arrays([self._known, new_chunks])
            self._known_ids = pa.concat_arrays([self._known_ids, new_ids])
        return pc.coalesce(cached_ids, new_ids.take(pc.index_in(chunks, new_chunks)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, returning the concatenated token ids and the offsets that delimit each text."""
        data, text_offsets = to_utf8_buffers(texts)
        split_mask = (
            _safe_split_mask(data) if self._may_cut else np.zeros(len(data) + 1, bool)
        )
        split_mask[text_offsets] = True
        split_offsets = np.flatnonzero(split_mask)
        chunks = array_from_buffers(data, split_offsets).dictionary_encode()
        ids, chunk_offsets = to_utf8_buffers(
            self._encode_distinct(chunks.dictionary).take(chunks.indices)
        )
        return (
            ids.view(TOKEN_DTYPE),
            chunk_offsets[np.searchsorted(split_offsets, text_offsets)]
            // TOKEN_DTYPE.itemsize,
        )
