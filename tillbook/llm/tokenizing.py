"""Batch tokenization with a word-level cache to avoid re-encoding repeated words."""

import json
import re

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tillbook.llm.arrays import split_at_offsets, lengths_to_offsets

MAX_REMEMBERED_WORDS = 1_000_000
WORDS_PER_BATCH = 20_000
WORDS_PER_PHRASE = 100


class WordTokenizer:
    """A caching encoder for a ``tokenizers`` definition that adds no special tokens, padding or truncation.

    Byte-level BPE always starts a token at a space before a visible character, at a newline after one, and at a comma
    or period after a letter. Texts are split at these boundaries, and each word's token IDs are cached. Other tokenizer
    types fall back to encoding the full texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._by_word = _splits_at_spaces(json.loads(definition))
        vocabulary = self._tokenizer.get_vocab()
        # A byte-level vocabulary represents each byte as one character.
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._forget()

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 texts and return the concatenated token IDs and the token count per text."""
        if not self._by_word:
            ids = self._encode_whole(texts)
            return ids.flatten().to_numpy(), np.diff(ids.offsets.to_numpy()).astype(
                np.int64
            )
        texts = [text.decode(errors="replace").encode() for text in texts]
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_offsets = lengths_to_offsets(list(map(len, texts)))
        is_word_start = np.zeros(len(data) + 1, bool)
        prev_bytes, next_bytes = data[:-1], data[1:]
        is_word_start[:-2] = (prev_bytes == ord(" ")) & _starts_visible_character(
            next_bytes
        )
        is_word_start[text_offsets[text_offsets > 0] - 1] = False
        is_word_start[1:-1] |= _in_char_range(prev_bytes, "!", "~") & (
            next_bytes == ord("\n")
        )
        is_word_start[1:-1] |= _in_char_range(prev_bytes, "a", "z") & (
            (next_bytes == ord(",")) | (next_bytes == ord("."))
        )
        is_word_start[text_offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        ids = self._look_up(split_at_offsets(data, word_offsets))
        token_offsets = ids.offsets.to_numpy()[
            np.searchsorted(word_offsets, text_offsets)
        ]
        return ids.flatten().to_numpy(), np.diff(token_offsets).astype(np.int64)

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.binary()), pa.array(
            [], pa.list_(pa.uint32())
        )

    def _look_up(self, words: pa.BinaryArray) -> pa.ListArray:
        if len(self._words) > MAX_REMEMBERED_WORDS:
            self._forget()
        n_cached = len(self._words)
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        self._words = dict_encoded.dictionary
        uncached_batches = (
            self._words.slice(start, WORDS_PER_BATCH)
            for start in range(n_cached, len(self._words), WORDS_PER_BATCH)
        )
        self._ids = pa.concat_arrays(
            [
                self._ids,
                *(self._encode_words(batch.to_pylist()) for batch in uncached_batches),
            ]
        )
        return self._ids.take(dict_encoded.indices[n_cached:])

    def _encode_words(self, words: list[bytes]) -> pa.ListArray:
        """Encode words joined at token boundaries to amortize call overhead, then split the IDs by word byte length."""
        phrases = [[]]
        for word in words:
            if (
                len(phrases[-1]) >= WORDS_PER_PHRASE
                or word[:2] not in _WORD_START_PREFIXES
            ):
                phrases.append([])
            phrases[-1].append(word)
        ids = self._encode_whole(list(map(b"".join, phrases))).flatten()
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids.to_numpy()]),
            lengths_to_offsets(list(map(len, words))),
        )
        return pa.ListArray.from_arrays(token_offsets.astype(np.int32), ids)

    def _encode_whole(self, texts: list[bytes]) -> pa.ListArray:
        decoded = (text.decode(errors="replace") for text in texts)
        # encode_batch_fast skips offset tracking, and a batch size of one keeps the task on a single core.
        ids = [
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in decoded
        ]
        return pa.array(ids, pa.list_(pa.uint32()))


def _in_char_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    return (data >= ord(first)) & (data <= ord(last))


def _starts_visible_character(data: np.ndarray) -> np.ndarray:
    """Flag bytes that cannot start UTF-8 whitespace, whose lead byte is always <= 0x20, 0xC2, or 0xE1 to 0xE3."""
    return (data > 0x20) & (data != 0xC2) & ((data < 0xE1) | (data > 0xE3))


_WORD_START_PREFIXES = {
    b" %c" % byte for byte in np.flatnonzero(_starts_visible_character(np.arange(256)))
}


def _splits_at_spaces(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    added_token_checks = (
        re.fullmatch(r"[\w<|/>]+", token["content"], re.ASCII)
        and not (token["lstrip"] or token["rstrip"])
        for token in definition["added_tokens"]
    )
    return (
        (pre_tokenizer.get("type"), model.get("type"), definition["normalizer"])
        == ("ByteLevel", "BPE", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(added_token_checks)
    )
