"""Encode and decode Arrow arrays inside Spark tasks using a Hugging Face `tokenizers` file."""

from __future__ import annotations

import json
import os
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from facetrank.llm.batches import to_list_array, lengths_to_offsets

DEFAULT_TOKENIZER_FILE = "word_bpe_49k.json"

_REMEMBERED_WORDS = 400_000
_MAX_CACHE_BYTES = 2**25
_WORDS_PER_CALL = 512


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a tokenizer file (a few megabytes) to the executors, reading from `TOKENIZER_DIR` by default."""
    tokenizer_file = (
        Path(path)
        if path
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    )
    return spark.sparkContext.broadcast(tokenizer_file.read_text(encoding="utf-8"))


class Codec:
    """Encodes full texts without adding special tokens, and decodes without skipping them.

    If the vocabulary has an end-of-word suffix and discards whitespace, words are encoded independently.
    The codec then caches token IDs per word and only tokenizes cache misses, which is several times faster.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self._by_word = (
            bool(config["model"].get("end_of_word_suffix"))
            and not self.encode(" \t\n\v\f\r")
            and all(
                len(token["content"].split()) == 1 for token in config["added_tokens"]
            )
        )
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.list_(pa.int32()))
        self._uses = np.zeros(0, np.int64)
        self._spellings: pa.Array | None = None

    def encode(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def encode_all(self, texts: pa.Array) -> pa.ListArray:
        if not self._by_word:
            return pa.array(
                [self.encode(text) for text in texts.to_pylist()], pa.list_(pa.int32())
            )
        cache_indices, text_offsets = self._look_up(texts)
        ids_per_word = self._word_ids.take(cache_indices)
        return to_list_array(
            ids_per_word.values, ids_per_word.offsets.to_numpy()[text_offsets]
        )

    def count_all(self, texts: pa.Array) -> np.ndarray:
        if not self._by_word:
            return self.encode_all(texts).value_lengths().to_numpy()
        cache_indices, text_offsets = self._look_up(texts)
        return np.diff(
            lengths_to_offsets(
                self._word_ids.value_lengths().to_numpy()[cache_indices]
            )[text_offsets]
        )

    def decode_all(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs, skipping null and out-of-vocabulary IDs."""
        if self._spellings is None:
            vocab_ids = range(self._tokenizer.get_vocab_size())
            self._spellings = pa.array(
                [self._tokenizer.id_to_token(token_id) for token_id in vocab_ids],
                pa.string(),
            )
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        in_vocab = (flat_ids >= 0) & (flat_ids < len(self._spellings))
        offsets = lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        if not in_vocab.all():
            flat_ids, offsets = (
                flat_ids[in_vocab],
                lengths_to_offsets(in_vocab)[offsets],
            )
        if self._tokenizer.decoder is None:
            return pc.binary_join(
                to_list_array(self._spellings.take(flat_ids), offsets), " "
            )
        texts = [
            self._tokenizer.decode(token_ids, skip_special_tokens=False)
            for token_ids in to_list_array(flat_ids, offsets).to_pylist()
        ]
        return pa.array(texts, pa.string())

    def _look_up(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Cache any new words, then return each word's cache index and the word offsets of each text."""
        self._forget_rare_words()
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        num_cached = len(self._words)
        dict_encoded = pa.concat_arrays(
            [self._words, words.flatten()]
        ).dictionary_encode()
        self._words, cache_indices = (
            dict_encoded.dictionary,
            dict_encoded.indices.to_numpy()[num_cached:],
        )
        batch_starts = range(num_cached, len(self._words), _WORDS_PER_CALL)
        new_word_ids = [
            self._encode_words(self._words[start : start + _WORDS_PER_CALL].to_pylist())
            for start in batch_starts
        ]
        self._word_ids = pa.concat_arrays([self._word_ids, *new_word_ids])
        frequencies = np.bincount(cache_indices, minlength=len(self._words))
        frequencies[:num_cached] += self._uses
        self._uses = frequencies
        return cache_indices, words.offsets.to_numpy()

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        # Encoding one joined string is cheaper than encoding each word. Start offsets map tokens back to words.
        encoding = self._tokenizer.encode(" ".join(words), add_special_tokens=False)
        word_starts = lengths_to_offsets(np.fromiter(map(len, words), np.int64) + 1)
        token_starts = np.fromiter(map(itemgetter(0), encoding.offsets), np.int64)
        return to_list_array(
            np.array(encoding.ids, np.int32), np.searchsorted(token_starts, word_starts)
        )

    def _forget_rare_words(self) -> None:
        while (
            len(self._words) > _REMEMBERED_WORDS
            or self._words.nbytes + self._word_ids.nbytes > _MAX_CACHE_BYTES
        ):
            top_indices = np.argsort(-self._uses, kind="stable")[
                : len(self._words) // 2
            ]
            self._words, self._word_ids = self._words.take(
                top_indices
            ), self._word_ids.take(top_indices)
            self._uses = self._uses[top_indices]
