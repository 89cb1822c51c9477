"""Tokenizing text in Spark tasks with a pretrained ``tokenizers`` tokenizer."""

import json
import os
import re
from itertools import batched, filterfalse, pairwise
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from moodmill.errors import InputError
from moodmill.llm.batches import flatten_bytes
from moodmill.llm.ragged import lengths_to_offsets
from moodmill.llm.words import WHITE_SPACE, split_words
from moodmill.operators.lookup import can_broadcast

ID_BYTES = 4
MAX_CACHED_WORDS = 750_000
TEXTS_PER_CALL = 1_024
WORDS_PER_TEXT = 32
# A word of Latin letters with optional trailing punctuation.
PLAIN_WORD = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([,.;:!?]*)")


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to $TOKENIZER_DIR."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise InputError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return os.path.join(directory, name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer file so that executors do not need a local copy."""
    if not can_broadcast(Path(path).stat().st_size):
        raise InputError(f"{path} is too large for a tokenizer.")
    return spark.sparkContext.broadcast(Path(path).read_text("utf-8"))


def load_tokenizer(tokenizer_json: str) -> Tokenizer:
    """Load a tokenizer without truncation or padding, single-threaded as a task has one core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class TextEncoder:
    """Encodes batches of texts as token ids, without adding special tokens.

    A tokenizer that uses an end-of-word suffix and ignores case and whitespace encodes each word
    independently of its context. For such tokenizers, each task encodes a distinct word once and
    caches the result, which is much faster.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = load_tokenizer(tokenizer_json)
        self._cache: dict[str, bytes] = {}
        config = json.loads(tokenizer_json)
        suffix = config["model"].get("end_of_word_suffix")
        text_ids, *piece_ids = self._encode(
            [f"Ab,.{WHITE_SPACE.decode()}É!", "ab", ",.", "é", "!"]
        )
        self._by_word = (
            bool(suffix)
            and text_ids == b"".join(piece_ids)
            and all(
                re.fullmatch(r"<\S+>", token["content"])
                for token in config["added_tokens"]
            )
        )
        if self._by_word:
            vocabulary = config["model"]["vocab"]
            self._ends_word = np.zeros(self._tokenizer.get_vocab_size(), bool)
            self._ends_word[list(vocabulary.values())] = [
                t.endswith(suffix) for t in vocabulary
            ]

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [
            pack(f"<{len(encoding)}I", *encoding.ids)
            for batch in batched(texts, TEXTS_PER_CALL)
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
        ]

    def _encode_stems(self, stems: list[str]) -> list[bytes]:
        """Encode alphabetic words, joining several into one text to amortize per-call overhead."""
        ids = b"".join(
            self._encode([" ".join(batch) for batch in batched(stems, WORDS_PER_TEXT)])
        )
        end_offsets = ID_BYTES * (
            np.flatnonzero(self._ends_word[np.frombuffer(ids, "<u4")]) + 1
        )
        if len(end_offsets) != len(stems):
            return self._encode(stems)
        return [ids[start:end] for start, end in pairwise([0, *end_offsets.tolist()])]

    def _remember(self, words: list[str]) -> None:
        """Encode and cache new words. Case and trailing-punctuation variants share a stem."""
        cache = self._cache
        variants = []
        stems = set()
        non_stems = set()
        for word, match in zip(words, map(PLAIN_WORD.fullmatch, words)):
            if not match:
                non_stems.add(word)
                continue
            stem, punct = match[1].lower(), match[2]
            if stem not in cache:
                stems.add(stem)
            if stem != word:
                variants.append((word, stem, punct))
                non_stems.add(punct)
        cache.update(zip(stems, self._encode_stems(list(stems))))
        cache.update(zip(non_stems, self._encode(list(non_stems))))
        cache.update(
            {word: cache[stem] + cache[punct] for word, stem, punct in variants}
        )

    def _encode_words(self, words: list[str]) -> list[bytes]:
        if len(self._cache) > MAX_CACHED_WORDS:
            self._cache.clear()
        self._remember(list(filterfalse(self._cache.__contains__, words)))
        return list(map(self._cache.__getitem__, words))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets where each text starts."""
        if self._by_word:
            words = split_words(texts, WHITE_SPACE, lower=False)
            dict_array = words.values.dictionary_encode()
            encoded = self._encode_words(
                list(dict_array.dictionary.to_numpy(zero_copy_only=False))
            )
            data, offsets = flatten_bytes(
                pa.array(encoded, pa.large_binary()).take(dict_array.indices)
            )
            offsets = offsets[lengths_to_offsets(words.counts)]
        else:
            data, offsets = flatten_bytes(
                pa.array(self._encode(texts.to_pylist()), pa.large_binary())
            )
        return data.view("<u4"), offsets // ID_BYTES
