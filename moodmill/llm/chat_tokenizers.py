"""Tokenizers that support the chat template's special tokens and return character offsets."""

from base64 import b64decode
from typing import NamedTuple

import numpy as np
import tiktoken

from moodmill.llm.chat_template import MARKERS
from moodmill.llm.tokenizing import load_tokenizer

# GPT-2's pre-tokenization regex. The only change is a cap on the length of whitespace runs, without
# which a very long run overflows the regex engine's stack.
BYTE_BPE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s{1,100000}(?!\S)|\s+"""
UTF8_CONTINUATIONS = bytes(range(0x80, 0xC0))


class EncodedText(NamedTuple):
    """Token ids and their character spans. A span includes any partially covered characters."""

    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class JsonTokenizer:
    """Tokenizer for a ``tokenizers`` JSON vocabulary. Missing special tokens are appended to it."""

    def __init__(self, definition: str):
        self._tokenizer = load_tokenizer(definition)
        self._tokenizer.add_special_tokens(list(MARKERS))
        # A post-processor may trim whitespace from the offsets, excluding it from the loss mask.
        self._tokenizer.post_processor = None

    def encode(self, text: str) -> EncodedText:
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        offsets = np.array(encoding.offsets, np.int64).reshape(-1, 2)
        return EncodedText(np.array(encoding.ids, np.int32), *offsets.T)

    def decode(self, ids: np.ndarray) -> str:
        """Decode ``ids`` to text, skipping special tokens."""
        return self._tokenizer.decode(ids.tolist())


class RankTokenizer:
    """Byte-level BPE tokenizer for a ``tiktoken`` rank file.

    Encodes about four times as fast as ``JsonTokenizer``. The first id after the ranks is reserved
    for end-of-text, and the template's special tokens follow it.
    """

    def __init__(self, definition: str, pattern: str):
        lines = map(str.split, definition.splitlines())
        ranks = {b64decode(token): int(rank) for token, rank in lines}
        self._first_marker = max(ranks.values()) + 2
        markers = {
            marker: token_id
            for token_id, marker in enumerate(MARKERS, self._first_marker)
        }
        self._encoding = tiktoken.Encoding(
            "chat", pat_str=pattern, mergeable_ranks=ranks, special_tokens=markers
        )
        vocab = ranks | {
            marker.encode(): token_id for marker, token_id in markers.items()
        }
        # Per token id: how many characters start in the token, and whether it starts mid-character.
        self._begun, self._continues = np.zeros((2, self._encoding.n_vocab), np.int64)
        ids = list(vocab.values())
        self._begun[ids] = [
            len(token.translate(None, UTF8_CONTINUATIONS)) for token in vocab
        ]
        self._continues[ids] = [
            token != token.lstrip(UTF8_CONTINUATIONS) for token in vocab
        ]

    def encode(self, text: str) -> EncodedText:
        ids = self._encoding.encode_to_numpy(text, allowed_special="all").astype(
            np.int32
        )
        char_counts = self._begun[ids]
        ends = np.cumsum(char_counts)
        return EncodedText(ids, ends - char_counts - self._continues[ids], ends)

    def decode(self, ids: np.ndarray) -> str:
        """Decode ``ids`` to text, skipping special tokens."""
        return self._encoding.decode(ids[ids < self._first_marker].tolist())


def chat_tokenizer(
    definition: str, pattern: str = BYTE_BPE_PATTERN
) -> JsonTokenizer | RankTokenizer:
    """Build a tokenizer from JSON or rank file contents. ``pattern`` applies only to rank files."""
    is_json = definition.lstrip().startswith("{")
    return JsonTokenizer(definition) if is_json else RankTokenizer(definition, pattern)
