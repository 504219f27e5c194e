"""Encode text as token ids inside Spark tasks, using a ``tokenizers`` vocabulary file."""

import json
import os
import re
import struct
from collections.abc import Callable
from functools import cache
from itertools import pairwise
from pathlib import Path

import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from reelkin.llm.text import WordCache, use_small_batches
from reelkin.plans.parallel import share

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
ID_BYTES = 4

_CACHE_BYTES = 48 << 20

# Unicode's White_Space characters, and the letters of the first four Latin blocks.
_WHITESPACE_CHARS = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LATIN_CHARS = "A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u024f"

# Split text at boundaries that no byte-level token crosses: where whitespace begins, or where a
# word is followed by an ASCII digit or punctuation mark.
_CHUNK_PATTERN = re.compile(
    f" ?[{_LATIN_CHARS}]++(?=[\n -@])|[{_WHITESPACE_CHARS}]*+[^{_WHITESPACE_CHARS}]+|[{_WHITESPACE_CHARS}]+"
)
_SHORT_WORD_PATTERN = re.compile(f" ?[{_LATIN_CHARS}]{{1,64}}")

# Byte-level vocabularies map these bytes to themselves, and the rest in order from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def _supports_per_word_encoding(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and all(token["special"] for token in config.get("added_tokens", []))
    )


def _ranks(config: dict, tokenizer: Tokenizer) -> dict[bytes, int] | None:
    """Convert a byte-level BPE vocabulary to tiktoken ranks, or return None if ids could differ.

    Merging by rank is guaranteed to give the same ids if they increase in merge order and the
    merges rebuild every token from its own bytes.
    """
    vocab = config["model"]["vocab"]
    merges = config["model"].get("merges", [])
    non_printable = sorted(set(range(0x100)) - set(_PRINTABLE_BYTES))
    byte_decoder = dict(zip(_PRINTABLE_BYTES, _PRINTABLE_BYTES)) | dict(
        enumerate(non_printable, start=0x100)
    )
    merged_tokens = ["".join(merge).replace(" ", "") for merge in merges]
    tokens = [*map(chr, byte_decoder), *merged_tokens]
    tokenize = tokenizer.model.tokenize
    if not merged_tokens or any(
        [part.value for part in tokenize(token)] != [token] for token in tokens
    ):
        return None
    if any(vocab[prev] >= vocab[curr] for prev, curr in pairwise(merged_tokens)):
        return None
    return {
        token.translate(byte_decoder).encode("latin-1"): vocab[token]
        for token in tokens
    }


class Encoder:
    """Encode text as token ids, packed as little-endian unsigned 32-bit integers.

    No special tokens are added, and special-token strings in the input are treated as ordinary
    text. Byte-level vocabularies cache the encoding of each distinct word and use tiktoken for
    short Latin words, which gives the same ids several times faster. Tokenizers are loaded lazily.
    """

    def __init__(self, config_json: str):
        config = json.loads(config_json)
        self._definition = config_json
        self._by_word = _supports_per_word_encoding(config)
        self._ranks = (
            _ranks(config, Tokenizer.from_str(config_json)) if self._by_word else None
        )
        self._encode = None

    def _load(self) -> Callable[[str], bytes]:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tiktoken_encoding = self._ranks and tiktoken.Encoding(
            "words", pat_str=".+", mergeable_ranks=self._ranks, special_tokens={}
        )

        def encode(text: str) -> bytes:
            if tiktoken_encoding and _SHORT_WORD_PATTERN.fullmatch(text):
                ids = tiktoken_encoding.encode_ordinary(text)
            else:
                ids = tokenizer.encode(text, add_special_tokens=False).ids
            return struct.pack(f"<{len(ids)}I", *ids)

        word_cache = WordCache(encode, _CACHE_BYTES)
        return (
            (lambda text: word_cache.joined(_CHUNK_PATTERN.findall(text)))
            if self._by_word
            else encode
        )

    def __call__(self, text: str) -> bytes:
        self._encode = self._encode or self._load()
        return self._encode(text)


_get_cached_encoder = cache(Encoder)


def broadcast_encoder(
    spark: SparkSession, vocabulary: str | None = None
) -> Callable[[], Encoder]:
    """Broadcast an encoder built from a vocabulary file.

    Defaults to ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``. Only the driver needs the file.
    """
    use_small_batches(spark)
    path = Path(vocabulary or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    return share(spark, _get_cached_encoder(path.read_text(encoding="utf-8")))
