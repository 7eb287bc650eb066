"""Byte-pair encoding and decoding with the vocabulary and merges of a ``tokenizer.json`` file.

Each worker caches token ids by word, so most words are encoded only once.
"""

import heapq
import json
import unicodedata
from collections.abc import Callable, Mapping
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import coalesce, lit
from tokenizers import Regex, Tokenizer, pre_tokenizers

from airtally.llm.expressions import clean_text
from airtally.llm.tokenizing import (
    BYTE_LEVEL_WORD_PATTERN,
    ID_BYTES,
    build_byte_decoder,
    is_unicode_stable_text,
    parse_merges,
    packed_ids,
    read_tokenizer_json,
    get_component_steps,
    find_unsupported_options,
)
from airtally.llm.workers import map_slices, cache_per_worker

_REMEMBERED_WORDS = 600_000
_MAX_CACHED_WORD_CHARS = 32


def merge_symbols(
    symbols: list[int], merges: Mapping[tuple[int, int], tuple[int, int]]
) -> list[int]:
    """Apply ``merges``, which maps id pairs to (rank, merged id), lowest rank first, then leftmost.

    A doubly linked list of symbols and a heap of candidate merges give O(n log n) time for n symbols.
    A merge invalidates its neighbours' heap entries; stale entries are skipped when popped.
    """
    ids = [None, *symbols, None]
    prev_links = list(range(-1, len(ids) - 1))
    next_links = list(range(1, len(ids) + 1))
    heap = [
        (merge, left)
        for left, merge in enumerate(map(merges.get, zip(ids, ids[1:])))
        if merge
    ]
    heapq.heapify(heap)
    while heap:
        merge, left = heapq.heappop(heap)
        right = next_links[left]
        if merges.get((ids[left], ids[right])) is not merge:
            continue
        prev_index = prev_links[left]
        merged_id = merge[1]
        next_index = next_links[right]
        ids[left], ids[right] = merged_id, None
        next_links[left], prev_links[next_index] = next_index, left
        if merge := merges.get((ids[prev_index], merged_id)):
            heapq.heappush(heap, (merge, prev_index))
        if merge := merges.get((merged_id, ids[next_index])):
            heapq.heappush(heap, (merge, left))
    return [symbol for symbol in ids if symbol is not None]


def _build_normalizer_step(step: dict) -> Callable[[str], str]:
    match step:
        case {"type": "NFC"}:
            return partial(unicodedata.normalize, "NFC")
        case {"type": "Lowercase"}:
            # The tokenizers library lowercases per character, so it never applies the final-sigma rule.
            return lambda text: text.replace("Σ", "σ").lower()
        case {"type": "Replace", "pattern": {"Regex": pattern}, "content": content} if (
            "\\" not in content
        ):
            return partial(regex.sub, pattern, content)
    raise ValueError(f"The normalizer {step} is not supported")


def _get_word_pattern(settings: dict) -> str:
    match get_component_steps(settings["pre_tokenizer"]):
        case [{"type": "ByteLevel", "use_regex": True}]:
            return BYTE_LEVEL_WORD_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "use_regex": False},
        ]:
            return pattern
    raise ValueError(f"The pre-tokenizer {settings['pre_tokenizer']} is not supported")


def _build_word_splitter(settings: dict) -> Callable[[str], list[str]]:
    """Build a function that normalizes text and splits it into words. Raise on unsupported settings.

    Falls back to the ``tokenizers`` library when the result could depend on the Unicode version.
    """
    decoders = [
        step["type"]
        for step in get_component_steps(settings["decoder"])
        if step["type"] != "ByteLevel"
    ]
    if unsupported := find_unsupported_options(settings) + decoders:
        raise ValueError(
            f"The tokenizer uses what is not supported: {', '.join(unsupported)}"
        )
    steps = [
        _build_normalizer_step(step)
        for step in get_component_steps(settings["normalizer"])
    ]
    pattern = regex.compile(_get_word_pattern(settings))
    stub_settings = settings | {
        "model": {"type": "BPE", "vocab": {}, "merges": []},
        "added_tokens": [],
    }
    normalizer = Tokenizer.from_str(json.dumps(stub_settings)).normalizer
    splitter = pre_tokenizers.Split(Regex(pattern.pattern), "removed", invert=True)

    def pre_tokenize(text: str) -> list[str]:
        if not is_unicode_stable_text(text):
            normalized = normalizer.normalize_str(text) if normalizer else text
            return [word for word, _ in splitter.pre_tokenize_str(normalized)]
        for step in steps:
            text = step(text)
        return (
            [match[0] for match in pattern.finditer(text)]
            if pattern.groups
            else pattern.findall(text)
        )

    return pre_tokenize


class _WordCache(dict):
    """Token id cache for short words. Evicts the newer half when full, as frequent words appear early."""

    def __init__(self, encode: Callable[[str], bytes]):
        self._encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = self._encode(word)
        if len(self) == _REMEMBERED_WORDS:
            for key in list(islice(self, _REMEMBERED_WORDS // 2, None)):
                del self[key]
        if len(word) <= _MAX_CACHED_WORD_CHARS:
            self[word] = ids
        return ids


class _Vocabulary:
    """Per-worker lookup tables for a tokenizer."""

    def __init__(self, tokenizer_json: str):
        settings = json.loads(tokenizer_json)
        byte_decoder = build_byte_decoder()
        model = settings["model"]
        vocab = model["vocab"]
        word_suffix = model["end_of_word_suffix"] or ""
        self._words, self._memo = _build_word_splitter(settings), _WordCache(
            self._encode_word
        )
        self._inner_bytes = {
            byte: vocab.get(char) for char, byte in byte_decoder.items()
        }
        self._last_bytes = {
            byte: vocab.get(char + word_suffix) for char, byte in byte_decoder.items()
        }
        ranked = enumerate(parse_merges(model))
        self._merges = {
            (vocab[left], vocab[right]): (rank, vocab[left + right])
            for rank, (left, right) in ranked
        }
        self._added = {
            token["content"]: token["id"] for token in settings["added_tokens"]
        }
        alternation = "|".join(
            map(regex.escape, sorted(self._added, key=len, reverse=True))
        )
        self._added_pattern = regex.compile(f"({alternation or '(?!)'})")

        self._spells_bytes = settings["decoder"] is not None
        alphabet = byte_decoder.keys() if self._spells_bytes else set()
        tokens = {
            token_id: (
                bytes(map(byte_decoder.get, token))
                if alphabet >= set(token)
                else token.encode()
            )
            for token, token_id in (vocab | self._added).items()
        }
        self._tokens = pa.array(
            [tokens.get(token_id, b"") for token_id in range(max(tokens) + 1)],
            pa.binary(),
        )

    def _encode_word(self, word: str) -> bytes:
        word_bytes = word.encode()
        symbols = [
            *map(self._inner_bytes.get, word_bytes[:-1]),
            *map(self._last_bytes.get, word_bytes[-1:]),
        ]
        return packed_ids(
            merge_symbols(
                [symbol for symbol in symbols if symbol is not None], self._merges
            )
        )

    def _encode_text(self, text: str) -> bytes:
        encoded_parts = []
        for part in self._added_pattern.split(text):
            if part in self._added:
                encoded_parts.append(packed_ids([self._added[part]]))
            else:
                encoded_parts += map(self._memo.__getitem__, self._words(part))
        return b"".join(encoded_parts)

    def encode(self, texts: pa.Array) -> pa.Array:
        return pa.array(map(self._encode_text, texts.to_pylist()), pa.binary())

    def decode(self, encoded: pa.Array) -> pa.Array:
        rows = encoded.to_pylist()
        offsets = pa.array(np.cumsum([0, *map(len, rows)]) // ID_BYTES, pa.int32())
        tokens = pa.ListArray.from_arrays(
            offsets, self._tokens.take(np.frombuffer(b"".join(rows), "<u4"))
        )
        if not self._spells_bytes:
            return pc.binary_join(tokens, b" ").cast(pa.string())
        return pa.array(
            [
                text.decode(errors="replace")
                for text in pc.binary_join(tokens, b"").to_pylist()
            ]
        )

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        encoded = self.encode(texts)
        return pa.StructArray.from_arrays(
            [encoded, self.decode(encoded)], ["token_ids", "decoded"]
        )


class BpeCodec:
    """Row-wise column functions for the tokenizer file at ``path``. No shuffle is required.

    Results match the ``tokenizers`` library without truncation, padding or added special tokens.
    Special tokens in the text are encoded to their ids and preserved on decode. Nulls are treated as empty.
    """

    def __init__(self, spark: SparkSession, path: str):
        tokenizer_json = read_tokenizer_json(path)
        # Fail fast on unsupported settings on the driver instead of in the first task.
        _build_word_splitter(json.loads(tokenizer_json))
        self._vocabulary = cache_per_worker(spark, tokenizer_json, _Vocabulary)

    def encode(self, text: Column | str) -> Column:
        """Encode text as a binary column of little-endian uint32 token ids."""
        get_vocabulary = self._vocabulary
        return map_slices(
            clean_text(text), lambda texts: get_vocabulary().encode(texts), "binary"
        )

    def decode(self, token_ids: Column | str) -> Column:
        """Decode token ids to text, joining tokens with spaces if no decoder is configured.

        Out-of-range ids raise an error.
        """
        get_vocabulary = self._vocabulary
        return map_slices(
            coalesce(token_ids, lit(b"")),
            lambda ids: get_vocabulary().decode(ids),
            "string",
        )

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in a single UDF call, returning a struct of ``token_ids`` and ``decoded``."""
        get_vocabulary = self._vocabulary
        schema = "token_ids binary, decoded string"
        return map_slices(
            clean_text(text), lambda texts: get_vocabulary().round_trip(texts), schema
        )
