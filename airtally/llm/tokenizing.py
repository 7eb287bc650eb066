"""Helpers for reading ``tokenizer.json`` files and encoding text with the installed libraries.

Token ids are stored as binary values of little-endian unsigned 32-bit integers, which a trainer can
memory-map directly.
"""

import json
import os
import struct
import unicodedata
from collections.abc import Callable, Sequence
from contextlib import suppress
from pathlib import Path

import tiktoken
from tokenizers import Tokenizer

ID_BYTES = 4
# The pattern that a byte-level pre-tokenizer uses to split text into words.
BYTE_LEVEL_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of the file ``name`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Pass the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(directory, name)


def read_tokenizer_json(path: str) -> str:
    """Read a tokenizer file as a JSON string. Executors receive the string, so they need no file access."""
    return Path(path).read_text(encoding="utf-8")


def packed_ids(ids: Sequence[int]) -> bytes:
    """Pack token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


def parse_merges(model: dict) -> list[list[str]]:
    """Return a BPE model's merges in rank order, accepting both the string and the list format."""
    return [
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    ]


def get_component_steps(component: dict | None) -> list[dict]:
    """List the steps of a normalizer or pre-tokenizer, which may be missing, a single step or a sequence."""
    return (
        component.get("normalizers", component.get("pretokenizers", [component]))
        if component
        else []
    )


def find_unsupported_options(config: dict) -> list[str]:
    """List the enabled options that deviate from plain BPE, or the model type if it is not BPE."""
    model = config["model"]
    pre_tokenizers = get_component_steps(config["pre_tokenizer"])
    unsupported = [name for name in _MODEL_OPTIONS if model.get(name)]
    unsupported += [
        name
        for name in _TOKEN_OPTIONS
        if any(token[name] for token in config["added_tokens"])
    ]
    unsupported += [
        "add_prefix_space" for step in pre_tokenizers if step.get("add_prefix_space")
    ]
    return unsupported if model["type"] == "BPE" else [model["type"]]


def build_byte_decoder() -> dict[str, int]:
    """Map the characters of a byte-level vocabulary to their byte values.

    Printable Latin-1 bytes represent themselves, and the rest use code points starting at U+0100.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = [byte for byte in range(0x100) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(0x100 + i): byte for i, byte in enumerate(non_printable)
    }


def _is_unicode_stable(character: str) -> bool:
    category = unicodedata.category(character)
    return category[0] in "PS" or "Cn" != category == unicodedata.ucd_3_2_0.category(
        character
    )


def is_unicode_stable_text(text: str) -> bool:
    """Check whether all Unicode versions since 3.2, and so all libraries, split and normalize ``text`` alike."""
    return text.isascii() or all(map(_is_unicode_stable, set(text)))


def _to_tiktoken_encoding(config: dict) -> tiktoken.Encoding | None:
    """Convert a plain byte-level BPE with ids in merge order to tiktoken. Return ``None`` for any other."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    byte_decoder = build_byte_decoder()
    if (
        find_unsupported_options(config)
        or config["normalizer"]
        or model["end_of_word_suffix"]
    ):
        return None
    vocab = model["vocab"]
    special_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    merge_ids = [vocab[left + right] for left, right in parse_merges(model)]
    if (
        not pre_tokenizer.get("use_regex")
        or merge_ids != sorted(set(merge_ids))
        or not vocab.keys() >= byte_decoder.keys()
    ):
        return None
    ranks = {
        bytes(map(byte_decoder.get, token)): rank
        for token, rank in vocab.items()
        if token not in special_tokens
    }
    return tiktoken.Encoding(
        "corpus",
        pat_str=BYTE_LEVEL_WORD_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )


def library_encoder(definition: str) -> Callable[[str], bytes]:
    """Build an encoder that matches ``tokenizers``, without truncation, padding or added special tokens.

    tiktoken produces the same ids several times faster, so it is used wherever possible.
    """
    tiktoken_encoding = _to_tiktoken_encoding(json.loads(definition))
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(text: str) -> bytes:
        if tiktoken_encoding and is_unicode_stable_text(text):
            # tiktoken's regex engine fails on a run of about a million spaces; fall back to tokenizers.
            with suppress(ValueError):
                return (
                    tiktoken_encoding.encode_to_numpy(text, allowed_special="all")
                    .astype("<u4")
                    .tobytes()
                )
        return packed_ids(tokenizer.encode(text, add_special_tokens=False).ids)

    return encode
