"""Tests for byte-pair encoding and decoding, using the tokenizers library as the reference."""

import hashlib
import json
import random
from collections import Counter

import pytest
from tokenizers import Tokenizer

from airtally.llm.bpe import BpeCodec, merge_symbols
from airtally.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, token_digests
from airtally.llm.tokenizing import (
    library_encoder,
    packed_ids,
    read_tokenizer_json,
    tokenizer_path,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    create_df,
    count_by_columns,
)


def generate_fuzz_texts(count: int) -> list[str]:
    """Generate random strings that mix whitespace types, letter case and Unicode composition forms."""
    parts = [
        *" \t\n\r\x0b\x1c\x85\xa0\u1680\u180e\u2000\u2028\u3000",
        " ",
        " ",
        "  ",
        "\n\n",
    ]
    parts += ["'s", "'LL", "'"]
    parts += [
        *"aAΣİßé\u0301\u0338가\u1161\u11a87²😀=!",
        "the",
        "ing",
        "<|endoftext|>",
        "<|",
        "|>",
    ]
    rng = random.Random(5)
    return ["".join(rng.choices(parts, k=rng.randint(1, 20))) for _ in range(count)]


def generate_unicode_texts() -> list[str]:
    """Embed a wide range of code points between letters, digits, combining marks and punctuation."""
    code_points = [
        *range(0x300),
        *range(0x300, 0xD800, 13),
        *range(0xE000, 0x20000, 13),
    ]
    return [
        "A{0}a 1{0}1 !{0}'s e\u0301{0}\u0316".format(chr(code_point))
        for code_point in code_points
    ]


def test_merges_apply_by_rank_then_left_to_right_and_skip_stale_pairs():
    merges = {
        (2, 3): (0, 23),
        (1, 2): (1, 12),
        (1, 1): (2, 11),
        (1, 23): (3, 123),
        (11, 11): (4, 1111),
    }
    assert merge_symbols([1, 2, 3], merges) == [123]
    assert merge_symbols([1, 1, 1], merges) == [11, 1]
    assert merge_symbols([1, 1, 1, 1, 1, 2], merges) == [1111, 12]
    assert merge_symbols([], merges) == []


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_encode_and_decode_match_reference_tokenizer(spark, monkeypatch, name):
    monkeypatch.setattr("airtally.llm.bpe._REMEMBERED_WORDS", 1_000)
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    codec = BpeCodec(spark, tokenizer_path(name))
    texts = [*EDGE_CASE_TEXTS, *generate_fuzz_texts(3_000), *generate_unicode_texts()]
    token_ids = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    encoded_df = create_df(spark, make_document_rows(texts)).select(
        "doc_id", codec.encode("text")
    )
    assert dict(encoded_df.collect()) == dict(enumerate(map(packed_ids, token_ids)))

    # Dropping the first token can make a sequence start in the middle of a multi-byte character.
    token_ids += [ids[1:] for ids in token_ids]
    ids_df = spark.createDataFrame(
        [*enumerate(map(packed_ids, token_ids)), (-1, None)], "at long, ids binary"
    )
    expected = {
        i: tokenizer.decode(ids, skip_special_tokens=False)
        for i, ids in enumerate(token_ids)
    }
    assert dict(
        ids_df.coalesce(2).select("at", codec.decode("ids")).collect()
    ) == expected | {-1: ""}


def test_token_digests_match_reference_tokenizer(
    spark, mixed_dir, mixed_rows, empty_dir
):
    tokenizer = Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER))
    expected = Counter()
    for doc_id, text, *_ in mixed_rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        payloads = (
            packed_ids(ids),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected[
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        ] += 1
    assert count_by_columns(token_digests(spark, mixed_dir)) == expected
    assert token_digests(spark, empty_dir).collect() == []


@pytest.mark.parametrize("prefix_space", [False, True])
def test_library_encoder_matches_reference_tokenizer(prefix_space):
    config = json.loads(read_tokenizer_json(tokenizer_path(BYTE_TOKENIZER)))
    config["pre_tokenizer"]["add_prefix_space"] = prefix_space
    tokenizer = Tokenizer.from_str(json.dumps(config))
    encode = library_encoder(json.dumps(config))
    for text in [
        *generate_fuzz_texts(2_000),
        *generate_unicode_texts(),
        "",
        " " * 1_100_000 + "a",
    ]:
        assert encode(text) == packed_ids(
            tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_rejects_unsupported_tokenizer_config(spark, tmp_path):
    config = json.loads(read_tokenizer_json(tokenizer_path(WORD_TOKENIZER)))
    config["model"]["dropout"] = 0.1
    (tmp_path / "dropout.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="dropout"):
        BpeCodec(spark, str(tmp_path / "dropout.json"))
