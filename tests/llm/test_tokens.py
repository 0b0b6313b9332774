"""Check encoding and token counts against the tokenizers library run on unsplit texts."""

from __future__ import annotations

import hashlib
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from facetrank.llm import jobs, tokenizer
from facetrank.llm.bpe import (
    EncodedSpan,
    merge_spans,
    decode_documents,
    encode_documents,
)
from facetrank.llm.token_counts import apply_edits, count_tokens
from facetrank.llm.tokenizer import DEFAULT_TOKENIZER_FILE, Codec
from tests.llm.corpus import (
    to_multiset,
    make_df,
    edge_case_documents,
    random_text,
    sample,
)

TEXT_FRAGMENTS = [
    "a",
    "the",
    "'s",
    "'",
    "'re",
    " ",
    "  ",
    "\n",
    " ",
    "\x1c",
    "<|endoftext|>",
    "<|END",
    "ΟΔΟΣ",
    "İ",
    "é",
    "̣",
    "각",
    "漢字",
    "😀",
    "12",
    "!?",
]
EDITS_SCHEMA = (
    "doc_id bigint, edits array<struct<start:bigint,end:bigint,replacement:string>>"
)


@pytest.fixture(params=[DEFAULT_TOKENIZER_FILE, "byte_bpe_50k.json"])
def path(request) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


def edge_case_text(seed: int, num_fragments: int) -> str:
    rng = random.Random(seed)
    return "".join(
        rng.choices(rng.sample(TEXT_FRAGMENTS, rng.randint(1, 8)), k=num_fragments)
    )


def test_merged_spans_match_full_encoding_at_any_split(path):
    codec = Codec(Path(path).read_text())
    for seed in range(400):
        text = edge_case_text(seed, 700)
        split_index = random.Random(seed).randrange(len(text))
        left, right = (
            EncodedSpan(part, np.array(codec.encode(part), np.int32))
            for part in (text[:split_index], text[split_index:])
        )
        assert merge_spans(codec, left, right).ids.tolist() == codec.encode(text), seed


def test_per_word_encoding_matches_full_encoding_across_unicode_scripts(monkeypatch):
    monkeypatch.setattr(tokenizer, "_REMEMBERED_WORDS", 500)
    codec = Codec(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE).read_text())
    rng = random.Random(0)
    alphabet = [
        *map(chr, range(0x3100)),
        *map(chr, range(0xF900, 0x10000)),
        *TEXT_FRAGMENTS * 200,
        *" " * 4000,
    ]
    for _ in range(5):
        texts = ["".join(rng.choices(alphabet, k=60)) for _ in range(600)]
        assert codec.encode_all(pa.array(texts)).to_pylist() == list(
            map(codec.encode, texts)
        )


def test_encoding_and_decoding_match_reference_tokenizer(spark, path):
    rows = [
        *edge_case_documents(),
        *[(seed, edge_case_text(seed, 30 * seed)) for seed in range(40)],
        *[(None, "a" * 3001)] * 2,
    ]
    reference = Tokenizer.from_file(path)
    encoded = [
        (doc_id, reference.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    ]
    result = decode_documents(
        encode_documents(make_df(spark, rows), path, leaf_bytes=600), path
    )
    assert to_multiset(result) == to_multiset(
        (doc_id, ids, reference.decode(ids, skip_special_tokens=False))
        for doc_id, ids in encoded
    )


def test_decoding_skips_invalid_token_ids(spark):
    encoded = make_df(
        spark,
        [(1, None), (2, []), (None, [None, 320, -1, 10**6])],
        "doc_id bigint, ids array<int>",
    )
    assert to_multiset(
        decode_documents(encoded).select("doc_id", "text")
    ) == to_multiset([(1, ""), (2, ""), (None, "a</w>")])


def test_job_matches_reference_tokenizer(spark, test_data):
    reference = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    )

    def build_expected_row(doc_id, text):
        ids = reference.encode(text, add_special_tokens=False).ids
        hash_inputs = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        return (
            doc_id,
            len(ids),
            *[hashlib.sha256(text.encode()).hexdigest() for text in hash_inputs],
        )

    assert to_multiset(
        jobs.token_digests(spark, str(test_data / "sf0.01"))
    ) == to_multiset(
        build_expected_row(*row)
        for row in sample(test_data, "documents", "doc_id", "text")
    )


def test_token_counts_stay_correct_after_multiple_edit_batches(spark, path):
    reference = Tokenizer.from_file(path)
    rng = random.Random(0)
    texts = {
        seed: (
            edge_case_text(seed, 10 * seed) if seed % 2 else random_text(seed, 5 * seed)
        )
        for seed in range(80)
    } | {80: ""}
    counts_df = count_tokens(make_df(spark, texts.items()), path)
    for _ in range(3):
        edit_rows = []
        for doc_id, text in texts.items():
            offsets = sorted(rng.choices(range(len(text) + 1), k=2 * rng.randint(0, 4)))
            edits = [
                (
                    start,
                    min(end, start + rng.choice([0, 1, 9999])),
                    edge_case_text(rng.random(), rng.choice([0, 1, 400])),
                )
                for start, end in zip(offsets[::2], offsets[1::2])
            ]
            for start, end, replacement in sorted(edits, reverse=True):
                text = text[:start] + replacement + text[end:]
            texts[doc_id] = text
            edit_rows.append((doc_id, edits))
        counts_df = apply_edits(
            counts_df.join(make_df(spark, edit_rows, EDITS_SCHEMA), "doc_id"), path
        )
    expected = to_multiset(
        (doc_id, text, len(reference.encode(text, add_special_tokens=False)))
        for doc_id, text in texts.items()
    )
    assert to_multiset(counts_df.select("doc_id", "text", "n_tokens")) == expected


def test_edge_case_edits_are_encoded_incrementally(spark):
    edits = [
        (-5, 2, None),
        (1, 4, "X"),
        (None, 9, "never"),
        None,
        (10**9, None, " end"),
    ]
    counts_df = count_tokens(make_df(spark, edge_case_documents()))
    edited = apply_edits(
        counts_df.crossJoin(make_df(spark, [(0, edits)], EDITS_SCHEMA).drop("doc_id"))
    ).collect()
    reference = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    )
    assert to_multiset(row[:2] for row in edited) == to_multiset(
        (doc_id, f"X{(text or '')[4:]} end") for doc_id, text in edge_case_documents()
    )
    assert all(
        row.n_tokens == len(reference.encode(row.text)) and row.encoded_chars < 300
        for row in edited
    )
    unedited = apply_edits(
        counts_df.join(make_df(spark, [], EDITS_SCHEMA), "doc_id", "left")
    )
    assert unedited.agg(F.count("*"), F.max("encoded_chars")).first() == (
        len(edge_case_documents()),
        0,
    )


def test_empty_tables(spark):
    assert decode_documents(encode_documents(make_df(spark, []))).isEmpty()
    assert apply_edits(
        count_tokens(make_df(spark, [])).join(
            make_df(spark, [], EDITS_SCHEMA), "doc_id"
        )
    ).isEmpty()
