"""Test BPE encoding, decoding and token counts against the tokenizers library."""

import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from shelflife.llm import bpe
from shelflife.llm.queries import TOKENIZER, bpe_encoding, read_table, token_counts
from shelflife.llm.token_counts import count_tokens
from shelflife.llm.vocabulary import TOKENIZER_DIR_ENV_VAR, Vocabulary
from tests.llm.corpora import EDGE_CASE_TEXTS, TextGenerator, by_id, documents, table
from tests.support import get_physical_plan

FRAGMENTS = [
    "'",
    "s",
    "t",
    "re",
    "ll",
    "S",
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\u3000",
    "\x1c",
    "\x85",
    "a",
    "aa",
    "é",
]
FRAGMENTS += [
    "1",
    "23",
    "²",
    "!",
    "=",
    "<|endoftext|>",
    "<|",
    " the",
    "😀",
    "中",
    "\0",
    "\u0301",
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(TOKENIZER)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], TOKENIZER)
    )


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(30))) for _ in range(3_000)
    ]
    unicode_text = "".join(
        f"a{chr(code)}'s"
        for code in range(0, 0x33000, 37)
        if not 0xD800 <= code < 0xE000
    )
    repetitive_texts = [
        "x" + "a" * 20_001,
        "=" * 9_001,
        "abc" * 3_000,
        " " * 5_000,
        "0" * 3_333,
    ]
    return [
        *EDGE_CASE_TEXTS,
        *random_texts,
        unicode_text,
        *repetitive_texts,
        TextGenerator().text(170_000),
    ]


@pytest.fixture(scope="module")
def expected_ids(library, texts):
    return [
        encoding.ids
        for encoding in library.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def test_token_ids_match_library_and_round_trip(spark, vocabulary, texts, expected_ids):
    decoded = bpe.decode(
        bpe.encode(documents(spark, texts), vocabulary, index_bytes=20_000), vocabulary
    )
    assert "Exchange" not in get_physical_plan(decoded)
    for row, text, ids in zip(by_id(decoded), texts, expected_ids, strict=True):
        assert (row.token_ids, row.n_tokens, row.decoded, row.text) == (
            ids,
            len(ids),
            text or "",
            text,
        )


def test_decode_handles_invalid_utf8_and_unknown_ids(spark, vocabulary, library):
    rng = random.Random(0)
    id_lists = [
        [],
        [50256, 60_000, 15496],
        *([rng.randrange(256) for _ in range(8)] for _ in range(2_000)),
    ]
    df = table(
        spark,
        enumerate([*id_lists, None, [None, -1, 64]]),
        "doc_id LONG, ids ARRAY<INT>",
    )
    decoded = by_id(bpe.decode(df.withColumn("token_ids", df.ids), vocabulary))
    assert [row.decoded for row in decoded] == [
        *library.decode_batch(id_lists, skip_special_tokens=False),
        "",
        "a",
    ]


@pytest.mark.parametrize(
    "options",
    [{}, {"chunk_bytes": 7, "max_states": 500}],
    ids=["default", "tiny_chunks"],
)
def test_token_counts_match_library(spark, vocabulary, texts, expected_ids, options):
    count_rows = by_id(count_tokens(documents(spark, texts), vocabulary, **options))
    assert [row.n_tokens for row in count_rows] == list(map(len, expected_ids))
    assert [row.n_bytes for row in count_rows] == [
        len((text or "").encode()) for text in texts
    ]


@pytest.mark.parametrize("operator", [bpe.encode, count_tokens])
@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, "Hello"), (1, "Hello"), (None, "Hello")]]
)
def test_returns_one_result_per_input_row(spark, vocabulary, operator, rows):
    counts = [
        row.n_tokens for row in operator(table(spark, rows), vocabulary).collect()
    ]
    assert counts == [int(text is not None) for _, text in rows]


def test_queries_match_library_on_sample_data(spark, small_dir, library):
    results = map(
        by_id,
        (query(spark, small_dir) for query in (read_table, bpe_encoding, token_counts)),
    )
    for doc, encoded_row, count_row in zip(*results, strict=True):
        ids = library.encode(doc.text, add_special_tokens=False).ids
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), doc.text)
        ]
        assert tuple(encoded_row) == (doc.doc_id, len(ids), *digests)
        assert tuple(count_row) == (
            doc.doc_id,
            len(doc.text.encode()),
            len(ids),
            len(ids) > 512,
        )


def test_rejects_non_byte_level_tokenizers():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load("word_bpe_49k.json")
