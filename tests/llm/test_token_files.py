import subprocess
import sys
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from scorelake.llm import word_cache
from scorelake.llm.arrays import Texts
from scorelake.llm.frames import stage
from scorelake.llm.queries import read_documents, stored_token_ids
from scorelake.llm.range_coder import CorruptBlockError, decode_block, encode_block
from scorelake.llm.token_files import read_token_files, write_token_files
from scorelake.llm.word_cache import TextEncoder
from tests.llm.corpus import create_documents_df, generate_prose, tokenizer_path

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\x85",
    " ",
    "　",
    "\x1c",
    "a",
    "é",
    "'s",
    "'",
    "7",
    "!",
    "語",
    "😀",
]


def reference_token_ids(texts, name="byte_bpe_50k.json"):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("count", [0, 1, 2, 511, 513, 20_000])
@pytest.mark.parametrize("vocabulary", [1, 3, 50_257, 1 << 20])
def test_blocks_round_trip(count, vocabulary):
    rng = np.random.default_rng(count)
    ids = np.where(
        np.arange(count) % 700 < 400, vocabulary - 1, rng.integers(0, vocabulary, count)
    )
    assert decode_block(encode_block(ids, vocabulary)).tolist() == ids.tolist()


def test_each_context_order_improves_compression():
    rng = np.random.default_rng(0)
    order0_ids = rng.integers(0, 16, 200_000)
    order1_ids = np.tile(rng.permutation(997), 200)
    # Every second id is 0, so predicting the next id requires an order-2 context.
    order2_ids = np.tile(
        np.stack([np.arange(1, 998), np.zeros(997, int)], axis=1).ravel(), 100
    )
    bits_per_token = [
        8 * len(encode_block(ids, 50_257)) / len(ids)
        for ids in (order0_ids, order1_ids, order2_ids)
    ]
    assert (
        bits_per_token[0] < 4.6 and bits_per_token[1] < 0.6 and bits_per_token[2] < 0.6
    )


def test_context_model_learns_from_all_tokens_in_long_block():
    # Each 512-id lane ends with two copies of its own passage, so the repeats occur late in the block.
    passages = np.random.default_rng(0).integers(1, 50_000, (1000, 20))
    repeated_ids = np.hstack([np.zeros((1000, 472), int), passages, passages])
    baseline_ids = np.hstack([repeated_ids[:, :-20], passages[::-1, ::-1]])
    assert len(encode_block(repeated_ids.ravel(), 50_000)) < 0.85 * len(
        encode_block(baseline_ids.ravel(), 50_000)
    )


def test_decoding_rejects_corrupted_blocks():
    block = encode_block(np.arange(2000) % 37, 100)
    # Deliberately corrupt the block by truncating it, emptying it or flipping a bit.
    for corrupted_block in [
        block[:-1],
        b"",
        *(block[:i] + bytes([block[i] ^ 1]) + block[i + 1 :] for i in (0, 9, 25, 60)),
    ]:
        with pytest.raises(CorruptBlockError):
            decode_block(corrupted_block)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_cache_matches_full_text_tokenization(name):
    tokenizer_json = Path(tokenizer_path(name)).read_text(encoding="utf-8")
    encoder = TextEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(deadline=None, max_examples=400)
    @given(
        st.lists(
            st.lists(
                st.sampled_from([*FRAGMENTS, " the", ".", ",", "a.\n", "<|endoftext|>"])
            ).map("".join)
        )
    )
    def assert_matches_tokenizer(texts):
        ids, offsets = encoder.encode(Texts.of(pa.array(texts, pa.string())))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ] == expected

    assert_matches_tokenizer()


def test_word_cache_handles_slot_and_key_collisions(monkeypatch):
    monkeypatch.setattr(word_cache, "_SLOT_BITS", 3)
    monkeypatch.setattr(word_cache, "_CACHED_IDS", 2000)
    encoder = TextEncoder(
        Path(tokenizer_path("byte_bpe_50k.json")).read_text(encoding="utf-8")
    )
    similar_words = " ".join(
        "a" * length + suffix for length in range(30) for suffix in ("", "b", "\0")
    )
    for seed in range(6):
        texts = [similar_words, generate_prose(seed % 3, 200)]
        assert encoder.encode(Texts.of(pa.array(texts)))[0].tolist() == sum(
            reference_token_ids(texts), []
        )


def test_edge_case_rows_round_trip_across_shards_and_blocks(spark, out):
    rows = [
        (None, "no id"),
        (-5, None),
        (0, ""),
        (1, "twice"),
        (1, "twice"),
        (1, "under one id"),
    ]
    rows += [
        (2, generate_prose(0, 40_000)),
        *((doc_id, generate_prose(doc_id, 80)) for doc_id in range(3, 120)),
    ]
    path = tokenizer_path("byte_bpe_50k.json")
    write_token_files(
        stage(create_documents_df(spark, rows[::-1])),
        out,
        path,
        block_ids=3000,
        shard_bytes=120_000,
    )
    actual = read_token_files(spark, out).orderBy("start").collect()
    expected = [[*ids, 0] for ids in reference_token_ids(text for _, text in rows)]
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in actual] == expected
    starts = accumulate(map(len, expected), initial=0)
    assert [row[:3] for row in actual] == [
        (row[0], start, len(ids)) for row, start, ids in zip(rows, starts, expected)
    ]
    n_shards, n_blocks = (
        spark.read.parquet(f"{out}/blocks")
        .selectExpr("count(DISTINCT shard)", "count(*)")
        .first()
    )
    assert 1 < n_shards < n_blocks


def test_stored_token_ids_query_matches_reference_tokenizer(spark, tiny_dir):
    docs = read_documents(spark, tiny_dir).orderBy("doc_id").collect()
    expected_ids = [
        np.array([*ids, 0], "<u4")
        for ids in reference_token_ids(row.text for row in docs)
    ]
    starts = accumulate(map(len, expected_ids), initial=0)
    expected_rows = [
        (row.doc_id, start, len(ids), zlib.crc32(ids))
        for row, start, ids in zip(docs, starts, expected_ids)
    ]
    assert (
        sorted(map(tuple, stored_token_ids(spark, tiny_dir).collect())) == expected_rows
    )


def test_empty_input_returns_no_rows(spark, out):
    write_token_files(
        create_documents_df(spark, []), out, tokenizer_path("byte_bpe_50k.json")
    )
    assert read_token_files(spark, out).collect() == []


ONE_ENCODER_PER_TASK_SCRIPT = """
import os, random, string, sys
from pathlib import Path
import pyarrow as pa
from scorelake.llm.arrays import Texts
from scorelake.llm.word_cache import TextEncoder

os.environ["TOKENIZERS_PARALLELISM"] = "false"
draw, definition = random.Random(0), Path(sys.argv[1]).read_text(encoding="utf-8")
words = " ".join("".join(draw.choices(string.ascii_lowercase, k=20)) for _ in range(10_000))
for _ in range(14):
    TextEncoder(definition).encode(Texts.of(pa.array([words])))
    print(int(Path("/proc/self/statm").read_text().split()[1]) * os.sysconf("SC_PAGE_SIZE") >> 20)
"""


def test_worker_does_not_leak_memory_across_tasks():
    command = [
        sys.executable,
        "-c",
        ONE_ENCODER_PER_TASK_SCRIPT,
        tokenizer_path("byte_bpe_50k.json"),
    ]
    rss_mb = list(
        map(
            int, subprocess.check_output(command, cwd=Path(__file__).parents[2]).split()
        )
    )
    assert min(rss_mb[-2:]) - max(rss_mb[2:4]) < 30
