import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from scorelake.llm import piece_lattice
from scorelake.llm.arrays import Texts
from scorelake.llm.queries import piece_model, read_documents, sampled_segmentations
from scorelake.llm.sampled_pieces import decode_pieces, sample_pieces
from tests.llm.corpus import (
    collect_sorted,
    create_documents_df,
    sort_rows,
    get_physical_plan,
    generate_prose,
    tokenizer_path,
)


@pytest.fixture(scope="module")
def model():
    return piece_model()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model"))


def iter_segmentations(text, pieces):
    if not text:
        yield ()
    for end in range(1, len(text) + 1):
        if text[:end] in pieces:
            yield from (
                (pieces[text[:end]], *rest)
                for rest in iter_segmentations(text[end:], pieces)
            )


@pytest.mark.parametrize(
    ("alpha", "long_segment"), [(0, 48), (0.15, 48), (1, 48), (0.15, 2)]
)
def test_sampled_segmentations_follow_exact_distribution(
    model, monkeypatch, alpha, long_segment
):
    monkeypatch.setattr(piece_lattice, "_LONG_SEGMENT", long_segment)
    n_samples = 30_000
    ids, offsets = model.sample(
        Texts.of(pa.array(["thé cats"] * n_samples)),
        np.arange(n_samples, dtype=np.uint64),
        alpha,
    )
    observed = Counter(
        tuple(ids[start:end].tolist()) for start, end in zip(offsets, offsets[1:])
    )
    paths = iter_segmentations(" thé cats".encode(), model.pieces)
    weights = {
        path: math.exp(alpha * model.log_probability[list(path)].sum())
        for path in paths
    }
    assert set(observed) <= set(weights)
    for path, weight in weights.items():
        expected = n_samples * weight / sum(weights.values())
        assert abs(observed[path] - expected) <= 5 * math.sqrt(expected) + 2


@settings(deadline=None)
@given(
    st.lists(
        st.binary() | st.text().map(str.encode) | st.text(" \n▁aé😀").map(str.encode)
    )
)
def test_arbitrary_bytes_round_trip(model, texts):
    ids, offsets = model.sample(
        Texts.of(pa.array(texts, pa.binary())),
        np.arange(len(texts), dtype=np.uint64),
        0.2,
    )
    assert model.decode(ids, offsets).to_arrow().to_pylist() == texts


def test_edge_case_rows_decode_losslessly(spark, model, library):
    texts = [
        None,
        "",
        " ",
        "  two  blanks \n",
        "a▁b <s> <0x41> \0 😀 ﬁ",
        "a" * 200_000,
        generate_prose(1, 50_000),
    ]
    rows = [
        *enumerate(texts),
        (None, "no id"),
        (9, generate_prose(2, 40)),
        (9, generate_prose(2, 40)),
    ]
    encoded_df = sample_pieces(create_documents_df(spark, rows), model)
    expected = sort_rows((doc_id, text or "") for doc_id, text in rows)
    encoded_rows = encoded_df.collect()
    assert collect_sorted(decode_pieces(encoded_df, model), "*") == expected
    assert (
        sort_rows(
            (row.doc_id, library.decode(row.ids) if row.ids else "")
            for row in encoded_rows
        )
        == expected
    )
    assert all(row.lossless and row.n_pieces == len(row.ids) for row in encoded_rows)
    assert "Exchange" not in get_physical_plan(encoded_df)


def test_sampling_depends_only_on_doc_id_and_seed(spark, model):
    def sample_ids(rows, partitions, seed=0):
        return dict(
            sample_pieces(
                create_documents_df(spark, rows, partitions), model, seed=seed
            )
            .select("doc_id", "ids")
            .collect()
        )

    rows = [(doc_id, generate_prose(doc_id % 5, 100)) for doc_id in range(10)]
    baseline = sample_ids(rows, 1)
    assert sample_ids(rows[::-1], 4) == baseline and sample_ids(rows[7:8], 1) == {
        7: baseline[7]
    }
    assert baseline[2] != baseline[7] != sample_ids(rows[7:8], 1, seed=1)[7]


def test_decoding_skips_nulls_and_control_ids(spark, model):
    encoded_df = spark.createDataFrame(
        [(1, None), (2, [1, None, model.pieces[b" a"], 2])],
        "doc_id long, ids array<long>",
    )
    assert collect_sorted(decode_pieces(encoded_df, model), "*") == [(1, ""), (2, "a")]


def test_sampled_segmentations_query_decodes_to_original_text(spark, tiny_dir, library):
    decoded_rows = sort_rows(
        (row.doc_id, library.decode(row.ids))
        for row in sampled_segmentations(spark, tiny_dir).collect()
    )
    assert decoded_rows == collect_sorted(
        read_documents(spark, tiny_dir), "doc_id", "text"
    )


def test_empty_input_returns_no_rows(spark, model):
    assert (
        decode_pieces(
            sample_pieces(create_documents_df(spark, []), model), model
        ).collect()
        == []
    )
