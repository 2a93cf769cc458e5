import hashlib
import random
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from metricframe.llm import pieces
from metricframe.llm.arrays import lengths_to_offsets
from metricframe.llm.jobs import piece_digests
from metricframe.llm.merge_rounds import MergeTable
from metricframe.llm.tables import read_corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text

FRAGMENTS = [*" ▁\n\ta=.0é梦😀", "  ", " " * 15, "\r\n", "aa", "the", "in", "--", "<s>"]
TEXTS = st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)


@pytest.fixture(scope="module")
def codec(piece_model):
    return pieces.PieceCodec(piece_model.serialized)


def reference_bpe_merge(word, scores):
    parts = list(word)
    while pairs := [
        (-scores[a + b], i)
        for i, (a, b) in enumerate(zip(parts, parts[1:]))
        if a + b in scores
    ]:
        _, i = min(pairs)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts


@settings(deadline=None, max_examples=300)
@given(
    st.dictionaries(
        st.text("ab", min_size=2, max_size=4), st.integers(0, 12), min_size=3
    ),
    st.lists(st.text("ab", min_size=1, max_size=30), max_size=8),
)
def test_merge_rounds_match_sequential_bpe_for_any_scores(scores, words):
    vocab = ["a", "b", *scores]
    merges = MergeTable({piece: i for i, piece in enumerate(vocab)}, scores)
    symbols = np.array([vocab.index(letter) for letter in "".join(words)], np.int32)
    ids, offsets = merges.apply(symbols, lengths_to_offsets(list(map(len, words))))
    merged = [
        [vocab[i] for i in ids[start:end]] for start, end in zip(offsets, offsets[1:])
    ]
    assert merged == [reference_bpe_merge(word, scores) for word in words]


@settings(deadline=None, max_examples=200)
@given(texts=st.lists(TEXTS, min_size=1, max_size=8))
def test_encode_matches_sentencepiece(codec, library, texts):
    assert codec.encode(pa.array(texts)).to_pylist() == [
        library.encode(text) for text in texts
    ]


@settings(deadline=None, max_examples=300)
@given(
    rows=st.lists(
        st.lists(st.integers(0, 265) | st.integers(0, 31_999), max_size=12),
        min_size=1,
        max_size=5,
    )
)
def test_decode_matches_sentencepiece_for_any_ids(codec, library, rows):
    assert codec.decode(pa.array(rows, pa.list_(pa.int32()))).to_pylist() == [
        library.decode(ids) for ids in rows
    ]


def test_encodes_full_vocabulary_and_runs_of_spaces(codec, library):
    texts = library.id_to_piece(list(range(len(library))))
    texts += [f"a{' ' * n}{suffix}" for n in range(99) for suffix in ("", "b")]
    assert codec.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_encodes_very_long_words(codec, library):
    letters = "".join(random.Random(0).choices("etaoinshr", k=30_000))
    texts = [
        "a" * 300_001,
        " " * 300_000,
        "=" * 100_003,
        "ab" * 100_000,
        letters,
        generate_text(0, 20_000).replace(" ", ""),
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_column_encode_decode_round_trip(piece_model, library, documents):
    texts = [*EDGE_CASE_TEXTS, generate_text("long", 500_000, "de"), *EDGE_CASE_TEXTS]
    encoded_df = documents(texts).withColumn("ids", piece_model.encode(F.col("text")))
    actual = (
        encoded_df.withColumn("decoded", piece_model.decode(F.col("ids")))
        .toArrow()
        .sort_by("doc_id")
    )
    assert actual["ids"].to_pylist() == [library.encode(text or "") for text in texts]
    assert actual["decoded"].to_pylist() == [text or "" for text in texts]


def test_null_ids_decode_to_empty_string(spark, piece_model):
    ids_df = spark.sql("SELECT * FROM VALUES (NULL), (array(NULL, 264L)) AS rows(ids)")
    assert ids_df.select(piece_model.decode(F.col("ids"))).collect() == [("",), ("a",)]


def test_rejects_model_with_normalisation():
    with pytest.raises(ValueError, match="normalise"):
        pieces._check_supported(SimpleNamespace(normalize=str.lower), {}, 256)


def test_job_matches_sentencepiece(spark, sample_dir, corpus_dir, library):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    rows = read_corpus(spark, sample_dir, "documents").collect()
    encoded = {row.doc_id: library.encode(row.text or "") for row in rows}
    assert sorted(piece_digests(spark, sample_dir).collect()) == [
        (
            doc_id,
            len(ids),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(library.decode(ids)),
        )
        for doc_id, ids in sorted(encoded.items())
    ]
    assert piece_digests(spark, corpus_dir()).count() == 0
