"""Test token counts, BPE ids and token files against reference tokenizer libraries."""

import base64
import json
import struct
import zlib
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablefeed.llm import byte_bpe, pretokens, queries
from tablefeed.llm.pretokens import SPLIT_PATTERN, ChunkEncoder
from tablefeed.llm.ragged import RaggedArray
from tablefeed.llm.token_counts import ArrayMerger, byte_symbols, with_token_counts
from tablefeed.llm.token_files import Shard, TokenStore, write_tokens
from tablefeed.llm.wavelet import WaveletMatrix
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_long_text,
    generate_text,
    get_vocabulary_path,
)
from tests.support import create_df, get_physical_plan, collect_sorted

TEXT_FRAGMENTS = [*"ab '\n\t.1\xa0é 世", "  ", "'s", "<|endoftext|>"]
TEXTS = st.lists(
    st.one_of(
        st.text(), st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join)
    ),
    max_size=5,
)


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(get_vocabulary_path(queries.TOKENIZER))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.parse_ranks(
        Path(get_vocabulary_path(queries.MULTILINGUAL_RANKS)).read_bytes()
    )


@pytest.fixture(scope="module")
def by_ranks(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.fixture(scope="module")
def merger():
    return ArrayMerger(
        json.loads(Path(get_vocabulary_path(queries.TOKENIZER)).read_bytes())
    )


@pytest.fixture(scope="module")
def codec(ranks):
    return byte_bpe.PieceCodec(
        byte_bpe.build_sentencepiece_model(ranks),
        np.array(sorted(ranks.values()), np.int32),
    )


@settings(max_examples=300, deadline=None)
@given(TEXTS)
def test_array_merger_matches_reference_tokenizer(merger, library, texts):
    ids = ChunkEncoder(merger.encode).encode(pa.array(texts, pa.string()))
    assert [row.tolist() for row in ids.rows()] == list(map(library, texts))


@settings(max_examples=300, deadline=None)
@given(TEXTS)
def test_sentencepiece_codec_matches_tiktoken_and_round_trips(codec, by_ranks, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert [row.tolist() for row in ids.rows()] == list(map(by_ranks, texts))
    assert codec.decode(ids).to_binary().to_pylist() == [
        text.encode() for text in texts
    ]


def test_full_cache_does_not_change_token_counts(monkeypatch, merger, library):
    monkeypatch.setattr(pretokens, "CACHE_BYTES", 600)
    encoder = ChunkEncoder(merger.encode)
    for seed in range(5):
        text = generate_text("ol", 30, seed)
        assert encoder.count(pa.array([text])).tolist() == [len(library(text))]


def test_merge_creating_higher_priority_pair_is_applied_sequentially():
    vocab = {
        symbol: index for index, symbol in enumerate([*byte_symbols(), "ab", "aba"])
    }
    merger = ArrayMerger({"model": {"vocab": vocab, "merges": ["ab a", "a b"]}})
    assert merger.encode(["abab"]).values.tolist() == [vocab["aba"], vocab["b"]]


def test_pretoken_in_vocabulary_encodes_as_single_token_without_merge_path(
    spark, tmp_path
):
    token_ranks = {**{bytes([byte]): byte for byte in range(256)}, b"xyz": 300}
    path = tmp_path / "ranks.tiktoken"
    path.write_text(
        "".join(
            f"{base64.b64encode(token).decode()} {rank}\n"
            for token, rank in token_ranks.items()
        )
    )
    encoded_df = byte_bpe.encode(documents(spark, ["xyz", "xyzz"]), str(path))
    assert collect_sorted(encoded_df, "doc_id", "ids") == [
        (0, [300]),
        (1, list(b"xyzz")),
    ]
    with pytest.raises(PythonException, match="not in the vocabulary"):
        byte_bpe.decode(
            create_df(spark, "ids array<int>", [([299],)]), str(path)
        ).collect()


def test_counts_and_ids_match_reference_for_edge_case_and_long_texts(
    spark, library, by_ranks
):
    texts = [*EDGE_CASE_TEXTS, generate_long_text()]
    docs_df = documents(spark, texts).withColumns(
        {"n_tokens": F.lit("earlier"), "ids": F.lit("earlier")}
    )
    counts_df = with_token_counts(docs_df, queries.TOKENIZER)
    assert collect_sorted(counts_df, "doc_id", "n_tokens") == list(
        enumerate(len(library(text)) for text in texts)
    )
    encoded_df = byte_bpe.encode(docs_df, queries.MULTILINGUAL_RANKS, round_trip=True)
    expected = [
        (index, by_ranks(text), (text or "").encode())
        for index, text in enumerate(texts)
    ]
    assert collect_sorted(encoded_df, "doc_id", "ids", "decoded") == expected
    decoded_df = byte_bpe.decode(encoded_df, queries.MULTILINGUAL_RANKS)
    assert collect_sorted(decoded_df) == [
        (index, "earlier", data) for index, _, data in expected
    ]


def test_preserves_duplicate_rows_and_empty_input_without_shuffle(spark):
    for rows in ([], [(None, "a b")] * 2):
        df = create_df(spark, "doc_id long, text string", rows)
        counts_df = with_token_counts(df, queries.TOKENIZER)
        ids_df = byte_bpe.encode(df, queries.MULTILINGUAL_RANKS)
        assert (
            collect_sorted(counts_df, "n_tokens")
            == collect_sorted(ids_df.select(F.size("ids")))
            == [(2,)] * len(rows)
        )
        assert "Exchange" not in get_physical_plan(counts_df) + get_physical_plan(
            ids_df
        )


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        with_token_counts(documents(spark, []), "word_bpe_49k.json")


@settings(max_examples=60, deadline=None)
@given(
    st.sampled_from([1, 2, 7, 256, 70_000]),
    st.sampled_from([0, 1, 63, 64, 511, 512, 513, 3000]),
    st.integers(0, 9),
)
def test_wavelet_matrix_queries_match_plain_array(vocab_size, length, seed):
    ids = np.random.default_rng(seed).zipf(1.3, length) % vocab_size
    planes = [plane.to_bytes() for plane in WaveletMatrix.of_ids(ids).planes]
    matrix = WaveletMatrix.of_planes(planes, length)
    assert (
        matrix.ids().tolist()
        == matrix.access(np.arange(length)).tolist()
        == ids.tolist()
    )
    for token in {0, 1, vocab_size - 1, 2**20, *ids[:3].tolist()}:
        assert (
            matrix.occurrences(token).tolist() == np.flatnonzero(ids == token).tolist()
        )
        assert (
            matrix.count(token, length // 3, length // 2)
            == (ids[length // 3 : length // 2] == token).sum()
        )


def test_token_store_orders_documents_by_id_and_supports_search(
    spark, tmp_path, library
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text("ka", 40, seed) for seed in range(30)),
        generate_long_text(),
    ]
    docs_df = documents(spark, texts).withColumns(
        {"start": F.lit("other"), "writer": F.lit(None).cast("int")}
    )
    write_tokens(
        docs_df, str(tmp_path / "store"), queries.TOKENIZER, end_id=2, shard_tokens=300
    )
    store = TokenStore(spark, str(tmp_path / "store"))

    expected = [[*library(text), 2] for text in texts]
    tokens = RaggedArray.of_lengths(np.concatenate(expected), list(map(len, expected)))
    assert collect_sorted(store.documents()) == list(
        zip(range(len(texts)), tokens.offsets.tolist(), expected)
    )
    assert (
        collect_sorted(store.access(290, 1200))
        == list(enumerate(tokens.values.tolist()))[290:1200]
    )
    assert collect_sorted(store.counts([2, 50256, 99999])) == [
        (t, (tokens.values == t).sum()) for t in (2, 50256, 99999)
    ]
    end_positions = [
        (index, int(tokens.offsets[index + 1]) - 1, len(ids) - 1)
        for index, ids in enumerate(expected)
    ]
    assert collect_sorted(store.occurrences(2)) == end_positions

    shards = [
        Shard.open(str(file))
        for file in (tmp_path / "store" / "shards").glob("*.parquet")
    ]
    assert len(shards) > 8 and sum(shard.matrix.length for shard in shards) == len(
        tokens.values
    )


def test_access_skips_bit_planes_of_out_of_range_shards(spark, tmp_path, library):
    texts = [generate_text("ka", 40, seed) for seed in range(24)]
    store = write_tokens(
        documents(spark, texts),
        str(tmp_path),
        queries.TOKENIZER,
        end_id=2,
        shard_tokens=1,
    )
    all_tokens = list(
        enumerate(token for text in texts for token in [*library(text), 2])
    )
    assert collect_sorted(store.access(-5, 2**40)) == all_tokens
    assert (
        collect_sorted(store.access(9, 3))
        == collect_sorted(store.access(len(all_tokens), 2**40))
        == []
    )

    # Deliberately corrupt the out-of-range shards so that reading their bit planes fails.
    for file in (tmp_path / "shards").glob("*.parquet"):
        if Shard.open(str(file)).doc_ids[0] not in (5, 6, 7):
            planes_metadata = pq.read_metadata(file).row_group(0).column(5)
            content = bytearray(file.read_bytes())
            page_offset = (
                planes_metadata.dictionary_page_offset
                or planes_metadata.data_page_offset
            )
            content[page_offset : page_offset + 16] = b"\xff" * 16
            file.write_bytes(content)
            file.with_name(f".{file.name}.crc").unlink(missing_ok=True)
    start, stop = (
        sum(len(library(text)) + 1 for text in texts[:num_docs]) for num_docs in (5, 8)
    )
    assert collect_sorted(store.access(start, stop)) == all_tokens[start:stop]
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        store.access(start, stop + 1).collect()


def test_write_tokens_handles_empty_input_and_duplicate_or_null_ids(
    spark, tmp_path, library
):
    empty_store = write_tokens(
        documents(spark, []), str(tmp_path / "empty"), queries.TOKENIZER, 2
    )
    assert collect_sorted(empty_store.documents()) == []
    docs_df = create_df(
        spark, "doc_id long, text string", [(5, "a"), (5, "a"), (None, "b"), (-1, None)]
    )
    store = write_tokens(docs_df, str(tmp_path / "odd"), queries.TOKENIZER, 2)
    assert collect_sorted(store.documents()) == [
        (-1, 0, [2]),
        (5, 1, [*library("a"), 2]),
        (5, 3, [*library("a"), 2]),
    ]


def test_write_tokens_supports_tokenizer_requiring_unchunked_text(spark, tmp_path):
    tokenizer = Tokenizer.from_file(get_vocabulary_path("word_bpe_49k.json"))
    text = "Whole  Texts, lower case"
    store = write_tokens(
        documents(spark, [text]), str(tmp_path / "store"), "word_bpe_49k.json", 0
    )
    assert collect_sorted(store.documents(), "ids") == [
        ([*tokenizer.encode(text, add_special_tokens=False).ids, 0],)
    ]


def test_token_queries_match_reference_on_sample_documents(
    spark, sample_tables, library, by_ranks
):
    def pack_ids(ids):
        return struct.pack(f"<{len(ids)}I", *ids)

    counts = []
    round_trips = []
    stored_rows = []
    start = 0
    for doc_id, text in collect_sorted(
        queries.table(spark, sample_tables, "documents"), "doc_id", "text"
    ):
        ids, bpe_ids = library(text), by_ranks(text)
        counts.append((doc_id, len(text.encode()), len(ids), len(ids) > 1024))
        round_trips.append(
            (
                doc_id,
                len(bpe_ids),
                sha256(pack_ids(bpe_ids)).hexdigest(),
                sha256(text.encode()).hexdigest(),
            )
        )
        stored_rows.append(
            (doc_id, start, len(ids) + 1, zlib.crc32(pack_ids([*ids, 2])))
        )
        start += len(ids) + 1
    assert collect_sorted(queries.token_counts(spark, sample_tables)) == counts
    assert collect_sorted(queries.bpe_round_trip(spark, sample_tables)) == round_trips
    assert collect_sorted(queries.stored_tokens(spark, sample_tables)) == stored_rows
