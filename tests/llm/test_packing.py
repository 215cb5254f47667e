import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    get_id_text_pairs,
    generate_text,
    with_conflicting_columns,
)
from tillhouse.llm.packing import (
    assemble_sequences,
    pack_best_fit,
    tokenize_and_chunk,
    pack_chunks,
)
from tillhouse.llm.queries import build_packing_plan
from tillhouse.llm.tokens import Encoder, default_tokenizer_file


def encode_texts(texts: list[str], path: str | None = None) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(path or default_tokenizer_file())
    tokenizer.encode_special_tokens = True
    return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


@pytest.mark.parametrize("vocabulary", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(spark, vocabulary):
    path = str(Path(default_tokenizer_file()).with_name(vocabulary))
    fragments = [
        *"    \n\n\t\r\x0b\x1c\x00\x85\xa0\u2003\u3000a'sé1.,£€😀",
        "ll",
        "<|endoftext|>",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(4000)]
    ids, counts = Encoder(spark, path).encode(pa.array(["skipped", *texts])[1:])
    assert [
        token_ids.tolist() for token_ids in np.split(ids, counts.cumsum()[:-1])
    ] == encode_texts(texts, path)


@pytest.mark.parametrize("capacity", [1, 7, 64])
def test_best_fit_assigns_each_length_to_tightest_bin(capacity):
    rng, free_space = random.Random(capacity), []
    lengths = [rng.randint(1, capacity) for _ in range(500)]
    for length, bin_idx, offset in zip(lengths, *pack_best_fit(lengths, capacity)):
        if max(free_space, default=0) < length:
            free_space.append(capacity)
        assert (
            free_space[bin_idx]
            == capacity - offset
            == min(space for space in free_space if space >= length)
        )
        free_space[bin_idx] -= length


def test_sequences_contain_every_token_once_with_little_padding(spark):
    rows = [
        *((n, generate_text(n, 1 + n * 7 % 150)) for n in range(600)),
        *EDGE_CASE_ROWS,
    ]
    chunks = tokenize_and_chunk(
        with_conflicting_columns(create_documents_df(spark, rows)), sequence_length=128
    )
    packed = pack_chunks(chunks, sequence_length=128, shard_size=2000)
    sequences = {
        row.sequence_id: (np.frombuffer(row.ids, "<u4").tolist(), row.n_tokens)
        for row in assemble_sequences(packed, 128, pad_id=7).collect()
    }
    chunk_counts = Counter()
    tokens_per_sequence = defaultdict(int)
    for chunk in packed.orderBy("offset").collect():
        assert chunk.offset == tokens_per_sequence[chunk.sequence_id]
        tokens_per_sequence[chunk.sequence_id] += chunk.length
        ids = sequences[chunk.sequence_id][0][
            chunk.offset : chunk.offset + chunk.length
        ]
        chunk_counts[chunk.doc_id, chunk.start, chunk.doc_tokens, tuple(ids)] += 1
    doc_ids, texts = zip(*get_id_text_pairs(rows))
    assert chunk_counts == Counter(
        (doc_id, start, len(ids), ids[start : start + 128])
        for doc_id, ids in zip(doc_ids, ((*ids, 1) for ids in encode_texts(texts)))
        for start in range(0, len(ids), 128)
    )
    assert all(
        ids[n_tokens:] == [7] * (128 - n_tokens) for ids, n_tokens in sequences.values()
    )
    assert 128 * len(sequences) - sum(tokens_per_sequence.values()) < 128 * 15


def test_packing_plan_includes_chunk_checksum(spark):
    (chunk,) = build_packing_plan(
        create_documents_df(spark, [(4, "Hello world")])
    ).collect()
    assert chunk == (4, 0, 3, zlib.crc32(np.array([15496, 995, 1], "<u4")), 3, 0, 0)


def test_empty_input_returns_no_chunks(spark):
    assert build_packing_plan(create_documents_df(spark, [])).isEmpty()
