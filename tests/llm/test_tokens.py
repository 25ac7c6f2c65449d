"""Token ids against the public libraries, exact round trips, and packing rules."""

from __future__ import annotations

import random
import zlib
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from feeledger.llm.byte_bpe import added_tokens
from feeledger.llm.packing import pack_documents
from feeledger.llm.packing_plan import plan_sequences
from feeledger.llm.pieces import decode_pieces, encode_pieces
from feeledger.llm.storage import tokenizer_file


@pytest.fixture(scope="module")
def texts():
    """Made-up texts of letters, signs and white space in any order, and odd ones."""
    random.seed(3)
    parts = [" ", "  ", "\n", "\t", "the", "in", "er", "Ab", "é", "日本", "🙂", "12", "'s", "<|endoftext|>"]
    made = ["".join(random.choices(parts, k=random.choice([1, 5, 60, 900]))) for _ in range(150)]
    return [None, "", " ", "x" * 30_000, "a\0b \0\0 c", "a" + " " * 1_000_000 + "b", *made, made[0]]


def test_piece_ids_equal_the_library_and_decode(spark, texts):
    model = Path(tokenizer_file("piece_bpe_32k.model")).read_bytes()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    encoded = encode_pieces(docs, model, check=True)
    for row in encoded.collect():
        assert row.ids == library.encode(texts[row.doc_id] or "") and row.round_trip
    assert {r.doc_id: r.text for r in decode_pieces(encoded, model).collect()} == {k: t or "" for k, t in enumerate(texts)}


def test_packed_pieces_hold_all_tokens_and_fill_sequences(spark, texts):
    ranks = Path(tokenizer_file("byte_bpe_50k.tiktoken")).read_bytes()
    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    added = added_tokens(Path(tokenizer_file("byte_bpe_50k.json")).read_bytes())
    assert added == {"<|endoftext|>": 50256}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = pack_documents(docs, ranks, capacity=256, added=added).orderBy("doc_id", "piece").collect()
    for k, text in enumerate(texts):
        own = [r for r in rows if r.doc_id == k]
        assert sum((r.ids for r in own), []) == library.encode(text or "", add_special_tokens=False).ids + [0]
        assert all(r.length == 256 for r in own[1:]) and own[0].start == 0
        assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in own)
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        ends = np.cumsum([0, *(length for _, length in sorted(parts))])
        assert [offset for offset, _ in sorted(parts)] == ends[:-1].tolist() and ends[-1] <= 256
    assert pack_documents(docs.where("false"), ranks).count() == 0


def test_plans_use_every_piece_once_in_few_sequences():
    random.seed(5)
    for _ in range(20):
        counts = {random.randint(1, 64): random.randint(1, 40) for _ in range(random.randint(1, 40))}
        used = {}
        plan = plan_sequences(counts, 64)
        for lengths, times in plan:
            assert sum(lengths) <= 64 and times > 0
            for x in lengths:
                used[x] = used.get(x, 0) + times
        assert used == counts
        room = []
        for x in sorted((x for x, n in counts.items() for _ in range(n)), reverse=True):
            fitting = [k for k, gap in enumerate(room) if gap >= x]
            if fitting:
                room[min(fitting, key=room.__getitem__)] -= x
            else:
                room.append(64 - x)
        assert sum(times for _, times in plan) <= len(room)  # never worse than best-fit, piece by piece
