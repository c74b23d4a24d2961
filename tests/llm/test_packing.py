"""Packing token sequences: plan, whole results and odd rows."""

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from wardlake.llm import bpe, packing

FOLDER = os.environ["TOKENIZER_DIR"]


def best_fit(lengths, size):
    rooms = []
    for length in sorted(lengths, reverse=True):
        fitting = [(room, i) for i, room in enumerate(rooms) if room >= length]
        if fitting:
            rooms[min(fitting)[1]] -= length
        else:
            rooms.append(size - length)
    return len(rooms)


@pytest.mark.parametrize("seed", range(40))
def test_plan_equals_best_fit_of_single_pieces(seed):
    pick = random.Random(seed)
    size = pick.choice([1, 10, 64])
    lengths = [min(size, int(pick.paretovariate(0.7))) if seed % 2 else pick.randint(1, size) for _ in range(pick.randint(0, 200))]
    runs, sequences = packing.plan(Counter(lengths), size)
    assert sequences == best_fit(lengths, size)
    taken = Counter()
    for length, count in Counter(lengths).items():
        own = runs[runs[:, 0] == length]
        for number in range(count):
            _, first, sequence, each, offset = own[own[:, 1] <= number][-1]
            along, within = divmod(number - first, each)
            start = offset + within * length
            taken.update((sequence + along, place) for place in range(start, start + length))
    assert max(taken.values(), default=1) == 1
    held = Counter(sequence for sequence, _ in taken)
    assert all(place < held[sequence] <= size for sequence, place in taken)


def test_pieces_are_gapless_and_hold_every_token(spark):
    texts = [None, "", "one", "one", "a line\n\n  of words " * 40, "été " * 700, "x" * 5000, "<|endoftext|> is text here"]
    rows = [(i if i != 3 else None, text, 0) for i, text in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, start int")
    ranks = bpe.read_ranks(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"))
    packed = packing.pack(documents, ranks, size=64, with_ids=True).toPandas()

    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    for i, text in enumerate(texts):
        own = packed[packed["doc_id"].isna() if i == 3 else packed["doc_id"] == i].sort_values("piece")
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END]
        assert np.concatenate(own["ids"].to_list()).tolist() == ids
        assert own["piece"].tolist() == list(range(len(own)))
        assert own["start"].tolist() == np.cumsum([0, *own["length"]])[:-1].tolist()
        assert own["length"].tolist()[1:] == [64] * (len(own) - 1)
        assert own["ids_crc32"].tolist() == [zlib.crc32(np.array(p, "<u4").tobytes()) for p in own["ids"]]

    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == np.cumsum([0, *sequence["length"]])[:-1].tolist()
        assert sequence["length"].sum() <= 64
    assert packed["sequence_id"].nunique() == best_fit(packed["length"], 64)


def test_sequences_join_their_pieces(spark):
    packed = spark.createDataFrame([(0, 2, [7]), (0, 0, [5, 6]), (1, 0, [8])], "sequence_id long, offset long, ids array<int>")
    assert {r["sequence_id"]: r["ids"] for r in packing.sequences(packed).collect()} == {0: [5, 6, 7], 1: [8]}


def test_empty_table_has_no_pieces(spark):
    documents = spark.createDataFrame([], "doc_id long, text string")
    ranks = bpe.read_ranks(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"))
    assert packing.pack(documents, ranks).count() == 0
