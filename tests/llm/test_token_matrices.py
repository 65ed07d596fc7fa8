"""Best-fit packing: nothing lost, and the sequence chosen is the tightest."""

from __future__ import annotations

import random

import numpy as np
from tokenizers import Tokenizer

from tillroll.llm.common import tokenizer_text
from tillroll.llm.token_matrices import BestFit, write_token_matrices


def test_best_fit_takes_the_tightest_sequence():
    rng = random.Random(3)
    bins, free = BestFit(50), []
    for size in sorted((rng.randint(1, 50) for _ in range(400)), reverse=True):
        fitting = [room for room in free if room >= size]
        sequence, offset = bins.place(size)
        if fitting:
            assert free[sequence] == min(fitting)
        else:
            assert sequence == len(free)
            free.append(50)
        assert offset == 50 - free[sequence]
        free[sequence] -= size


def test_written_matrices_hold_every_document_whole(spark, scratch_dir):
    rng = random.Random(9)
    texts = [None, "", *(" ".join(rng.choices(["a", "token", "É!", "thing's"], k=rng.randint(0, 200))) for _ in range(90)), "a", "a"]
    content = tokenizer_text("word_bpe_49k.json")
    library = Tokenizer.from_str(content)
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(None, "null key", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int").repartition(4)
    made = write_token_matrices(docs, f"{scratch_dir}/matrices", content, end_id=9, pad_id=7, length=64).collect()
    written = spark.read.parquet(f"{scratch_dir}/matrices")
    assert sorted(r.ids for r in written.collect()) == sorted(r.ids for r in made)
    assert sorted(r.sequence_id for r in made) == list(range(len(made)))
    found = {}
    for r in made:
        ids, positions = np.frombuffer(r.ids, "<u2"), np.frombuffer(r.positions, "<u2")
        assert len(ids) == len(positions) == 64 and r.ends[0] == 0 and r.ends[-1] == r.n_tokens
        assert (ids[r.n_tokens:] == 7).all()
        for key, start, begin, end in zip(r["keys"], r.starts, r.ends, r.ends[1:]):
            found.setdefault(key, []).append((start, ids[begin:end].tolist()))
            assert positions[begin:end].tolist() == list(range(end - begin))
    for key, text, _ in rows:
        whole = [i for _, part in sorted(found[key]) for i in part]
        assert whole == library.encode(text or "", add_special_tokens=False).ids + [9]
    used = sum(r.n_tokens for r in made)
    assert used >= 0.97 * 64 * (len(made) - 4)  # four tasks
    assert write_token_matrices(docs.limit(0), f"{scratch_dir}/none", content, end_id=9).count() == 0
