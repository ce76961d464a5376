import os

import numpy as np
import pytest

from lakeloom.llm.packing import best_fit_decreasing, pack_documents

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")
needs_vocabulary = pytest.mark.skipif(not os.path.isfile(RANKS), reason="TOKENIZER_DIR names no vocabulary files")


def test_best_fit_takes_the_fullest_sequence_that_still_fits():
    rng = np.random.default_rng(3)
    for capacity in (1, 7, 64, 100):
        lengths = rng.integers(1, capacity + 1, 200).tolist()
        rooms, expected = [], []
        for i in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
            fits = [r for r in rooms if r >= lengths[i]]
            if fits:
                rooms.remove(min(fits))
            rooms.append((min(fits) if fits else capacity) - lengths[i])
            expected.append(rooms[-1])
        got = best_fit_decreasing(lengths, capacity)
        assert sorted(i for s in got for i in s) == list(range(len(lengths)))
        assert sorted(capacity - sum(lengths[i] for i in s) for s in got) == sorted(rooms)


@needs_vocabulary
def test_texts_come_back_from_the_sequences(spark):
    import tiktoken

    from lakeloom.llm.packing import _encoder

    texts = {1: "one two three", 2: "", 3: None, 4: "long text " * 300, 5: "naïve <|endoftext|> ünï", 6: "one two three",
             7: "a" + " " * 1_000_000 + "b" + "\n\t" * 20_000}
    docs = spark.createDataFrame([(k, v, "x") for k, v in texts.items()], "doc_id int, text string, token_ids string")
    rows = pack_documents(docs, RANKS, sequence_length=64, window_tokens=500).collect()
    pieces = {}
    for row in rows:
        ids, positions = np.frombuffer(row.token_ids, "<u2"), np.frombuffer(row.position_ids, "<u2")
        assert len(ids) == 64 and row.cu_seqlens[0] == 0 and len(row.cu_seqlens) == len(row.doc_ids) + 1
        assert (ids[row.cu_seqlens[-1]:] == 50256).all()
        for doc, offset, lo, hi in zip(row.doc_ids, row.doc_offsets, row.cu_seqlens, row.cu_seqlens[1:]):
            assert positions[lo:hi].tolist() == list(range(hi - lo))
            pieces[doc, offset] = ids[lo:hi].tolist()
    encoding = _encoder(open(RANKS, "rb").read())
    assert isinstance(encoding, tiktoken.Encoding)
    for doc, text in texts.items():
        own = [t for (d, _), part in sorted(pieces.items()) if d == doc for t in part]
        assert own[-1] == 50256 and encoding.decode(own[:-1]) == (text or "")


@needs_vocabulary
def test_no_documents_no_sequences(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id int, text string"), RANKS).count() == 0
