import os

import numpy as np
import pytest

import corpus_pipeline

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")


@pytest.mark.skipif(not os.path.isfile(RANKS), reason="TOKENIZER_DIR names no vocabulary files")
def test_from_documents_to_sequences(spark, tmp_path):
    # texts made up for the test
    clean = {i: f"number {i} tells of " + " ".join(f"w{i * j % 997}" for j in range(1, 60)) for i in range(40)}
    passage = " ".join(f"question{i}" for i in range(30))
    texts = clean | {100: clean[3], 101: f"so {passage} end", 102: None, 103: "", 104: "a" + " " * 1_000_000 + "b"}
    texts |= {200 + i: f"you vile stupid wretch {i} " * 3 for i in range(30)}
    spark.createDataFrame([(i, t, "en", "a", 1) for i, t in texts.items()],
                          "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("q1", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(i, 1, int(i >= 200)) for i in texts if i % 5], "doc_id bigint, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    packed = {doc for r in rows for doc in r.doc_ids}
    assert {*clean, 104} <= packed and not packed & {100, 101, *range(200, 230)}
    assert all(len(np.frombuffer(r.token_ids, "<u2")) == 2048 for r in rows)
