"""The corpus pipeline on small tables made up for the test: every stage takes what it should and nothing else."""

import os
import random

import corpus_pipeline


def text(seed, n=60):
    r = random.Random(seed)
    return [f"w{r.randrange(3000)}" for _ in range(n)]


def test_stages_take_effect(spark, tmp_path):
    rows = {i: " ".join(text(i) + ["grimbleword"] * (i % 4 == 0)) for i in range(400)}
    labels = [(i, 1, int(i % 4 == 0)) for i in range(300)]
    item = " ".join(text(9001, 30))
    rows[1001] = rows[1] + " tail"  # a near copy
    rows[1002] = rows[2].upper()  # a copy but for case
    rows[1003] = " ".join(text(1003)) + " " + item  # holds a benchmark item
    rows[1005] = " ".join(text(1005)) + " write to jo@mail.example.com or 10.1.2.3 in 2015"
    rows[1006], rows[1007] = None, ""
    docs = [(i, t, "en", "made up", len(t or "")) for i, t in rows.items()]
    for name, data, schema in (
        ("documents", docs, "doc_id long, text string, lang string, source string, n_chars long"),
        ("labels", labels, "doc_id long, quality int, toxic int"),
        ("benchmark", [(1, item), (2, None)], "item_id long, text string"),
    ):
        spark.createDataFrame(data, schema).write.parquet(str(tmp_path / f"{name}.parquet"))

    got = {r["doc_id"]: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    clean = {i for i in range(400) if i % 4} | {1005, 1006, 1007}
    assert len(set(got) ^ clean) <= 4, set(got) ^ clean  # the classifier may err on a few
    assert not {1001, 1002, 1003} & set(got) and {1, 2, 1005, 1006, 1007} <= set(got)

    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert model.decode(list(got[1005]["token_ids"])) == " ".join(text(1005)) + " write to [email] or [ip] in 2015"
    assert model.decode(list(got[1]["token_ids"])) == rows[1]
    assert got[1006]["n_tokens"] == got[1007]["n_tokens"] == 0
