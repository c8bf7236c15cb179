"""The stages one after another on a small corpus made up for the test."""

import random

import corpus_pipeline


def test_all_stages(spark, tmp_path):
    rng = random.Random(6)
    words = {"en": [f"the{i}ing" for i in range(300)], "fr": [f"é{i}eaux" for i in range(300)]}
    rows = []
    for i in range(120):
        lang = "en" if i % 3 else "fr"
        text = "\n".join(" ".join(rng.choices(words[lang], k=20)) for _ in range(4))
        rows.append((i, text, lang, f"s{i % 4}", len(text)))
    shared = rows[7][1].split("\n")[1]
    text = rows[50][1] + "\n" + shared
    rows[50] = (50, text, rows[50][2], "s1", len(text))
    near = rows[9][1].replace("\n", " ") + " end"
    rows += [(200, near, "fr", "s1", len(near)), (201, "12 34 --", "en", "s1", 8), (202, None, None, None, None), (203, rows[4][1], "en", None, 1)]
    path = f"{tmp_path}/documents.parquet"
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(path)

    docs, kept = spark.read.parquet(path), []
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
        out = stage(spark, docs, str(tmp_path))
        if k < len(corpus_pipeline.STAGES) - 1:
            assert out.schema == docs.schema
        out.write.parquet(f"{tmp_path}/stage{k}")
        docs = spark.read.parquet(f"{tmp_path}/stage{k}")
        kept.append(docs.collect())
    assert {r.doc_id for r in kept[0]} == {*range(120), 200, 203}
    cut = {r.doc_id: r for r in kept[1]}
    assert shared not in cut[50].text and shared in cut[7].text and cut[203].text == "" and cut[50].n_chars == len(cut[50].text)
    assert {r.doc_id for r in kept[2]} == {*range(120), 203}
    assert {r.doc_id for r in kept[3]} <= {*range(120)}
    assert all(r.exact and r.piece_ids for r in kept[4]) and len(kept[4]) == len(kept[3])
