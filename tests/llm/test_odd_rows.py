"""Null and repeated ids, and columns named like those that operators make."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyloom.llm import archive, credentials, language, lines, mixing, nearcopies, passages, pieces, quality, search

GREEK = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron"
OTHER = "one calm and readable story about many quite different things that nobody else has told"
ROWS = [(None, GREEK, "a"), (None, GREEK, "a"), (None, None, None), (None, OTHER, "a"), (1, GREEK, "a"), (1, GREEK, "a"), (2, f"{GREEK}\nx", None), (2, "short\nx", None), (3, GREEK, "b")]
# Names that operators use for columns of their own or return.
CLASHING = ["at", "first", "band", "node", "component", "size", "taken", "pieces", "_text", "_letters", "lines", "mark", "row", "copy", "body",
            "removed_lines", "score", "rejected", "lang_pred", "kept", "n_words", "piece_ids", "key", "id", "source_no", "given", "plan", "cut"]


@pytest.fixture(scope="module", params=[[], CLASHING], ids=["plain", "clashing"])
def docs(spark, request):
    rows = [(i, t, "en", s, 1, *[7] * len(request.param)) for i, t, s in ROWS]
    further = "".join(f", `{c}` int" for c in request.param)
    return spark.createDataFrame(rows, f"doc_id long, text string, lang string, source string, n_chars int{further}").repartition(3)


def found(df, *columns):
    return Counter(tuple(r) for r in df.select(*columns).collect())


def test_near_duplicates(docs):
    assert found(nearcopies.near_duplicates(docs), "doc_id", "component_id", "kept") == Counter(
        {(None, 1, False): 2, (None, None, True): 2, (1, 1, True): 2, (2, 1, False): 2, (3, 1, False): 1})


def test_shared_lines(docs):
    out = found(lines.remove_shared_lines(docs), "doc_id", "text")
    assert out == Counter([(i, t) for i, t, _ in ROWS if i in (None, 1)] + [(2, "x"), (2, "short\nx"), (3, "")])


def test_repeated_passages(docs):
    out = found(passages.remove_repeated_passages(docs), "doc_id", "n_words", "n_removed")
    assert out == Counter({(None, 15, 0): 3, (None, 0, 0): 1, (1, 15, 0): 2, (2, 16, 15): 1, (2, 2, 0): 1, (3, 15, 15): 1})


def test_mixing(docs):
    out = mixing.mix_sources(docs).collect()
    assert len(out) == len(ROWS) and all(0 <= r.taken <= 2 * r.size for r in out)
    assert len({r.taken for r in out if r.doc_id == 1}) == 1
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert sum(len(r.text.split()) for r in mixed.collect()) == sum(r.taken for r in out)


def test_columns_of_one_row(docs):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    known = language.fit_language_model(docs)
    assert found(language.identify_language(docs, known), "doc_id", "lang_pred") == Counter((i, "en" if t else "und") for i, t, _ in ROWS)
    assert found(quality.score_quality(docs, None), "doc_id", "n_words") == Counter((i, len((t or "").split())) for i, t, _ in ROWS)
    assert found(pieces.encode_texts(docs, model), "doc_id", "exact") == Counter((i, t and True) for i, t, _ in ROWS)


def test_credentials_of_rows_without_their_own_id(spark):
    own = "Ab3" + "kLmNoP45" * 3  # made up for the test
    rows = [(None, own, "a"), (None, own, "a"), (None, "none", "a"), (4, own, "a"), (4, f"x {own}", "a")]
    out = credentials.find_credentials(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert found(out, "doc_id", "spans", "n_live") == Counter(
        {(None, "owned:0:27", 1): 2, (None, "", 0): 1, (4, "owned:0:27", 1): 1, (4, "owned:2:29", 1): 1})


def test_vectors(spark):
    rows = [(None, [9.0, 9.0]), (0, [1.0, 2.0]), (0, [1.0, 2.0]), (0, [5.0, 0.0]), (50, [1.0, 0.0]), (3, [3.0, 1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    out = search.top_inner_products(df, df.where("vec_id % 50 = 0"))
    assert {tuple(r) for r in out.collect()} == {(0, 1, 3, 327680), (0, 2, 50, 65536), (50, 1, 3, 196608), (50, 2, 0, 65536)} and out.count() == 4


def test_archived_pages(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archive, "CHUNK_CHARS", 50)
    page = "é" * 120
    rows = [(None, page), (None, page), (None, None), (1, page), (1, page), (1, page + "!"), (2, page)]
    pages = spark.createDataFrame([(i, None, h, 1) for i, h in rows], "page_id long, url string, html string, record int").repartition(3)
    archive_id = archive.write_archive(pages, str(tmp_path / "warc"))
    out = archive.read_records(spark, str(tmp_path / "warc"), archive_id)
    assert found(out, "page_id", "payload_bytes", "refers_to", "intact") == Counter(
        {(None, 240, None, True): 2, (None, 0, None, True): 1, (1, 240, None, True): 2, (1, 241, None, True): 1, (2, 240, 1, True): 1})


def test_pipeline_keeps_one_of_repeated_rows(spark, docs):
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert found(kept, "doc_id", "text") == Counter([(None, None), (None, OTHER), (1, GREEK), (2, "short\nx")])
    for stage in (corpus_pipeline.keep_known_languages, corpus_pipeline.cut_shared_lines):
        out = stage(spark, docs, "")
        assert out.columns == docs.columns and all(v == 7 for r in out.collect() for v in r[5:])


def test_pipeline_keeps_texts_where_no_language_is_known(spark, docs):
    unknown = docs.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.keep_known_languages(spark, unknown, "").count() == len(ROWS)
