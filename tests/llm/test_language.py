"""Language prediction on texts that the model has not seen."""

import random

from tallyloom.llm import language
from tallyloom.llm.language import fit_language_model, identify_language

# Frequent words of three languages, strung together at random for the tests.
WORDS = {
    "en": "the of and to in that was his he with is it for as had you not be her on at by which have or from this but all she they were".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass sie nach wird".split(),
    "fr": "de la le et les des en un du une que est pour qui dans a par plus pas au sur ne se ce il sont mais comme ou si leur y été".split(),
}


def rows(first, n, seed):
    rng = random.Random(seed)
    return [(first + i, " ".join(rng.choices(WORDS[lang], k=rng.randint(8, 40))), lang)
            for i in range(n) for lang in [rng.choice(sorted(WORDS))]]


def test_held_out_accuracy_and_odd_texts(spark):
    schema = "doc_id long, text string, lang string"
    known = spark.createDataFrame(rows(0, 600, 1) + [(9001, None, "en"), (9002, "words", None)], schema)
    model = fit_language_model(known, per_language=150)
    assert model.languages == ["de", "en", "fr"]
    fresh = rows(0, 300, 2)
    odd = [(1000, None, "x"), (1001, "", "x"), (1002, "123 -- !!", "x"), (1003, "ꙮ", "x"), (1004, "der und " * 40_000, "x")]
    out = {r.doc_id: r for r in identify_language(spark.createDataFrame(fresh + odd, schema).withColumnRenamed("lang", "Score"), model).collect()}
    assert len(out) == 305
    assert sum(out[i].lang_pred == lang for i, _, lang in fresh) >= 0.97 * len(fresh)
    assert not any(out[i].rejected for i, _, _ in fresh)
    assert all(0 <= r.score <= 1 for r in out.values())
    assert [out[i].lang_pred for i in (1000, 1001, 1002)] == ["und"] * 3 and all(out[i].rejected for i in (1000, 1001, 1002))
    assert out[1003].lang_pred in WORDS and out[1003].rejected
    assert out[1004].lang_pred == "de"


def test_texts_of_unknown_languages_are_rejected(spark):
    schema = "doc_id long, text string, lang string"
    everything = rows(0, 900, 3)
    for left_out in WORDS:
        known = spark.createDataFrame([r for r in everything if r[2] != left_out], schema)
        found = identify_language(spark.createDataFrame(rows(0, 400, 4), schema), fit_language_model(known)).collect()
        far = [r.rejected for r in found if r.lang == left_out]
        near = [r.rejected for r in found if r.lang != left_out]
        assert sum(far) > 0.5 * len(far) and sum(near) <= 0.01 * len(near)


def test_many_stray_languages_do_not_widen_the_sample(spark):
    stray = [(10_000 + i, "stray words", f"x{i:03}") for i in range(50)]
    known = spark.createDataFrame(rows(0, 300, 5) + stray, "doc_id long, text string, lang string")
    assert fit_language_model(known, most_languages=5).languages == ["de", "en", "fr", "x000", "x001"]
    model = fit_language_model(known, most_texts=60)
    assert len(model.languages) == 53 and len(model.centroids) == 53


def test_no_labelled_text(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert fit_language_model(empty) is None
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert [(r.lang_pred, r.rejected) for r in identify_language(docs, None).collect()] == [("und", True)]


def test_each_text_is_sent_to_the_workers_once(spark, monkeypatch):
    sent = []

    def noted(df, *others):
        sent.append([f.name for f in df.schema if f.dataType.simpleString() == "string"])
        return add_columns(df, *others)

    add_columns = language.add_columns
    monkeypatch.setattr(language, "add_columns", noted)
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    assert [r.lang_pred for r in identify_language(docs, None).collect()] == ["und", "und"]
    assert sent == [["text"]]
