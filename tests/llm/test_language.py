"""Language identification on held-out texts of invented languages."""

from __future__ import annotations

import random

from llm.conftest import DOCUMENTS
from worksmith.llm.language import identify_languages, learn_profiles

SYLLABLES = {"one": ["ba", "do", "gé", "ti"], "two": ["shr", "akk", "ol", "ум"], "three": ["xi", "wen", "ö", "ng"]}


def sample(lang, seed):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=3)) for _ in range(30))


def test_held_out_texts_get_their_language(spark):
    rows = [(k, sample(lang, k), lang) for k, lang in enumerate(list(SYLLABLES) * 60)]
    schema = "doc_id long, text string, lang string"
    learned = spark.createDataFrame(rows[:90] + [(900, "zz", None), (901, None, "four")], schema)
    odd = [(200, None, "one"), (201, "", "one"), (202, "12 — 34!", "one"), (203, "ум", "two")]
    found = identify_languages(spark.createDataFrame(rows[90:] + odd, schema), learn_profiles(learned), ["doc_id", "lang"]).collect()
    got = {r.document.doc_id: r for r in found}
    assert all(got[k].lang_pred == lang for k, _, lang in rows[90:])
    assert [got[k].lang_pred for k in (200, 201, 202, 203)] == ["und", "und", "und", "two"]
    assert all(0 <= r.score <= 1 for r in found)


def test_without_training_texts(spark, documents):
    profiles = learn_profiles(spark.createDataFrame([], DOCUMENTS))
    assert identify_languages(documents(["abc"]), profiles, ["doc_id"]).first().lang_pred == "und"
