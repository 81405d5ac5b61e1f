"""Languages of held-out texts, of spans, and by script; the shortcut for clear stretches changes nothing. Texts are made up."""

from __future__ import annotations

import random
from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st

from pitchside.llm import language_id

from .conftest import make_docs

SYLLABLES = {"aa": ["ka", "lo", "mi", "tuk", "ren"], "bb": ["sch", "ver", "ung", "ein", "tz"], "cc": ["да", "но", "ре", "мя"], "dd": ["да", "що", "їв", "ґе"]}


def words_in(language: str, seed: int, n: int) -> str:
    draw = random.Random(f"{language}{seed}")
    return " ".join("".join(draw.choices(SYLLABLES[language], k=draw.randint(1, 4))) for _ in range(n))


def labelled(spark, n=160):
    languages = [sorted(SYLLABLES)[i % 4] for i in range(n)]
    docs = make_docs(spark, [words_in(x, i, 30) for i, x in enumerate(languages)])
    names = spark.createDataFrame(list(enumerate(languages)), "doc_id long, lang string")
    return docs.drop("lang").join(names, "doc_id"), languages


def test_held_out_texts_and_odd_rows(spark, odd_docs, no_docs):
    docs, languages = labelled(spark)
    model = language_id.fit(docs.where("doc_id % 3 > 0").unionByName(docs.selectExpr("* except (lang)", "null as lang")))
    assert model.languages == sorted(SYLLABLES)
    rows = language_id.add_language(docs.where("doc_id % 3 = 0"), model).collect()
    assert sum(r.language.lang == languages[r.doc_id] for r in rows) >= 0.97 * len(rows)
    odd = {r.doc_id: r for r in language_id.add_language(odd_docs, model).collect()}
    assert len(odd) == odd_docs.count() and odd[0].copies == "x"
    assert all(odd[i].language == ("und", 0.0, []) for i in (0, 1, 2)) and odd[8].language.lang in SYLLABLES
    assert language_id.add_language(no_docs, model).count() == 0
    assert language_id.fit(no_docs).label("text")[0] == "und"


def test_spans_of_mixed_text_and_scripts(spark):
    model = language_id.fit(labelled(spark)[0])
    first, second = words_in("aa", -1, 20), words_in("cc", -2, 12)
    lang, score, spans = model.label(f"… {first} {second}")
    assert lang == "aa" and [s[0] for s in spans] == ["aa", "cc"] and 0.5 < score < 1
    assert spans[0][1] == 2 and spans[0][2] == spans[1][1] == 3 + len(first)
    assert [x for x, s in zip(model.languages, model.word_scores("карта")) if s > language_id.OTHER_SCRIPT] == ["cc", "dd"]
    assert min(model.word_scores("漢字")) > language_id.OTHER_SCRIPT  # a script that nobody uses rules nothing out


@settings(deadline=None)
@given(st.lists(st.tuples(*[st.sampled_from([0.0, -3.5, -7.25, -12.125])] * 3).filter(lambda s: 0.0 in s), min_size=1, max_size=6))
def test_spans_have_the_best_total_score(scores):
    model = language_id.Model({"a": {"x": 1, "y": 1, "z": 1}})
    words = ["abcdef"[i] for i in range(len(scores))]
    model.remembered = {word: list(own) for word, own in zip(words, scores)}

    def total(path):
        return sum(own[x] for own, x in zip(scores, path)) - language_id.SWITCH_PENALTY * sum(a != b for a, b in zip(path, path[1:]))

    spans = model.spans(" ".join(words))
    found = [next("xyz".index(lang) for lang, start, end in spans if start <= 2 * i < end) for i in range(len(words))]
    assert total(found) == max(map(total, product(range(3), repeat=len(words))))
