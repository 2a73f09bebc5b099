"""Quality verdicts for languages with much and with little text.

All texts are made up for the test.
"""

from __future__ import annotations

import random

from regloom.llm.quality import judge_quality

ENGLISH = "the of and to in a is that it was for on are with as his they at be this from have or by one had not but what all"
GREEK = "και το να του η της με που την από για είναι στο ένα οι τον σε δεν θα τα στην αυτό μας πως όταν μια αλλά ήταν έχει"


def prose(draw: random.Random, words: str, size: int) -> str:
    return " ".join(draw.choice(words.split()) for _ in range(size)).capitalize() + "."


def test_clean_texts_of_rare_languages_are_kept(spark):
    draw = random.Random(3)
    rows = [(i, prose(draw, ENGLISH, 120), "en") for i in range(300)]
    rows += [(1000 + i, prose(draw, GREEK, 120), "el") for i in range(3)]
    rows += [(2000, prose(draw, GREEK, 120), "grc"), (3000, prose(draw, ENGLISH, 120).upper(), "en"), (3001, None, None)]
    judged = judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert len(judged) == len(rows)
    assert {r.doc_id for r in judged if not r.kept} == {3000, 3001}


def test_verdicts_do_not_change_with_the_size_of_a_language(spark):
    draw = random.Random(4)
    texts = [prose(draw, GREEK, 100) for _ in range(20)]
    # 19,900, 20,000 and 20,100 words beside much English.
    rows = [(lang, texts[i % 20]) for lang, size in (("a", 199), ("b", 200), ("c", 201)) for i in range(size)]
    rows += [("en", prose(draw, ENGLISH, 100)) for _ in range(1000)]
    judged = judge_quality(spark.createDataFrame(rows, "lang string, text string"))
    assert judged.where("not kept").count() == 0
