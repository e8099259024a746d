"""Texts of unlearned languages and random letters are rejected, short and monotonous known ones stay."""

import random

from cdxforge.llm import language

# Common words from which the made-up texts are drawn.
ENGLISH = "the of and to in is that it was for on are as with his they at be this have from or one had by but not what all were".split()
GERMAN = "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass sie nach".split()
FINNISH = (
    "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan. Heille on annettu järki ja omatunto, "
    "ja heidän on toimittava toisiaan kohtaan veljeyden hengessä. "
)
POLISH = (
    "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw. Są oni obdarzeni rozumem i sumieniem "
    "i powinni postępować wobec innych w duchu braterstwa. "
)


def test_unknown_languages_and_letter_junk_are_rejected(spark):
    draw = random.Random(6)

    def prose(words, n):
        return " ".join(draw.choice(words) for _ in range(n))

    rows = [(i, prose(w, draw.choice([5, 30, 200, 900])), lang) for i, (w, lang) in enumerate([(ENGLISH, "en"), (GERMAN, "de")] * 150)]
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    junk = ["".join(draw.choice("abcdefghijklmnopqrstuvwxyz    ") for _ in range(n)) for n in (300, 1500, 6000)]
    unknown = [FINNISH, FINNISH * 30, POLISH, POLISH * 30, *junk]
    known = [prose(ENGLISH, 4), prose(GERMAN, 4), "the", "was", prose(ENGLISH, 3000), prose(GERMAN, 60), "they have " * 500]
    docs = spark.createDataFrame(list(enumerate([*unknown, *known, None, "", "12 34"])), "doc_id long, text string")
    kept = {r.doc_id for r in language.with_known_language(docs, model).collect()}
    assert kept == set(range(len(unknown), len(unknown) + len(known)))
