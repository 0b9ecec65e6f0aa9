"""Language identification, benchmark leaks and the whole pipeline."""

import math

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from tablewright.llm import language_id
from tablewright.llm.decontamination import Benchmark, find_leaks
from tablewright.llm.language_id import codewords, held_out, identify, train

SCHEMA = "doc_id long, text string"


def test_held_out_documents_are_recognised(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = identify(docs, train(docs.where(~held_out()))).where(held_out())
    right, rows = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert rows > 200 and right > 0.97


def test_language_of_odd_texts(spark):
    # Invented sentences in three made-up languages.
    known = [(1, "kala mata pala", "k"), (2, "strich dorf werk", "s"), (3, "oui eau ou ie", "o"), (4, None, "k"), (5, "x", None)]
    docs = spark.createDataFrame(known, "doc_id long, text string, lang string")
    model = train(docs)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?"), (4, "KALA pala " * 9999), (5, "dorf")], SCHEMA).withColumn("score", F.lit("old"))
    got = {r["doc_id"]: r for r in identify(odd, model).collect()}
    assert [got[i]["lang_pred"] for i in range(1, 6)] == ["und", "und", "und", "k", "s"]
    assert all(0 <= r["score"] <= 1 for r in got.values())
    assert identify(odd, train(docs.limit(0))).where("lang_pred = 'und'").count() == 5


def test_number_signs_are_no_letters(spark):
    model = train(spark.createDataFrame([(1, "abc abd", "k")], "doc_id long, text string, lang string"))
    texts = ["\u00b2", "\u00bd 7", "\u2167", "_", "\u00aa", "7 b"]
    got = identify(spark.createDataFrame(list(enumerate(texts)), SCHEMA), model).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in got] == ["und"] * 4 + ["k"] * 2


def test_any_number_of_languages_can_be_learnt(spark, monkeypatch):
    monkeypatch.setattr(language_id, "HELD_LANGUAGES", 50)
    letters = "abcdefghijklmnopqrstuvwxyz"
    # Invented languages of one word each.
    words = [a + b + a + c + b for a in letters for b in letters[:12] for c in letters[5:7]]
    docs = spark.createDataFrame([(i, w, w) for i, w in enumerate(words)], "doc_id long, text string, lang string")
    right = identify(docs, train(docs)).where("lang = lang_pred").count()
    assert len(words) > 600 and right > 0.95 * len(words)


def plain_predictions(known, texts):
    """The codes written out with dictionaries, one language, bit and trigram at a time."""
    def grams(text):
        folded = " " + "".join(c if "a" <= c <= "z" else " " for c in text.lower()) + " "
        found = {}
        for i in range(len(folded) - 2):
            if folded[i:i + 2] != "  ":
                code = int.from_bytes(folded[i:i + 3].encode(), "big") * 2654435761 % 2**32 >> 19
                found[code] = found.get(code, 0) + 1
        return found

    names = sorted({lang for _, lang in known})
    codes = codewords(len(names)).tolist()
    total = {lang: {} for lang in names}
    for text, lang in known:
        for gram, n in grams(text).items():
            total[lang][gram] = total[lang].get(gram, 0) + n
    size = 1 << 13
    share = [[(total[x].get(g, 0) + 0.5) / (sum(total[x].values()) + 0.5 * size) for g in range(size)] for x in names]
    bits = range(len(codes[0]))
    weight = []
    for bit in bits:
        sides = [[s for s, c in zip(share, codes) if c[bit] == side] for side in (1, -1)]
        weight.append([math.log(sum(a) / len(a)) - math.log(sum(b) / len(b)) for a, b in zip(zip(*sides[0]), zip(*sides[1]))])
    usual = [[c[bit] * sum(s * w for s, w in zip(own, weight[bit])) for bit in bits] for own, c in zip(share, codes)]
    scale = [sum(abs(u[bit]) for u in usual) / len(names) for bit in bits]
    out = []
    for text in texts:
        own, losses = grams(text), []
        margin = [sum(n * weight[bit][g] for g, n in own.items()) / sum(own.values()) / scale[bit] for bit in bits]
        for u, c in zip(usual, codes):
            trust = [max(u[bit] / scale[bit], 1e-3) for bit in bits]
            losses.append(sum(t * math.exp(-max(-4, min(4, c[bit] * margin[bit]))) for bit, t in enumerate(trust)) / sum(trust))
        out.append(names[losses.index(min(losses))])
    return out


def test_predictions_match_codes_written_out(spark):
    # Invented sentences in three made-up languages.
    known = [("kala mata pala tiko", "k"), ("strich dorf werk gast", "s"), ("oui eau ou ie eux", "o"), ("mata tiko", "k")]
    texts = ["pala", "gast dorf eau", "eux ou kala", "werk", "tik oui", "zzz", "mata dorf", "strala", "oupala ie"]
    model = train(spark.createDataFrame(known, "text string, lang string"))
    got = identify(spark.createDataFrame(list(enumerate(texts)), SCHEMA), model).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in got] == plain_predictions(known, texts)


@pytest.mark.parametrize("classes", [1, 2, 4, 6, 7, 40])
def test_codewords_differ(classes):
    assert len({tuple(c) for c in codewords(classes).tolist()}) == max(1, classes)


QUESTION = "A train leaves Lisbon with 40 people. Then Anna walks 12 km to Lisbon and meets 40 friends, how long did it take?"


def test_questions_with_changed_values_are_found(spark):
    changed = QUESTION.replace("Lisbon", "Oslo").replace("Anna", "Peter").replace("12 km", "9 miles").replace("40", "75")
    mixed = changed.replace("75 friends", "76 friends").replace("to Oslo", "to Rome")
    texts = [None, "", "nothing here", f"Before it. {QUESTION.upper()} After it.", f"x y {changed} z", f"x y {mixed} z", QUESTION[:50], QUESTION * 40]
    docs = spark.createDataFrame(list(enumerate(texts)), SCHEMA).withColumn("leaks", F.lit(1))
    items = spark.createDataFrame([(7, QUESTION), (8, None), (9, ""), (10, "two words")], "item_id long, text string")
    for size in (50_000, 1):
        got = {r["doc_id"]: [(x["item_id"], x["changed_values"] > 0) for x in r["leaks"]] for r in find_leaks(docs, items, items_per_pass=size).collect()}
        assert got == {0: [], 1: [], 2: [], 3: [(7, False)], 4: [(7, True)], 5: [], 6: [], 7: [(7, False)]}


def leaks(item, *texts):
    """Per text, how many values of the item were changed in it; None where the item is not found."""
    known = Benchmark([(1, item)])
    return [found[0]["changed_values"] if found else None for found in (known.leaks(t.encode()) for t in texts)]


def test_sentences_of_the_same_pattern_do_not_hide_a_copy():
    changed = QUESTION.replace("Lisbon", "Oslo").replace("40", "75")
    other = " The bus leaves Rome with 30 people."
    longer = changed.replace("Then Anna", "Then of course Anna")
    assert leaks(QUESTION, changed + other, other + changed, other + longer + other * 9, changed + QUESTION + other) == [2, 2, 2, 0]
    assert leaks(QUESTION, changed.replace("to Oslo", "to Bonn") + other, other * 9) == [None, None]


def test_names_that_begin_a_sentence_may_change():
    item = "Anna has 12 apples. Anna gives 5 to Tom. How many does Anna have?"
    assert leaks(item, item, item.replace("Anna", "Maria"), item.replace("Anna", "Maria").replace(". How", ", how")) == [0, 1, 1]
    assert leaks(item, item.replace("Anna has", "Maria has").replace("Anna", "Julia")) == [None]


def test_numbers_with_points_and_commas_are_one_value():
    item = "A pen costs 1.50 euros and a book costs 1.25 euros more, so what do 1,200 pens and 1,500 books cost?"
    changed = item.replace("1.50", "2.50").replace("1.25", "3.75").replace("1,200", "4,300").replace("1,500", "12")
    assert leaks(item, item, changed, changed.replace("12 books", "1,000,000 books")) == [0, 4, 4]
    pairs = "Which line goes through (3,4) and (5,6) and (7,8)?"
    assert leaks(pairs, pairs.replace(",", ", ")) == [0]


def test_short_items_and_long_quotes_are_found():
    short = "Solve 3x + 5 = 20"
    assert leaks(short, short, f"Now {short}, please.", "Now solve 4x + 7 = 31, please.", "In 2019, 2020, 2021 and 5") == [0, 0, 3, None]
    story = " ".join(f"word{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(100))
    words = story.split()
    assert leaks(story, f"x {' '.join(words[40:53])} y", f"x {' '.join(words[40:52])} y {words[52]}") == [0, None]


def test_near_copies_go_without_others_of_their_id(spark):
    # Invented texts of numbered words.
    text = " ".join(f"w{i}" for i in range(90))
    rows = [(5, text + " end"), (5, "something else"), (3, text), (3, "a third one"), (9, text + " more"), (None, text + " last")]
    kept = corpus_pipeline.without_near_copies(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert sorted(map(tuple, kept.collect())) == [(3, "a third one"), (3, text), (5, "something else")]


def test_pipeline_keeps_columns_and_packs_what_is_left(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").withColumns({"score": F.lit(1), "leaks": F.lit("x")})
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs, sf0001)
        if name != "packing":
            assert docs.columns == columns and 0 < docs.count() <= before.count()
    assert docs.select("doc_id").distinct().count() == before.count()


def test_pipeline_takes_an_empty_table(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf0001)
    assert docs.count() == 0
