from hypothesis import given, settings
from hypothesis import strategies as st

from lakeshore.llm.decontamination import (LITERAL, NAME, NUMBER, UNIT, drop_contaminated,
                                           find_contaminated, template)
from tests.llm.helpers import documents, sample

QUESTION = ("A farmer named Anna sells 12 kg of apples to Peter and keeps 30 apples in a basket. "
            "How many apples does Anna have if Peter returns 12 of them?")
REWORDED = ("A farmer named Maria sells 45 kg of apples to Hugo and keeps 71 apples in a basket. "
            "How many apples does Maria have if Hugo returns 45 of them?")
MIXED_UP = ("A farmer named Maria sells 45 kg of apples to Hugo and keeps 71 apples in a basket. "
            "How many apples does Hugo have if Carla returns 83 of them?")


def items(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")


def test_template_kinds():
    words, _, kind = template("Today Anna walked 3.5 km. Then é rested")
    assert kind.tolist() == [LITERAL, NAME, LITERAL, NUMBER, UNIT, LITERAL, LITERAL, LITERAL]
    # A capital inside a sentence makes a name, so only the values are equal.
    assert (template("ÉCOLE été")[1] == template("école Été")[1]).all()
    assert len(words) == 8


def test_finds_copies_and_new_parameters_but_not_mixed_up_ones(spark):
    docs = documents(spark, [
        f"Some words before. {QUESTION} And after.", f"Intro text. {REWORDED}", MIXED_UP,
        "A farmer named Anna sells honey.", None, "", (None, QUESTION)])
    found = {(r.doc_id, r.item_id): r.changed
             for r in find_contaminated(docs, items(spark, [QUESTION, None, "", "too short"]))
             .collect()}
    assert found == {(0, 0): False, (1, 0): True}


def test_two_copies_in_one_text_and_short_items(spark):
    docs = documents(spark, [f"{REWORDED} {QUESTION}", "Tell me. What is the capital of Peru"])
    found = find_contaminated(docs, items(spark, [QUESTION, "What is the capital of Peru"]))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(0, 0), (1, 1)}


def test_matches_verbatim_search_on_documents(spark):
    docs, benchmark = sample(spark), sample(spark, "benchmark")
    wanted = {(d.doc_id, b.item_id) for d in docs.collect() for b in benchmark.collect()
              if b.text in d.text}
    found = {(r.doc_id, r.item_id) for r in find_contaminated(docs, benchmark).collect()}
    assert wanted and wanted == found


def test_clean_documents_stay(spark):
    docs = documents(spark, [QUESTION, "clean", None, (None, QUESTION), (1, "clean")])
    docs = docs.withColumn("found_id", docs["lang"]).withColumn("share", docs["lang"])
    kept = drop_contaminated(docs, items(spark, [QUESTION]))
    assert kept.columns == docs.columns
    assert sorted((r.doc_id is None, r.doc_id) for r in kept.collect()) == [
        (False, 1), (False, 1), (False, 2), (True, None)]
    assert drop_contaminated(docs, items(spark, ["x"]).limit(0)).count() == 5
    assert drop_contaminated(docs.limit(0), items(spark, [QUESTION])).count() == 0


def found_ids(spark, texts, questions):
    found = find_contaminated(documents(spark, texts), items(spark, questions)).collect()
    return {(r.doc_id, r.item_id) for r in found}


def test_names_that_open_sentences(spark):
    tom = ("Tom has 5 apples. Mary gives him 3 more. Mary then eats 2. "
           "How many apples does Tom have?")
    renamed = tom.replace("Tom", "Hugo").replace("Mary", "Carla")
    texts = [renamed, "Quiz (What is the capital of Peru)", "Lima is the capital of Peru",
             "Today (Bears sleep all through winter)"]
    questions = [tom, "What is the capital of Peru", "Bears sleep all through winter"]
    assert found_ids(spark, texts, questions) == {(0, 0), (1, 1), (3, 2)}


def test_one_changed_repeat_and_values_that_become_equal(spark):
    fruit = "Anna buys 3 apples and 5 pears at the market. How many pieces of fruit does she have?"
    baker = "A baker fills 12 trays and then sells 12 of them before noon"
    texts = [fruit.replace("3", "2").replace("5", "2"), baker.replace("12 of", "9 of"),
             QUESTION.replace("returns 12", "returns 8")]
    assert found_ids(spark, texts, [fruit, baker, QUESTION]) == {(0, 0), (1, 1), (2, 2)}


def test_exact_copies_of_numbers_and_names(spark):
    questions = ["Compute 12 * 34 + 56 - 78", "What comes next: 2, 4, 8, 16, 32, 64, 128?",
                 "Who is oldest: Anna 31, Peter 45, Maria 27, Hugo 52 or Carla 38?"]
    texts = [f"Some words before. {q} And after." for q in questions]
    texts += ["Compute 11 * 35 + 57 - 79", "What comes next: 3, 9, 27, 81, 243, 729, 2187?"]
    assert found_ids(spark, texts, questions) == {(0, 0), (1, 1), (2, 2)}


def test_long_passages_of_long_items(spark):
    words = [f"w{chr(97 + n // 26)}{chr(97 + n % 26)}" for n in range(400)]
    texts = [" ".join(words[100:280]), " ".join(words[100:149]), " ".join(words[100:150])]
    assert found_ids(spark, texts, [" ".join(words)]) == {(0, 0), (2, 0)}


def test_short_items_as_whole_sentences(spark):
    texts = ["First. Define photosynthesis briefly. Then rest.", "Define Photosynthesis briefly",
             "They define photosynthesis briefly and well.", "1. What now?\n2. Why\n", "Why not"]
    questions = ["Define photosynthesis briefly.", "Why?", "?"]
    assert found_ids(spark, texts, questions) == {(0, 0), (1, 0), (3, 1)}


def test_names_of_every_alphabet_and_numbers_as_words(spark):
    story = "Tom has 5 apples. Mary gives him 3 more. Mary then eats 2. How many apples does Tom have?"
    names = [("Łukasz", "Žofia"), ("Šárka", "Đuro"), ("Иван", "Ольга"), ("Ẩn", "Ếch"), ("Ωμέγα", "Άννα")]
    texts = [story.replace("Tom", a).replace("Mary", b) for a, b in names]
    texts.append(story.replace("5", "seven").replace("3", "eleven").replace("2", "four"))
    assert found_ids(spark, texts, [story]) == {(i, 0) for i in range(len(texts))}


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="aÀàŁłЖжẤấΩωßİıA 𞤀𞤢李", max_size=20))
def test_words_ignore_case_like_python(text):
    folded = "".join(low if len(low := c.lower()) == 1 and len(low.encode()) == len(c.encode()) else c
                     for c in text)
    assert template(text)[1].tolist() == template(folded)[1].tolist()
