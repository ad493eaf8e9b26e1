from hypothesis import given, settings
from hypothesis import strategies as st

from cellarml.llm.decontamination import LeakFinder, benchmark_leaks, edit_match, plain, without_leaks, word_edges

QUESTION = "Which river flows through the old town, and how many stone bridges cross it before it reaches the sea?"


def closest(pattern, text):
    """(distance, first end) by the full table."""
    row = list(range(len(pattern) + 1))
    best = len(pattern), 0
    for end, char in enumerate(text, 1):
        before, row = row, [0]
        for i, own in enumerate(pattern, 1):
            row.append(min(before[i] + 1, row[-1] + 1, before[i - 1] + (own != char)))
        if row[-1] < best[0]:
            best = row[-1], end
    return best


@settings(max_examples=300, deadline=None)
@given(st.text("abc ", min_size=1, max_size=90), st.text("abc ", max_size=120))
def test_bit_parallel_distance_equals_the_full_table(pattern, text):
    assert edit_match(pattern, text) == closest(pattern, text)


WORDS = st.lists(st.sampled_from(["art", "party", "the", "cat's", "a", "sea", "see", "well-known", "\u6f22\u5b57", "(yes)", "\u201csea\u201d", "a\xa0b"]), min_size=1, max_size=14)


@settings(max_examples=300, deadline=None)
@given(st.lists(WORDS.map(" ".join), min_size=1, max_size=4, unique_by=plain), WORDS.map("  ".join), st.sampled_from([0.06, 0.15]))
def test_search_equals_comparing_all_runs_of_words(items, text, rate):
    begins, ends = word_edges(text)
    want = {}
    for number, item in enumerate(map(plain, items)):
        best = min(distance_between(item, plain(text)[b:e]) for b in begins for e in ends if b < e)
        if best <= int(len(item) * rate):
            want[number] = best
    assert {leak["item_id"]: leak["distance"] for leak in LeakFinder(list(enumerate(items)), rate).find(text)} == want


def distance_between(a, b):
    row = list(range(len(b) + 1))
    for i, own in enumerate(a, 1):
        before, row = row, [i]
        for j, other in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (own != other)))
    return row[-1]


def test_short_items_are_not_found_inside_words():
    finder = LeakFinder([(1, "art"), (2, "Yes."), (3, "\u6f22\u5b57")])
    assert finder.find("The party was yesterday.") == []
    assert [leak["item_id"] for leak in finder.find('State of the "art"? (yes) \u5927\u6f22\u5b57\u5178')] == [1, 2, 3]


def test_edited_items_are_found_and_others_left_alone(spark):
    items = spark.createDataFrame([(1, QUESTION), (2, "Name the capital of the province that borders three lakes."), (3, None), (4, ""),
                                   (1, QUESTION)], "item_id long, text string")
    edited = QUESTION.replace("old town", "old  Town").replace("bridges", "bridge").replace("river", "rivers")
    rows = [(10, f"Before. {QUESTION} After."), (11, f"x {edited}"), (12, edited[:60]), (13, "nothing of the kind"), (14, None), (15, ""),
            (16, "lorem ipsum " * 40_000 + edited)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"leak": docs_lit(), "item_id": docs_lit()})
    found = {(r.doc_id, r.item_id): r for r in benchmark_leaks(docs, items).collect()}
    assert set(found) == {(10, 1), (11, 1), (16, 1)}
    assert found[10, 1].distance == 0 and found[10, 1].passage == plain(QUESTION)
    assert found[11, 1].distance == 2 and found[11, 1].passage == plain(edited)
    kept = without_leaks(docs, items)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {12, 13, 14, 15}


def docs_lit():
    from pyspark.sql import functions as F

    return F.lit("taken")


def test_empty_tables(odd_docs, no_docs, spark):
    items = spark.createDataFrame([(1, QUESTION)], "item_id long, text string")
    assert benchmark_leaks(odd_docs, items.where("false")).count() == 0
    assert without_leaks(odd_docs, items.where("false")).count() == odd_docs.count()
    assert benchmark_leaks(no_docs, items).count() == without_leaks(no_docs, items).count() == 0
    assert without_leaks(odd_docs, items).count() == odd_docs.count()
