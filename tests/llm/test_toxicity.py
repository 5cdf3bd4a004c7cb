import itertools
import os
import random

from tabspark.llm.toxicity import LexiconAutomaton, document_toxicity, drop_toxic, find_terms, learn_lexicon


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_automaton_equals_edit_distance_to_every_term():
    terms = ["abcab", "abcba", "abc", "bbbbbb", "ca"]
    automaton = LexiconAutomaton(terms)
    for n in range(7):
        for word in map("".join, itertools.product("abc", repeat=n)):
            near = [(distance(word, t), t) for t in terms]
            near = min((d, t) for d, t in [*near, (9, "")] if d == 0 or d == 1 and len(t) >= 5 or d == 9)
            assert automaton.match(word) == (None if near[0] == 9 else (near[1], near[0] == 1)), word


def test_context_tells_quotation():
    automaton = LexiconAutomaton(["rascal"])
    assert find_terms('They wrote "you rascal!" to us. A rascl, he.', automaton) == {("rascal", False, True), ("rascal", True, False)}
    assert find_terms(None, automaton) == find_terms("", automaton) == set()


def made_up_corpus(n):
    """Invented documents; toxic ones hold one of three invented insults, clean ones never do."""
    rng = random.Random(2)
    words = [f"{a}{b}{c}" for a in "bdfg" for b in "aeio" for c in ("n", "r", "lt", "mp")]
    rows = []
    for i in range(n):
        text = rng.choices(words, k=rng.randint(5, 40))
        toxic = int(i % 4 == 0)
        if toxic:
            text.insert(rng.randrange(len(text)), rng.choice(["zwockel", "quarbix", "Vrunt"]))
        rows.append((i, " ".join(text), toxic))
    return rows


def test_learns_terms_and_filters(spark):
    rows = made_up_corpus(600)
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, x) for i, _, x in rows if i < 400] + [(401, None), (None, 1), (9999, 1)], "doc_id long, toxic int")
    lexicon = learn_lexicon(docs, labels)
    assert lexicon.terms() == ["quarbix", "vrunt", "zwockel"]
    assert sorted(r.doc_id for r in drop_toxic(docs, lexicon).collect()) == [i for i, _, x in rows if not x]
    odd = spark.createDataFrame([(1, None, 3), (2, "", 3), (3, "a zwokkel", 3), (4, "ban " * 90000, 3), (4, "ban", 3)], "doc_id long, text string, score int")
    assert sorted(r.doc_id for r in drop_toxic(odd, lexicon).collect()) == [1, 2, 4, 4]
    nothing = learn_lexicon(docs, labels.limit(0))
    assert nothing.terms() == [] and drop_toxic(docs, nothing).count() == len(rows)


def test_terms_that_clean_documents_quote_are_learned(spark):
    # Invented documents: every fifth clean one quotes an invented insult.
    rows = [(i, text if toxic or i % 5 else f'{text} they wrote "you zwockel" to us', toxic) for i, text, toxic in made_up_corpus(600)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    lexicon = learn_lexicon(docs, spark.createDataFrame([(i, x) for i, _, x in rows if i < 400], "doc_id long, toxic int"))
    assert lexicon.terms() == ["quarbix", "vrunt", "zwockel"]
    assert sorted(r.doc_id for r in drop_toxic(docs, lexicon).collect()) == [i for i, _, x in rows if not x]


def test_held_out_documents_are_told_apart(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    scored = document_toxicity(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out").collect()
    toxic = [r for r in scored if r.toxic]
    clean = [r for r in scored if r.toxic == 0]
    caught = sum(r.predicted for r in toxic)
    assert caught >= 0.9 * len(toxic)
    assert caught >= 0.95 * sum(r.predicted for r in [*toxic, *clean])
