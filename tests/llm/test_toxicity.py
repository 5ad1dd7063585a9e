import math
import random

from pyspark.sql import functions as F

from sparkcluster.llm.toxicity import ToxicityModel, features, score_documents, train, without_toxic


def made_up_corpus(n, seed):
    """Invented sentences; some documents hold one offending sentence."""
    rng = random.Random(seed)
    words = [f"{a}{b}{c}" for a in "bdgk" for b in "aeiou" for c in ("n", "rt", "lls")]
    rows = []
    for i in range(n):
        sentences = [" ".join(rng.choice(words) for _ in range(6)) for _ in range(rng.randrange(1, 9))]
        toxic = int(rng.random() < 0.25)
        if toxic:
            sentences[rng.randrange(len(sentences))] += f" {rng.choice(['grobly', 'snarfing', 'snarfed'])} you"
        rows.append((i, ". ".join(sentences) + ".", toxic))
    return rows


def test_held_out_documents_are_told_apart(spark):
    corpus = made_up_corpus(600, 1)
    table = spark.createDataFrame(corpus, "doc_id long, text string, toxic int").withColumn("score", F.lit("clash"))
    labels = table.select("doc_id", "toxic").where("doc_id < 400")
    odd = spark.createDataFrame([(None, 1), (7, None), (3, 0)], "doc_id long, toxic int")
    model = train(table, labels.union(odd))
    for r in score_documents(table.where("doc_id >= 400"), model).collect():
        _, text, toxic = corpus[r.doc_id]
        assert (r.score >= 0.3) == bool(toxic)
        if toxic:
            assert "you" in text[r.worst_start : r.worst_end]
    kept = without_toxic(table, model)
    assert kept.columns == table.columns
    assert kept.where("doc_id >= 400").count() == sum(1 - t for i, _, t in corpus if i >= 400)


def test_document_score_is_the_noisy_or_of_its_sentences():
    model = ToxicityModel({"bad": 0.4, "wors*": 1.1}, 0.01)
    text = "A bad thing. Good. Worse, worst!\nbad"
    clean = math.exp(-0.01)
    for sentence in ("a bad thing", "good", "worse, worst", "bad"):
        clean *= math.exp(-sum(model.weights.get(w, 0) for w in features(sentence)))
    score, start, end, worst = model.score(text)
    assert math.isclose(score, 1 - clean)
    assert text[start:end] == " Worse, worst"
    assert math.isclose(worst, 1 - math.exp(-2.2))


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (1, None), (None, ""), (2, "x " * 300_000)], "doc_id long, text string")
    assert [r.score for r in score_documents(docs, ToxicityModel({"y": 1.0}, 0.0)).collect()] == [0.0] * 4
    untrained = train(docs.limit(0), spark.createDataFrame([], "doc_id long, toxic int"))
    assert without_toxic(docs, untrained).count() == 4
    assert without_toxic(docs.limit(0), untrained).count() == 0
