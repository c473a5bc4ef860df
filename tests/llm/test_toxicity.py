"""Toxicity scores on made-up texts whose insults are invented words, and on held-out labels."""

import os
import random

import pyarrow as pa

from airgrid.llm.toxicity import document_toxicity, score_toxicity, train

INSULTS = ["grobblewart", "snizzlefink", "mudglorper"]


def misspelt(rng, word):
    at = rng.randrange(2, len(word) - 2)
    return word[:at] + rng.choice("aeiou") + word[at + rng.randint(0, 1):]


def test_misspelt_insults_are_found_in_long_texts(spark):
    rng = random.Random(3)
    syllables = ["ta", "re", "mo", "li", "sun", "der", "ka", "ve", "no", "pi"]
    prose = lambda n: ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n)]

    def text(toxic, spell=lambda word: word):
        words = prose(rng.randint(20, 300))
        for _ in range(toxic * max(1, len(words) // 60)):
            words.insert(rng.randrange(len(words)), spell(rng.choice(INSULTS)))
        return " ".join(words)

    labelled = spark.createDataFrame(
        [(text(k % 4 == 0), int(k % 4 == 0)) for k in range(1200)] + [(None, 0), ("", 0), ("?", None)],
        "text string, label int")
    model = train(labelled)
    new = [(k, text(k % 2, lambda w: misspelt(rng, w)), k % 2, "old") for k in range(300)]
    docs = spark.createDataFrame([*new, (900, None, 0, "old"), (901, " ", 0, "old")],
                                 "doc_id long, text string, toxic int, score string")
    scores = score_toxicity(docs, model).collect()
    assert len(scores) == 302
    assert sum((r["score"] >= 0.5) == r["toxic"] for r in scores) > 270
    assert score_toxicity(docs.limit(0), model).count() == 0


def test_one_kind_of_label_gives_its_share(spark):
    model = train(spark.createDataFrame([("a b", 0), ("c", 0)], "text string, label int"))
    assert 0 < model.score(pa.array(["a", ""]))[0] < 0.5
    none = train(spark.createDataFrame([], "text string, label int"))
    assert none.score(pa.array(["a"]))[0] == 0.5


def test_held_out_labels(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored = document_toxicity(spark, root)
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "toxic").where("toxic is not null")
    judged = scored.where("held_out").join(labels, "doc_id").collect()
    clean = [r["score"] for r in judged if not r["toxic"]]
    toxic = [r["score"] for r in judged if r["toxic"]]
    above = sum(a > b for a in toxic for b in clean) / (len(toxic) * len(clean))
    assert above > 0.85
    assert sum(s >= 0.5 for s in clean) <= 0.05 * len(clean)
