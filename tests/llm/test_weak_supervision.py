"""Labelers of personal data are weighed by their agreement, and the classifier goes beyond them. All data is made up for these tests."""

import random
from collections import Counter

from pyspark.sql import functions as F

from martpulse.llm import pii


def test_estimation_beats_a_vote_of_the_labelers():
    """One labeler is nearly always right, and outvoted by two weaker ones at times."""
    rng = random.Random(4)
    cells, personal = Counter(), Counter()
    for _ in range(20000):
        truth = rng.random() < 0.3
        votes = [2 if rng.random() < 0.1 else int(truth == (rng.random() < right)) for right in (0.7, 0.97, 0.7)]
        cell = ("number", votes[0] * 9 + votes[1] * 3 + votes[2])
        cells[cell] += 1
        personal[cell] += truth
    found = pii.estimate(cells)
    assert all(abs(found[c] - personal[c] / n) < 0.12 for c, n in cells.items() if n > 100)
    right = sum(personal[c] if found[c] > 0.5 else n - personal[c] for c, n in cells.items())
    said = lambda c: [v for v in (c[1] // 9, c[1] // 3 % 3, c[1] % 3) if v < 2]
    voted = sum(personal[c] if 2 * sum(said(c)) > len(said(c)) else n - personal[c] for c, n in cells.items())
    assert right > voted + 1000


def test_classifier_decides_where_no_labeler_does(spark):
    """'ring' and 'bolt' are in no list; they are learned from texts that hold a listed word too."""
    rng = random.Random(9)
    own = lambda: rng.choice([f"{rng.randrange(200, 999)}-555-0100", f"({rng.randrange(200, 999)}) 555-0100"])
    part = lambda: f"{rng.randrange(100, 300)}-555-0100"
    texts = [rng.choice([f"Phone us, ring {own()} now", f"Phone {own()} now", f"order a bolt {part()} here", f"part no. {part()} here"]) for _ in range(400)]
    learned = pii.learn(spark.createDataFrame([(t,) for t in texts], "text string"))
    tried = ["so ring 212-555-0100 soon", "a bolt 212-555-0100 fits", "+1 212 555 0100", None, "ring", "ring 212-555-0100, a@b.org"]
    rows = spark.createDataFrame([(k, t) for k, t in enumerate([*tried, tried[0]])], "doc_id int, text string")
    found = {r["doc_id"]: [s["kind"] for s in r["spans"]] for r in pii.personal_data(rows, learned, ["doc_id"]).select("row.doc_id", "spans").collect()}
    assert found == {0: ["local_phone"], 1: [], 2: ["phone"], 3: [], 4: [], 5: ["email", "local_phone"], 6: ["local_phone"]}


def test_names_and_spelled_addresses(spark):
    texts = ["Dear Anna Smith, thanks", "so said Mr. John B. Miller and left", "write to jo.doe (at) example (dot) org today", "it was The The again", "I saw The House there"]
    kinds = pii.candidates(spark.createDataFrame([(t,) for t in texts], "text string"), ["text"]).select("row.text", F.explode("spans").alias("s"))
    found = {(r["text"][r["s"]["start"]:r["s"]["end"]], r["s"]["kind"]) for r in kinds.collect()}
    assert found == {("Anna Smith", "name"), ("John B. Miller", "name"), ("jo.doe (at) example (dot) org", "spelled_email"), ("The The", "name"), ("The House", "name")}
