"""Names of any length are found in texts as a plain search finds them."""

from __future__ import annotations

import os

import regex
from pyspark.sql import functions as F

from tests.conftest import data_dir
from vigil.operators.named_entities import WORD, find_named_entities, find_names
from vigil.plans import notes


def plain_search(texts, names):
    """Every name at every place by comparing word lists, without those inside a longer one."""
    cut = lambda text: tuple(regex.findall(WORD, (text or "").lower()))
    known = {}
    for name, kind in names:
        if cut(name):
            known.setdefault(cut(name), set()).add(kind)
    found = set()
    for key, text in texts:
        words = cut(text)
        spans = [(i, i + n) for i in range(len(words)) for n in {len(k) for k in known} if words[i : i + n] in known and i + n <= len(words)]
        for a, b in spans:
            if not any(c <= a and b <= d and (a, b) != (c, d) for c, d in spans):
                found.add((key, a, " ".join(words[a:b]), tuple(sorted(known[words[a:b]]))))
    return found


def rows(df, key):
    return [(r[key], r["position"], r["name"], tuple(r["entity_types"])) for r in df.collect()]


# Names and texts made up for these tests.
NAMES = [
    ("Ada Vell", "PERSON"), ("ADA  VELL ", "PERSON"), ("Ada Vell Orrin of the Lower Mill Gate", "PERSON"),
    ("Lower Mill", "LOCATION"), ("Lower Mill", "PERSON"), ("Vell Bay", "LOCATION"), ("Saint-Oru", "LOCATION"), (None, "PERSON"), ("", "PERSON"), ("...", "PERSON"),
]
TEXTS = [
    (1, "ada\nvell's pump; (Saint-Oru)"),
    (2, "ADA VELL ORRIN OF THE LOWER MILL GATE and Lower Mill"),
    (3, "Ada Vell Bay"),
    (4, "Adavell, Ada Vellum"),
    (5, None), (6, ""), (7, "Ada"), (8, "Lower " * 3000 + "Mill"),
]


def test_odd_names_and_texts(spark):
    texts, names = spark.createDataFrame(TEXTS, "id int, t string"), spark.createDataFrame(NAMES, "name string, entity_type string")
    found = rows(find_names(texts, "t", ["id"], names), "id")
    assert len(found) == len(set(found)) and set(found) == plain_search(TEXTS, NAMES)
    assert {r[2] for r in found if r[0] == 3} == {"ada vell", "vell bay"}
    assert sorted(r[1:3] for r in found if r[0] == 1) == [(0, "ada vell"), (4, "saint-oru")]
    assert find_names(texts, "t", ["id"], names.limit(0)).count() == 0


def test_types_are_counted_and_a_recogniser_adds_its_own(spark):
    texts, names = spark.createDataFrame(TEXTS, "id int, t string"), spark.createDataFrame(NAMES, "name string, entity_type string")
    crews = lambda batch: batch.map(lambda text: ["CREW"] * text.count(" and "))
    got = {(r[0], r[1]): r[2] for r in find_named_entities(texts.where("id = 2"), "t", ["id"], names, crews).collect()}
    assert got == {(2, "PERSON"): 2, (2, "LOCATION"): 1, (2, "CREW"): 1}


def test_site_reports_name_known_people_and_places(spark):
    base = data_dir("sf0.01")
    found = rows(notes.site_report_names(spark, base), "report_id")
    reports = spark.read.parquet(os.path.join(base, "site_reports.parquet")).dropDuplicates(["report_id"]).select("report_id", "report_text")
    names = spark.read.parquet(os.path.join(base, "known_names.parquet")).select("full_name", "entity_type")
    assert found and set(found) == plain_search(reports.collect(), names.collect())


def test_shift_notes_run(spark):
    found = notes.pii_named_entities(spark, data_dir("odd"))
    assert found.columns == ["note_id", "entity_type", "occurrences"]
    assert found.where(F.col("occurrences") < 1).count() == 0
