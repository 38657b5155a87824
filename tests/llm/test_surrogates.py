"""Stand-ins for personal data. All names, numbers and secrets here are made up for the tests."""

import re

from pyspark.sql import functions as F

from domainsignals.llm import surrogates
from domainsignals.llm.surrogates import pseudonymize

TEXTS = [
    "Call Mrs Anna Smith at +1 (017) 555-7713 or +10175557713.", "Mr John Smith, john.smith@mail.example.com or JOHN.SMITH@mail.example.com",
    "4111 1111 1111 1111 is 4111111111111111 from 97.51.17.173.", None, "", "Version 1.2.3 of 1999-2001, 42 pages", "4111111111111111",
    'token = "24be64439e3e49cf46b2d7c90f3602a3d0b907ff"', "госпожа Анна Петрова"]


def replaced(spark, texts, key="k"):
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, kind string")
    return {r.doc_id: r.text for r in pseudonymize(docs, key).collect()}


def test_forms_and_coreference(spark):
    found = replaced(spark, TEXTS)
    phone = re.fullmatch(r"Call Mrs (\w+ \w+) at (\+\d \(\d{3}\) \d{3}-\d{4}) or (\+\d{11})\.", found[0])
    assert re.sub(r"\D", "", phone[2]) == phone[3][1:] and phone[1].split()[0] in surrogates.GIVEN_NAMES["latin", "f"]
    mail = re.fullmatch(r"Mr (\w+) \w+, (\S+@\S+) or (\S+@\S+)", found[1])
    assert mail[2] == mail[3] and mail[1] in surrogates.GIVEN_NAMES["latin", "m"]
    card = re.fullmatch(r"((?:\d{4} ){3}\d{4}) is (\d{16}) from 2[45]\d(?:\.\d{1,3}){3}\.", found[2])
    assert card[1].replace(" ", "") == card[2] == found[6]
    assert [found[k] for k in (3, 4, 5)] == [None, "", TEXTS[5]]
    assert re.fullmatch(r'token = "[0-9a-f]{40}"', found[7]) and found[7] != TEXTS[7]
    assert re.fullmatch(r"госпожа [А-Я][а-я]+ [А-Я][а-я]+", found[8])
    assert replaced(spark, TEXTS) == found != replaced(spark, TEXTS, "other key")
    assert replaced(spark, [None]) == {0: None}


def test_collisions_draw_again(spark, monkeypatch):
    # A tiny range of stand-ins, so that many collide at first.
    monkeypatch.setattr(surrogates, "_stand_in", lambda kind, entity, gender, seed: F.pmod(F.xxhash64(seed), F.lit(60)).cast("string"))
    entities = spark.range(40).select(F.lit("card").alias("kind"), (F.col("id") + 50).cast("string").alias("entity"), F.lit("m").alias("gender"))
    table = surrogates.stand_ins(entities.where("entity < 80"), "k").collect()
    assert len({r.stand_in for r in table}) == len(table) == 30
    assert not {r.stand_in for r in table} & {r.entity for r in table}
