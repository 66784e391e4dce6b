"""Language, personal data and token files over small made-up rows."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from demandkit.llm.language_id import UNKNOWN, identify_languages, learn_languages
from demandkit.llm.personal_data import personal_data
from demandkit.llm.token_files import read_document, read_token_files, write_token_files
from tests.llm import plain


def test_language_accuracy_on_held_out_texts(spark):
    """Two made-up languages that differ in their letters; the labels of the tested half are never seen."""
    rng = random.Random(1)
    letters = {"aa": "abcdefgh ", "bb": "eghijklm "}
    rows = [(i, "".join(rng.choices(letters[lang], k=rng.randint(40, 900))), lang)
            for i in range(240) for lang in [("aa", "bb")[i % 2]]]
    rows += [(900, None, "aa"), (901, "123 !?", "bb"), (902, "", "aa"), (903, "½ ² ① Ⅷ", "bb")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("score", F.lit("clash"))
    network = learn_languages(docs.where("doc_id < 120"))
    found = {r.doc_id: r for r in identify_languages(docs, network).collect()}
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found.values())
    assert all(found[i].lang_pred == UNKNOWN for i in (900, 901, 902, 903))
    assert sum(found[i].lang_pred == found[i].lang for i in range(120, 240)) >= 114
    assert identify_languages(docs, learn_languages(docs.where("false"))).where("lang_pred = 'und'").count() == len(rows)


#: Made-up personal data; no address, number or card belongs to anyone.
MADE_UP = [
    "a.b@c.de and x_y@d.example.com_z@e.org 1.2.3.4.5 999.1.1.1 010.020.030.040",
    "pay 4111 1111 1111 1111 or 4111-1111-1111-1112, call +1 (555) 010-9999 or +12 34",
    "+++1 555 0100 999 @@ a@b 4111111111111111 4111111111111111x@y.z",
    "é 1@2.3 ü +49 (0) 30 1234-567. ", "", None, "no data here", "9" * 30_000, "a" * 30_000 + "@", "1.1.1.1" * 50,
]


def test_base_patterns(spark):
    docs = spark.createDataFrame(list(enumerate(MADE_UP)), "doc_id long, text string").withColumn("name", F.lit("clash"))
    found = {i: [] for i in range(len(MADE_UP))}
    for r in personal_data(docs).where("NOT by_context").collect():
        assert MADE_UP[r.doc_id][r.start:r.stop] == r.value
        found[r.doc_id].append((r.start, r.stop, r.kind))
    assert {i: sorted(s) for i, s in found.items()} == {
        i: sorted((a, b, kind) for a, _, b, kind in plain.base_spans(t)) for i, t in enumerate(MADE_UP)}
    assert personal_data(docs.where("false")).count() == 0


def test_contexts_reveal_other_notations(spark):
    """Made-up contacts: the words beside complete numbers give away one without a country code."""
    rows = [(i, f"please phone +1 555 010 {1000 + i} today") for i in range(12)]
    rows += [(20, "please phone 555 010 7777 today"), (21, "the total is 555 010 7777 grams"[:12] + " 123 456 789 grams")]
    found = personal_data(spark.createDataFrame(rows, "doc_id long, text string")).where("by_context").collect()
    assert [(r.doc_id, r.kind, r.value) for r in found] == [(20, "phone", "555 010 7777")]


def test_contexts_find_planted_notations(spark):
    """Made-up contacts: a fifth of the addresses and a quarter of the phone numbers are in notations without a pattern.

    Addresses follow one word each; most of the odd numbers stand between words that others introduce one after another.
    Numbers after a common word stay out, though some phone numbers follow it too.
    """
    rows, planted = [], set()
    for i in range(100):
        value = f"user{i} (at) host{i}" if i % 5 == 0 else f"user{i}@host{i}.example"
        rows.append(f"{'mailto' if i % 2 else 'write'} {value} please")
        planted |= {(len(rows) - 1, value)} if i % 5 == 0 else set()
    for i in range(120):
        value = f"555 01{i:03} 44" if i % 4 == 0 else f"+1 555 01{i:03} 44"
        rows.append(f"{('dial', 'ring', 'text')[i // 40]} {value} {('today', 'tonight', 'soon')[(i + 20) // 40 % 3]}")
        planted |= {(len(rows) - 1, value)} if i % 4 == 0 else set()
    rows += [f"there is +1 555 02{i:03} 99" for i in range(10)] + [f"there is {70_000_000 + 977 * i}" for i in range(300)]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = {(r.doc_id, r.value) for r in personal_data(docs).where("by_context").collect()}
    assert found <= planted and len(found) >= 0.9 * len(planted)


def test_token_files_round_trip(spark, scratch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = random.Random(2)
    odd = ["", None, " a  b ", "x\n y\t\tz", "it's, ok. I'll... go!", "<|endoftext|> inside", "nul\0 byte", "é ü 日本 語, 😀.", " lead", "trail "]
    texts = odd + [" ".join(rng.choices(["word", "Word,", "don't", "42", "naïve.", "-", "a.b"], k=rng.randint(1, 300))) for _ in range(60)]
    rows = list(zip(rng.sample(range(500), len(texts)), texts))
    folder = f"{scratch}/tokens"
    os.makedirs(folder)
    shards = write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), folder, path, 2)
    found = {r.doc_id: (r.start, r.n_tokens, r.crc) for r in read_token_files(shards).withColumn("crc", F.crc32("ids")).collect()}
    assert found == plain.token_ids(dict(rows), Tokenizer.from_file(path), 2)
    shard = shards.first()
    first = min(i for i, _ in rows)
    assert len(read_document(shard.path, bytes(shard.dictionary), first)) == found[first][1]
    assert read_document(shard.path, bytes(shard.dictionary), 10_000) is None
    with pytest.raises(ValueError, match="another dictionary"):
        read_document(shard.path, b"other", first)
    assert np.array([n for _, n, _ in found.values()]).sum() == shards.agg(F.sum("ids")).first()[0]
