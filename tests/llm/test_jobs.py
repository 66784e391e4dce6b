"""Columns that the jobs derive from their operators' results, over a small made-up folder of tables."""

import hashlib
import re
import zlib
from collections import Counter

import pytest

from demandkit.llm import jobs
from tests.llm import plain

#: Made-up texts; no address, number or card belongs to anyone.
TEXTS = ["mail a.b@c.example or x@y.example now", "from 10.0.0.1 to 10.0.0.2", "card 4111 1111 1111 1111", "call +1 (555) 010-9999",
         None, "", " \n", "same  text here", "same text\there", "sametexthere", "12 34 ½", "é ü plain words only"] * 3


@pytest.fixture(scope="module")
def docs():
    return {i: text for i, text in enumerate(TEXTS)}


@pytest.fixture(scope="module")
def root(spark, scratch, docs):
    rows = [(i, text, ("en", "fr", None)[i % 3], f"s{i % 4}" if i % 5 else None, "x") for i, text in docs.items()]
    folder = f"{scratch}/corpus"
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, kept string").write.parquet(f"{folder}/documents.parquet")
    return folder


def test_exact_duplicates_carry_the_digest_of_the_compared_text(spark, root, docs):
    found = {r.doc_id: (r.keep_id, r.group_size, r.text_sha256) for r in jobs.exact_duplicate_documents(spark, root).collect()}
    assert found == plain.exact_duplicates(docs)


def test_personal_data_report_counts_and_lists_spans(spark, root, docs):
    rows = {r.doc_id: r for r in jobs.personal_data_report(spark, root).collect()}
    assert rows.keys() == docs.keys()
    for i, text in docs.items():
        spans = plain.base_spans(text)
        counts = Counter(kind for *_, kind in spans)
        assert [rows[i][f"n_{kind}"] for kind in plain.BASE] == [counts[kind] for kind in plain.BASE]
        listed = ",".join(f"{kind}:{start}:{stop}" for start, _, stop, kind in spans)
        assert rows[i].base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert set(filter(None, listed.split(","))) <= set(rows[i].spans.split(","))


def test_source_mix_takes_whole_copies(spark, root, docs):
    rows = jobs.source_mix(spark, root).collect()
    sizes = {i: len(plain.WORD.findall(text or "")) for i, text in docs.items()}
    totals = Counter()
    for r in rows:
        totals[r.source] += sizes[r.doc_id]
    wanted = plain.targets(totals, (3, 1, 2), 1.5, 2)
    for r in rows:
        assert (r["size"], r.source_size, r.target) == (sizes[r.doc_id], totals[r.source], pytest.approx(wanted[r.source]))
        assert r.taken in {0, r["size"], 2 * r["size"]}
    assert len(rows) == len(docs)


def test_languages_are_learnt_without_the_held_out_documents(spark, root, docs):
    rows = jobs.document_languages(spark, root).collect()
    assert {r.doc_id: r.held_out for r in rows} == {i: zlib.crc32(str(i).encode()) % 3 == 1 for i in docs}
    letter = {i: bool(re.search("[a-zéü]", text or "")) for i, text in docs.items()}
    assert all((r.lang_pred == "und") == (not letter[r.doc_id]) and 0 <= r.score <= 1 for r in rows)
