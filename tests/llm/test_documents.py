"""Operators on documents against plain versions over small made-up rows."""

import random
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import drop_near_duplicates
from demandkit.llm import near_dedup
from demandkit.llm.exact_dedup import exact_duplicates, normalised
from demandkit.llm.mixing import cyclic_weights, mix_sources, source_targets, word_count
from demandkit.llm.near_dedup import REGISTERS, band_rows, near_duplicates
from demandkit.llm.packing import pack, pack_documents
from demandkit.llm.storage import salted_join, saved
from tests.llm import plain


def words(rng, n):
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: a crowd of near copies, a chain of edits, equal texts, short, empty and null ones."""
    rng = random.Random(3)
    base = words(rng, 150)
    out = [" ".join(base)]
    for _ in range(60):
        copy = list(base)
        for _ in range(rng.randint(1, 4)):
            copy[rng.randrange(150)] = "edited" + str(rng.random())[2:8]
        out.append(" ".join(copy))
    chain = words(rng, 200)
    for i in range(6):
        chain = [*chain[:i * 20], f"step{i}", *chain[i * 20 + 1:]]
        out.append("\n".join(chain))
    out += [" ".join(words(rng, rng.randint(5, 80))) for _ in range(40)]
    out += ["One two  three.", "ONE two\tthree.", "one two three", "", None, " \n ", "x" * 50_000, "a b c d e"] * 2
    out.append(" ".join(words(rng, 30_000)))
    ids = rng.sample(range(10_000), len(out))
    return dict(zip(ids, out))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", "x", 0) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, bands string, kept int")


def test_near_duplicates_match_all_pairs(docs, texts):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()}
    assert found == plain.near_duplicates(texts)


def test_near_duplicates_at_another_threshold(spark, docs, texts):
    """Two changed words in a made-up text of 100 leave a similarity of 86 / 106, between 0.80 and 0.85."""
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, 80).collect()}
    assert found == plain.near_duplicates(texts, 80)
    base = words(random.Random(5), 100)
    copy = [*base[:30], "changed", *base[31:60], "changed", *base[61:]]
    pair = spark.createDataFrame([(1, " ".join(base)), (2, " ".join(copy))], "doc_id long, text string")
    assert near_duplicates(pair, 85).where("kept").count() == 2
    assert [r.doc_id for r in drop_near_duplicates(spark, pair, "").collect()] == [1]


def test_bands_miss_few_pairs_at_the_threshold():
    for percent in (70, 80, 85, 95):
        rows = band_rows(percent)
        assert (1 - (percent / 100) ** rows) ** (REGISTERS // rows) <= 1e-4


def test_exact_duplicates(docs, texts):
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_duplicates(docs).collect()}
    assert found == {i: (k, n, k == i) for i, (k, n, _) in plain.exact_duplicates(texts).items()}


def test_normalised_deletes_only_ascii_white_space(spark):
    row = spark.createDataFrame([("a b\t\n\v\f\rc d",)], "text string").select(normalised(_text()))
    assert row.first()[0] == "abc d"


def _text():
    from pyspark.sql import functions as F

    return F.col("text")


def test_mix_meets_targets(docs, texts):
    sizes = docs.select("doc_id", "source", word_count(_text()).alias("size"))
    targets = source_targets(sizes, cyclic_weights(sizes, (3.0, 1.0, 2.0)), 1.5, 2.0)
    rows = mix_sources(sizes, targets).collect()
    size = {i: len(plain.WORD.findall(t or "")) for i, t in texts.items()}
    source = {r.doc_id: r.source for r in rows}
    totals = Counter()
    for i, n in size.items():
        totals[source[i]] += n
    wanted = plain.targets(totals, (3, 1, 2), 1.5, 2)
    taken, largest = Counter(), defaultdict(int)
    for r in rows:
        assert r["size"] == size[r.doc_id] and 0 <= r.copies <= 2
        assert r.target == pytest.approx(wanted[r.source])
        taken[r.source] += r.copies * r["size"]
        largest[r.source] = max(largest[r.source], r["size"])
    assert len(rows) == len(texts)
    assert all(abs(taken[s] - wanted[s]) <= largest[s] / 2 + 1e-6 for s in wanted)
    assert {(r.doc_id, r.copies) for r in mix_sources(sizes, targets).collect()} == {(r.doc_id, r.copies) for r in rows}


def test_packing_places_every_word_once(docs, texts):
    sizes = docs.select("doc_id", word_count(_text()).alias("size"))
    cover, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(sizes, permitted=(64, 256, 1024), block=40).collect():
        cover[r.doc_id].append((r.piece_start, r.piece_size))
        sequences[r.sequence_id, r.sequence_length].append((r.sequence_offset, r.piece_size))
    for i, text in texts.items():
        at = 0
        for start, size in sorted(cover[i]):
            assert start == at
            at += size
        assert at == len(plain.WORD.findall(text or ""))
    for (_, length), pieces in sequences.items():
        at = 0
        for offset, size in sorted(pieces):
            assert offset == at
            at += size
        assert at <= length and not any(at <= shorter < length for shorter in (64, 256, 1024))


def test_packing_opens_lengths_that_leave_little_padding():
    """Pieces just over half of the shortest length fill a long sequence well and a short one badly."""
    sizes = np.full(5_000, 600)
    sequence, _, length = pack(sizes)
    assert len(set(sequence)) == 385 and sum(dict(zip(sequence, length)).values()) < 1.06 * sizes.sum()
    # Where long sequences cost more than their share, the short ones are right.
    assert set(pack(sizes, cost=lambda c: c ** 2)[2]) == {1024}


def test_empty_tables(docs):
    none = docs.where("false")
    assert near_duplicates(none).count() == exact_duplicates(none).count() == 0
    sizes = none.select("doc_id", "source", word_count(_text()).alias("size"))
    targets = source_targets(sizes, cyclic_weights(sizes, (1.0,)), 1.5, 2.0)
    assert mix_sources(sizes, targets).count() == pack_documents(sizes).count() == 0


def test_large_tables_are_joined_without_passing_through_the_driver(spark):
    keys = saved(spark.range(100_000).withColumn("label", F.col("id") % 7), "labels")
    joined = salted_join(spark.range(300_000), keys, "id", "id")
    assert "Broadcast" not in joined._jdf.queryExecution().sparkPlan().toString()
    assert joined.count() == 100_000
    assert joined.where("label <> id % 7").isEmpty()


def test_near_duplicate_workers_hold_little_at_a_time():
    """10,000 equal pairs and as many texts of 350 numbers, as one batch each."""
    sketch, size = pd.Series([bytes(2 * REGISTERS)] * 10_000), pd.Series([300] * 10_000)
    docs = pd.DataFrame({"doc_id": range(10_000), "text": [" ".join(map(str, range(i, i + 350))) for i in range(10_000)]})
    list(near_dedup._full_sets(iter([docs.head(1)])))  # fills the tables that all later texts share
    tracemalloc.start()
    try:
        assert near_dedup._plausible(sketch, sketch, size, size, 80).sum() == 10_000
        pairs = tracemalloc.get_traced_memory()[1]
        tracemalloc.reset_peak()
        assert sum(map(len, near_dedup._full_sets(iter([docs])))) == 10_000
        sets = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert pairs < 15e6 and sets < 15e6
