"""Periodic runs against a plain search over every period, on small made-up word sequences."""

import hashlib
import random

import pytest

from demandkit.llm.jobs import repeated_passages
from demandkit.llm.periodic_runs import collapse, find_runs, periodic_runs


def plain_runs(words, least=24, repeats=3):
    """Every maximal stretch in which words q apart agree, for every q that is its smallest period."""
    out = []
    for q in range(1, len(words) // repeats + 1):
        start = 0
        while start < len(words) - q:
            end = start
            while end < len(words) - q and words[end] == words[end + q]:
                end += 1
            length = end - start + q
            inside = words[start:start + length]
            smaller = any(inside[d:] == inside[:-d] for d in range(1, q))
            if end > start and length >= max(least, repeats * q) and not smaller:
                out.append((start, length, q))
            start = end + 1
    return sorted(out, key=lambda r: (r[0], r[2]))


def made_up(rng):
    letters = rng.choice([1, 2, 3, 6])
    words = [rng.randrange(letters) for _ in range(rng.randint(0, 60))]
    for _ in range(rng.randint(0, 3)):
        round_ = [rng.randrange(letters) for _ in range(rng.randint(1, 9))]
        at = rng.randint(0, len(words))
        words[at:at] = (round_ * 12)[:rng.randint(5, 70)]
    return words


@pytest.mark.parametrize("least, repeats", [(24, 3), (2, 2), (9, 4)])
def test_runs_match_plain_search(least, repeats):
    rng = random.Random(repeats)
    for _ in range(300):
        words = made_up(rng)
        assert find_runs(words, least, repeats) == plain_runs(words, least, repeats), words


def test_long_sequences_take_moderate_time():
    assert find_runs(["again"] * 200_000) == [(0, 200_000, 1)]
    assert find_runs([i % 70_000 for i in range(210_000)]) == [(0, 210_000, 70_000)]


def test_documents(spark):
    song = "row row row your boat gently down the stream"
    texts = {1: f"We sang:  {song} " + f"{song}\t" * 3 + "until dawn", 2: None, 3: "", 4: " \n ", 5: "no no no",
             6: "na na " * 30, 7: f"{song} " * 4}
    rows = [(i, t, i % 2, "x") for i, t in texts.items()]
    docs = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, runs int, collapsed string")
    found = {r.doc_id: r for r in periodic_runs(docs).collect()}
    assert [tuple(r) for r in found[1].runs] == [(2, 36, 9)]
    assert found[1].collapsed == f"We sang: {song} until dawn"
    assert [tuple(r) for r in found[6].runs] == [(0, 30, 1)] and found[6].collapsed == "na na"
    assert all(found[i].runs == [] and found[i].collapsed == "" for i in (2, 3, 4))
    assert found[5].collapsed == "no no no" and periodic_runs(docs).where("doc_id = 1").count() == 2
    assert periodic_runs(docs.where("false")).count() == 0


def test_report(spark):
    """The most repeated run is told by exact fractions; digests list every run and the words that stay."""
    rng = random.Random(8)
    texts = {i: [f"w{w}" for w in made_up(rng) * rng.randint(1, 3)] for i in range(200)}
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string")
    rows = {r.doc_id: tuple(r)[1:] for r in repeated_passages(docs).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for i, words in texts.items():
        runs, best = plain_runs(words), None
        for run in runs:
            if best is None or run[1] * best[2] > best[1] * run[2]:
                best = run
        exact = (None,) * 4 if best is None else (*best, 1000 * best[1] // best[2])
        assert rows[i] == (len(runs), *exact, sha("".join("%d,%d,%d\n" % r for r in runs)),
                           sha(" ".join(collapse(words, runs))))
