"""Archives, main text, vectors and components over small made-up rows."""

import os
import random
import time
import zlib

import numpy as np
from pyspark.sql import functions as F

from demandkit.llm import archives
from demandkit.llm.components import connected_components
from demandkit.llm.embedding_dedup import near_vectors
from demandkit.llm.main_text import extract_main_text, main_text
from demandkit.llm.page_tree import merged, parse, wrapper_of
from tests.llm import plain


def test_archives_ignore_records_inside_payloads(spark, scratch):
    """One made-up payload is a whole WARC record that compression leaves readable as such."""
    rng = random.Random(4)
    pages = {i: "".join(chr(rng.randrange(32, 1000)) for _ in range(rng.randint(0, 3000))) for i in range(60)}
    pages |= {60: None, 61: "", 62: pages[3], 63: pages[3]}
    folder = f"{scratch}/warc"
    os.makedirs(folder)
    frame = spark.createDataFrame([(i, f"http://h/{i}\r\nX: y", h) for i, h in pages.items()], "page_id long, url string, html string")
    written = archives.write_archives(frame, folder)
    found = archives.read_archives(written, range_bytes=5_000).collect()
    number = lambda text: None if text is None else int(text[10:-1])
    assert {number(r.record_id): (r.payload_length, r.payload_digest, r.record_type, number(r.refers_to)) for r in found} == plain.archive(pages)
    assert len(found) == len(pages)

    inner = archives._record({"WARC-Type": "response", "WARC-Record-ID": "<urn:page:666>"}, b"inner")
    packer = zlib.compressobj(0, zlib.DEFLATED, 31)  # stores the payload's bytes as they are
    head = f"WARC/1.1\r\nWARC-Record-ID: <urn:page:1>\r\nContent-Length: {len(inner)}\r\n\r\n".encode()
    outer = packer.compress(head + inner + b"\r\n\r\n") + packer.flush()
    data = (outer + archives._record({"WARC-Record-ID": "<urn:page:2>"}, b"x" * 99)) * 5
    with open(f"{folder}/planted.warc.gz", "wb") as out:
        out.write(data)
    planted = spark.createDataFrame([(f"{folder}/planted.warc.gz", len(data))], "path string, bytes long")
    for size in (60, 150, 1 << 20):
        ids = [r.record_id for r in archives.read_archives(planted, range_bytes=size).orderBy("at").collect()]
        assert ids == ["<urn:page:1>", "<urn:page:2>"] * 5


def test_records_carry_the_required_fields():
    """Made-up pages as records that other readers of the format accept."""
    def fields(record):
        head, _, block = zlib.decompress(record, 31).partition(b"\r\n\r\n")
        first, *lines = head.decode().split("\r\n")
        assert first == "WARC/1.1" and block.endswith(b"\r\n\r\n")
        found = dict(line.split(": ", 1) for line in lines)
        assert int(found["Content-Length"]) == len(block) - 4
        assert {"WARC-Record-ID", "WARC-Type", "WARC-Date", "WARC-Target-URI"} <= found.keys()
        return found, block[:-4]

    date, digest = "2024-01-02T03:04:05Z", archives.payload_digest(b"<p>x")
    found, block = fields(archives.response_record(date, 7, "https://a/b", digest, b"<p>x"))
    assert found["Content-Type"] == "application/http; msgtype=response" and found["WARC-Date"] == date
    assert block.startswith(b"HTTP/1.1 200 OK\r\n") and block.endswith(b"\r\nContent-Length: 4\r\n\r\n<p>x")
    found, block = fields(archives.response_record(date, 7, None, digest, b"<p>x"))
    assert (found["WARC-Target-URI"], block) == ("urn:page:7", b"<p>x")
    found, block = fields(archives.revisit_record(date, 7, "https://a/b", digest, 4, 9))
    assert found["WARC-Profile"].endswith("/revisit/identical-payload-digest") and block == b""
    assert found["WARC-Refers-To"] == "<urn:page:9>" and found["WARC-Payload-Digest"] == f"sha1:{digest}"


def test_wrappers_tell_template_from_content(spark):
    """Made-up pages without telling elements: what stays the same on a host is its template."""
    page = "<div><div>Welcome to us</div><div>{0}<br>more {0} &amp; <i>in</i>line</div><div>All rights</div></div>"
    rows = [(i, f"https://Host.example/{i}", page.format(f"story {i}")) for i in range(5)]
    rows += [(10, None, "<article><h1>A</h1><p>b<div class='ads'>no</div></article><p>c"), (11, "http://x/", None), (12, "", "plain")]
    found = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"story {i} more story {i} & inline" for i in range(5)} | {10: "A b", 11: "", 12: "plain"}


def test_names_alone_dont_cost_an_article():
    """Made-up pages in class styles of common site builders."""
    kept = {"<div class='has-sidebar'><article>text one</article></div>": "text one",
            "<article><div class='elementor-widget'>a b</div><div class='elementor-widget'>c d</div></article>": "a b c d",
            "<main><div class='tags-and-text'>text</div></main>": "text",
            "<article><div class='post-header'><h1>Title</h1></div><p>body</article>": "Title body",
            "<div class='post comments-open'><article>text</article></div>": "text",
            "<article>text<div class='comment-list'>many more words of readers</div></article>": "text",
            "<article>the text</article><div id='comments'><article>a reader's</article></div>": "the text",
            "<div class=widget>x</div><div class='sidebar-left'>y</div><div class=story>a longer story</div>": "a longer story"}
    assert {html: main_text(html) for html in kept} == kept


def test_long_tables_are_matched_quickly():
    page = lambda rows: parse("<table>" + "".join(f"<tr class=c{'ab'[i % 2]}><td>{i}" for i in range(rows)) + "</table>")
    one, other = (wrapper_of("page", [page(rows)]) for rows in (5_000, 4_000))
    begun = time.process_time()
    both = merged(one, other)
    assert time.process_time() - begun < 2 and len(both["inside"][0]["inside"]) == 5_000


def test_wrappers_work_inside_main_elements(spark):
    """Made-up pages whose main element also holds a notice; three copies of one article keep their list."""
    page = "<main><div>Read our rules</div><div>story {0}</div>{1}</main><p>outside {0}"
    html = {i: page.format(i, "") for i in range(7)} | {i: page.format("copied", "<ul><li>one<li>two</ul>") for i in (7, 8, 9)}
    rows = [(i, f"http://main.example/{i}", h) for i, h in html.items()]
    rows += [(i, f"http://same.example/{i}", "<article>all pages alike</article>") for i in range(20, 24)]
    found = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == ({i: f"story {i}" for i in range(7)} | {i: "story copied one two" for i in (7, 8, 9)}
                     | {i: "all pages alike" for i in range(20, 24)})


def test_long_constant_lists_are_template(spark):
    """A made-up menu of 60 entries without a telling name, directly beside the text and in a row of boxes."""
    menu = "".join(f"<p>entry {k}</p>" for k in range(60))
    boxes = "".join(f"<div><b>box {k}</b></div>" for k in range(40))
    rows = [(i, f"http://long.example/{i}", f"<section>{menu}</section>{boxes}<table><tr><td>story {i}</table>") for i in range(9)]
    found = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"story {i}" for i in range(9)}


def test_main_text_of_odd_pages():
    assert main_text("<nav>m</nav><main>a<b>b</b>\n c<script>x</p></script><section class='comments'>no</section></main><footer>f") == "ab c"
    assert main_text("<div>" * 3000 + "deep") == "deep"
    assert main_text("a < b <p title='it's>c") != "" and main_text("<!-- open") == "" and main_text("<p>x<!-- y --></p>") == "x"


def test_near_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(6)
    centres = rng.standard_normal((12, 16))
    rows = {i: (centres[i % 12] + rng.standard_normal(16) * (0.05 if i < 700 else 3)).tolist() for i in range(900)}
    rows |= {2000: None, 2001: [0.0] * 16, 2002: [float("nan")] * 16, 2003: [None] + [1.0] * 15, 2004: [v * 1e-3 for v in rows[0]]}
    rows |= {i: rows[i % 2] for i in range(3000, 3700)} | {i: rows[2000 + i % 4] for i in range(4000, 4008)}
    frame = spark.createDataFrame(list(rows.items()), "vec_id long, embedding array<double>").withColumn("table", F.lit(1))
    assert {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(frame).collect()} == plain.near_vectors(rows)
    assert near_vectors(frame.where("false")).count() == 0


def test_components_of_a_chain_and_a_hub(spark):
    rng = random.Random(8)
    links = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 700)] + [(7, 7), (None, 3), (160, 100)]
    rng.shuffle(links)
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {i: 500 for i in range(500, 700)}
