"""Operators that work on each text alone, against the public tokenizer
libraries and plain versions. All texts are made up for the tests."""

import hashlib
import os
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from fiscalflow.llm import byte_bpe, packing, quality_rules, site_templates, token_counts

FOLDER = os.environ["TOKENIZER_DIR"]
WORDS = f"{FOLDER}/word_bpe_49k.json"
BYTES = f"{FOLDER}/byte_bpe_multi_50k.tiktoken"
TEXTS = [
    None, "", " ", "One two, three!", "it's  'll\n\n x \t1234 漢字 İstanbul ΣΑΣ", "<|startoftext|>a<|endoftext|> <|ENDOFTEXT|>", "a\n b  c ", "é ́x　y\x1fz",
    "ab" * 5000, "word " * 3000, "same row", "same row",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)] + [(None, "no id", "clash")]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")


def test_token_counts_equal_the_library(docs):
    library = Tokenizer.from_file(WORDS)
    got = {r["doc_id"]: r for r in token_counts.count_tokens(docs, WORDS, limit=100).collect()}
    for i, text in enumerate(TEXTS):
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (got[i]["n_tokens"], got[i]["n_bytes"], got[i]["over_limit"]) == (n, len((text or "").encode()), n > 100)
    assert token_counts.count_tokens(docs.limit(0), WORDS).count() == 0


def test_byte_pairs_equal_the_library_and_decode(docs):
    coder = byte_bpe.ByteBpe(byte_bpe.read_ranks(BYTES))
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=coder.ranks, special_tokens={})
    encoded = byte_bpe.encode_documents(docs, BYTES)
    got = {r["doc_id"]: r["ids"] for r in encoded.collect()}
    text = {r["doc_id"]: bytes(r["text"]) for r in byte_bpe.decode_documents(encoded, BYTES).collect()}
    digest = {r["doc_id"]: r for r in byte_bpe.round_trip_digests(docs, BYTES).collect()}
    for i, t in enumerate(TEXTS):
        assert got[i] == library.encode_ordinary(t or "")
        assert text[i] == (t or "").encode()
        assert digest[i]["decoded_sha256"] == hashlib.sha256((t or "").encode()).hexdigest()
        assert digest[i]["ids_sha256"] == hashlib.sha256(",".join(map(str, got[i])).encode()).hexdigest()


def test_packing_places_every_token_once(docs):
    library, window = Tokenizer.from_file(WORDS), 64
    rows = packing.pack_documents(docs, WORDS, window=window).collect()
    ids = {i: [*library.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(TEXTS)}
    for i, want in ids.items():
        pieces = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["start"])
        assert [r["start"] for r in pieces] == list(np.cumsum([0] + [r["length"] for r in pieces])[:-1])
        assert sum(r["length"] for r in pieces) == len(want) == pieces[0]["doc_tokens"]
        assert all(r["ids_crc32"] == crc32(np.array(want[r["start"] : r["start"] + r["length"]], "<u4").tobytes()) for r in pieces)
    sequences = {}
    for r in sorted(rows, key=lambda r: r["offset"]):
        assert r["offset"] == sequences.get(r["sequence_id"], 0)
        sequences[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(sequences.values()) <= window and sorted(sequences) == list(range(len(sequences)))


def test_best_filling_is_the_closest():
    rng = np.random.default_rng(1)
    for _ in range(200):
        counts = {int(k): int(n) for k, n in zip(rng.integers(1, 30, 5), rng.integers(1, 4, 5))}
        room, sums = int(rng.integers(1, 80)), {0}
        for length, n in counts.items():
            sums = {s + length * k for s in sums for k in range(n + 1)}
        chosen = packing.best_filling(room, counts)
        assert sum(k * n for k, n in chosen.items()) == max(s for s in sums if s <= room)
        assert all(n <= counts[k] for k, n in chosen.items())


def test_repeated_words_against_counting():
    rng = np.random.default_rng(2)
    for _ in range(100):
        words = [bytes([97 + x]) for x in rng.integers(0, 2, rng.integers(0, 60))]
        runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        counts, inside = Counter(runs), set()
        for i, run in enumerate(runs):
            if counts[run] > 1:
                inside |= set(range(i, i + 8))
        assert quality_rules.repeated_words(words) == len(inside)


def test_hosts_are_judged_with_their_documents(spark):
    good, bad = " ".join(f"word{i}" for i in range(40)), "too short"
    rows = [(i, good if i % 10 else bad, "good") for i in range(200)] + [(1000 + i, bad if i % 10 else good, "bad") for i in range(200)]
    rows += [(2000, good, "small"), (2001, None, None), (2002, good, None)]
    got = {r["doc_id"]: r for r in quality_rules.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert len(got) == len(rows)
    assert got[1]["kept"] and not got[0]["kept"] and got[0]["base_failed"]
    assert not got[1000]["kept"] and not got[1000]["base_failed"]
    assert got[2000]["kept"] and got[2001]["base_failed"]


def test_page_text_without_templates(spark):
    page = "<html><head><title>t</title></head><body><nav>menu</nav>{extra}<div><p>Text  {i} &amp; more<p>second</div><footer>f</footer></body></html>"
    shared = "<section><p>Shown on all pages</p></section>"
    rows = [(i, f"http://site.example/{i}", page.format(extra=shared, i=i)) for i in range(30)]
    rows += [(100, "http://other.example/", page.format(extra=shared, i=100)), (101, None, None), (102, "x", "<p>open <b>end"), (103, "x", "a < b <")]
    got = {r["page_id"]: r["text"] for r in site_templates.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[3].startswith("Text 3 & more") and "Shown" not in got[3]
    assert got[100] == "Shown on all pages\nText 100 & more\nsecond"
    assert got[101] == "" and got[102] == "open end" and got[103].startswith("a < b")


def test_article_markup():
    html = (
        '<body><header>h</header><article><header><h1>T</h1></header><p><b>a <i>b</i><br>c<p>d<div class="comments">no</div>'
        "<ul><li>1<li>2</ul><script>x</script></article><aside>no</aside></body>"
    )
    assert site_templates.read_page(html)[0] == "T\na b c\nd\n1\n2"


def test_notice_on_few_of_many_pages(spark):
    notice = "<div><p>Closed on Monday</p></div>"
    rows = [(i, f"http://site.example/{i}", f"<body>{notice if i < 6 else ''}<div><p>Text {i}</p></div></body>") for i in range(300)]
    got = {r["page_id"]: r["text"] for r in site_templates.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Text {i}" for i in range(300)}


@pytest.mark.parametrize("wrapper", ['div class="content no-sidebar"', 'div class="has-sidebar widget"', 'article class="post comments-open"', "main id=comments"])
def test_names_do_not_hide_the_main_text(wrapper):
    tag = wrapper.split()[0]
    page = f'<body><{wrapper}><article><p>Text</p><div class="box sidebar">no</div></article></{tag}></body>'
    assert site_templates.read_page(page.replace("article>", "main>") if tag == "article" else page)[0] == "Text"


def test_articles_within_an_article_can_be_comments():
    html = '<article><p>Text</p><div id="comments"><article><p>no</p></article></div></article>'
    assert site_templates.read_page(html)[0] == "Text"
