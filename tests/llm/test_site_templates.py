"""Main text of pages whose articles and templates recur. All pages are made up."""

import random

import pytest

from fiscalflow.llm.site_templates import main_text, read_page

WORDS = "budget outlay river stone market quiet seven green letter window carries under morning paper".split()


def prose(seed: int, n: int = 40) -> str:
    rnd = random.Random(seed)
    return " ".join(rnd.choice(WORDS) for _ in range(n))


def texts(spark, pages):
    df = spark.createDataFrame([(i, f"https://host.example/{i}", p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    return [r["text"] for r in main_text(df.repartition(3)).orderBy("page_id").collect()]


@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_articles_that_recur_stay(spark, tag):
    article = f"<{tag}><div><p>{prose(1)}</p><p>{prose(2)}</p></div></{tag}>"
    want = f"{prose(1)}\n{prose(2)}"
    assert texts(spark, [f"<body>{article}</body>"] * 6) == [want] * 6
    shared = texts(spark, [f"<body><div>{article}</div><div>Page {i} of the list</div></body>" for i in range(6)])
    assert all(t.startswith(want) for t in shared)


@pytest.mark.parametrize("tag", ["article", "div"])
def test_templates_go(spark, tag):
    notice = "<div>Our offices are closed <b>on Friday</b></div>"
    pages = [f"<body><{tag}>{notice}<p>{prose(i)}</p><p>{prose(i + 100)}</p></{tag}></body>" for i in range(6)]
    assert texts(spark, pages) == [f"{prose(i)}\n{prose(i + 100)}" for i in range(6)]
    # Four pages are too few to tell.
    assert all("Friday" in t for t in texts(spark, pages[:4]))


@pytest.mark.parametrize("name", ["comment-list", "user-comments", "ad-banner", "header", "site-header", "site-footer", "cookie-notice", "sidebar"])
def test_names_of_what_is_not_main_text(name):
    for page in (f'<div><p>Text</p></div><div class="x {name}">Other</div>', f'<div id="{name}"><p>Other</p></div><p>Text</p>'):
        assert read_page(f"<body>{page}</body>")[0] == "Text"


@pytest.mark.parametrize("name", ["no-sidebar", "has-sidebar", "comments-open", "with-header", "shared", "content"])
def test_names_of_wrappers(name):
    assert read_page(f'<body><div class="{name}"><p>Text</p></div></body>')[0] == "Text"


def test_article_header_has_the_title():
    assert read_page('<body><article class="post comments-open"><div class="header"><h1>Title</h1></div><p>Text</p></article></body>')[0] == "Title\nText"
