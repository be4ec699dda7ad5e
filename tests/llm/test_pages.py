"""Main text of made-up web pages from several templates."""

import random
import time

from evlens.llm.pages import extract, infer_wrapper, layout, main_text

FIRST = (
    '<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><ul><li><a href="/">Home</a></li></ul></nav>'
    '<div class="ad">Buy</div><article><h1>{0}</h1>{1}</article><section class="comments"><article><p>First!</p></article></section>'
    "<footer>&copy; us</footer></body></html>"
)
SECOND = (
    '<body><div id="top-menu"><a>x</a></div><div class="wrap"><div class="content"><h2>{0}</h2>{1}</div><div class="sidebar">'
    '<p>Links</p></div></div><form><p>Name</p></form><!-- <p>old</p> --></body>'
)


def test_articles_are_cut_out(spark):
    rng = random.Random(3)
    rows, want = [], {}
    for key in range(60):
        blocks = [" ".join(rng.choice(["a&amp;b", "c <b>d</b>", "é", "1 < 2"]) for _ in range(rng.randint(3, 60))) for _ in range(rng.randint(1, 5))]
        html = (FIRST, SECOND)[key % 2].format(f"Title {key}", "".join(f"<p>{b}\n " for b in blocks))
        plain = [b.replace("&amp;", "&").replace("<b>", "").replace("</b>", "") for b in blocks]
        want[key] = "\n".join([f"Title {key}", *plain])
        rows.append((key, f"https://{key % 2}.example.com/{key}", html, "old"))
    df = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    assert {r.page_id: r.text for r in extract(df).collect()} == want


def test_odd_rows(spark):
    rows = [(1, None, None), (2, "x", ""), (3, None, "plain"), (3, None, "plain"), (4, "http://a.b", "<p>" * 3000 + "deep &#x41;"), (5, "http://a.b", "<div <p>")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = sorted((r.page_id, r.text) for r in extract(df).collect())
    assert got[:5] == [(1, ""), (2, ""), (3, "plain"), (3, "plain"), (4, "deep A")] and len(got) == 6
    assert extract(df.limit(0)).count() == 0


def test_wrapper_groups():
    pages = ["<body><h1>a</h1><p>b<p>c</body>", "<body><h1>a</h1><p>b</p><div>x</div></body>"]
    assert infer_wrapper(pages)["slots"] == [[("body", "h1"), False, False], [("body", "p"), False, True], [("body", "div"), True, False]]


def one_host(spark, pages):
    df = spark.createDataFrame([(i, "http://a.example/x", html, "kept") for i, html in enumerate(pages)], "page_id long, url string, html string, _host string")
    rows = extract(df).collect()
    assert {r._host for r in rows} == {"kept"}
    return [r.text for r in sorted(rows, key=lambda r: r.page_id)]


def test_wrapper_tells_notices_from_text(spark):
    """A text that all pages of a layout have at one place goes, whatever its class is; text that varies stays, whatever its class is."""
    page = '<body><article><header><h1>News {0}</h1></header><div class="x1">All prices in euro</div><p>Story {0} {1}</p><div class="share-price">{0} up</div></article></body>'
    pages = [page.format(i, "so it went " * 20) for i in range(8)]
    assert one_host(spark, pages) == [f"News {i}\nStory {i} {('so it went ' * 20).strip()}\n{i} up" for i in range(8)]


def test_page_within_a_form_copies_and_mixed_layouts(spark):
    form = "<html><body><form id='f{0}'><div class='top'><p>Home</p></div><div class='text'><p>Whole page {0} in a form, with a long story</p></div></form></body></html>"
    plain = "<body><article><p>Same story on every page</p></article><footer>{0}</footer></body>"
    pages = [form.format(i) for i in range(7)] + [plain.format(i) for i in range(20)]
    assert one_host(spark, pages) == [f"Whole page {i} in a form, with a long story" for i in range(7)] + ["Same story on every page"] * 20
    assert layout(pages[0]) == layout(pages[1]) != layout(pages[9])


def test_deep_and_long_pages_take_seconds():
    began = time.time()
    rows = "<article><dl>" + "".join(f"<dt>name {i}<dd>value {i}" for i in range(5000)) + "</dl></article>"
    deep = "<div>" * 3000 + "text"
    for html, blocks in ((rows, 10_000), (deep, 1)):
        wrapper = infer_wrapper([html, html + "<p>more"])
        assert layout(html) and len(main_text(html, wrapper["article"]).split("\n")) == blocks
    assert time.time() - began < 20
