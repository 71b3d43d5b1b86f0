from linkstats.llm import main_text, url_filter

PAGE = """<html><head><title>T</title><style>p{}</style></head><body><nav><a href=x>Menu</a></nav><div class="cookie-notice">We use cookies</div>
<article><h1>Big &amp; small</h1><p>First <b>bold</b>
 line<br>goes on.<script>var a="</p>"</script><p>Yes.<div id="comments"><p>Nice post</p></div></article>
<aside>More</aside><form>Name <input></form><footer>&copy; me</footer></body></html>"""


def test_main_text_without_furniture(spark):
    plain = "<div><p>" + "long text " * 30 + "</p><p>short</p></div><ul><li><a>x</a><li><a>y</a></ul>"
    rows = [(1, "u", PAGE, "x"), (2, "u", None, "x"), (3, None, "", "x"), (4, "u", "<p>a < b &lt; c", "x"), (5, "u", plain, "x"), (5, "u", plain, "x")]
    found = [r["text"] for r in main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).orderBy("page_id").collect()]
    assert found[:4] == ["Big & small\nFirst bold line goes on.\nYes.", "", "", "a < b < c"]
    assert found[4] == found[5] and found[4].startswith("long text") and "short" in found[4]


def test_marked_wrappers_and_articles_stay():
    story = "<h1>Title</h1><p>" + "long text " * 30 + "</p><p>short <span class=search-hit>hit</span> end</p>"
    ad = "<div class=ad>Buy this</div>"
    wanted = "Title\n" + ("long text " * 30).strip() + "\nshort hit end"
    for page in (
        f'<div class="layout no-sidebar">{ad}<article>{story}</article></div>',
        f'<article class="post category-social">{story}{ad}</article>',
        f"<form action=x>{ad}<main>{story}</main></form>",
        f'<form action=x><div class="layout no-sidebar">{story}{ad}</div></form>',
    ):
        assert main_text.page_text(page) == wanted, page
    assert main_text.page_text(f"<article>{story}<form>Your name <input></form></article>") == wanted


def test_short_paragraphs_with_links_do_not_end_the_text():
    menu = "<ul><li><a>One</a><li><a>Two</a><li><a>Three</a></ul>"
    nav = "<nav>" + "<a>x</a>" * 9 + "</nav>"
    parts = ["Heading", "long text " * 200, "See <a>this</a> and <a>that</a> for <b>more</b> of it.", "After an aside.", "<a>Read on</a>", "The last words."]
    h, long, links, after, more, end = (f"<p>{p}</p>" for p in parts)
    page = f"{menu}{nav}{h}{long}{links}<aside>{'<i>y</i>' * 9}</aside>{after}{more}{end}{menu}"
    assert main_text.page_text(page).split("\n") == ["Heading", ("long text " * 200).strip(), "See this and that for more of it.", "After an aside.", "Read on", "The last words."]


def test_url_parts_and_rules(spark):
    urls = {
        "http://A.Example.NET/en/x?q#h": ("a.example.net", "/en/x", "example.net/en/", "allow"),
        "https://x.net/de/": ("x.net", "/de/", "net/", "block"),
        "http://example.com/de/a": ("example.com", "/de/a", "example.com/de/", "block"),
        "http://q.org/fr/1": ("q.org", "/fr/1", "org/fr/", "allow"),
        "http://notnet/": ("notnet", "/", None, None),
        "http://x.net": ("x.net", "", None, None),
        "no scheme/net/": ("", "", None, None),
        None: ("", "", None, None),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    for row, (host, path, rule, verdict) in zip(url_filter.judge_urls(pages).orderBy("page_id").collect(), urls.values(), strict=True):
        assert (row["host"], row["path"], row["rule"]) == (host, path, rule)
        assert row["verdict"] == verdict or verdict is None and row["verdict"] in ("allow", "block")
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_url_model_learns_from_a_table(spark):
    labelled = spark.createDataFrame([(f"http://{w}{i}.example/", float(w == "pills")) for i in range(20) for w in ("pills", "books")], "url string, label double")
    pages = spark.createDataFrame([(1, "http://pills77.example/"), (2, "http://books77.example/")], "page_id long, url string")
    assert [r["verdict"] for r in url_filter.judge_urls(pages, labelled).orderBy("page_id").collect()] == ["block", "allow"]
