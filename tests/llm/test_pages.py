from bagspark.llm.pages import blocks, extract_pages, match_trees, skeleton

PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a = "</p><p>no";</script></head><body class="home">
<header><a href="/">Site</a></header><nav><ul><li>Menu<li>More</ul></nav><div class="side-bar ads">Buy</div><!-- <p>no</p> -->
<div id="wrap"><div class="tagline">Since 1900</div>%s</div><form><button>Send</button></form><div class="comments"><p>First!</p></div>
<footer>&copy; us</footer></body></html>"""


def text(page):
    return [b.text for b in blocks(page)]


def test_markup_rules():
    assert text(PAGE % "<article><header><h1>Head &amp; line</h1></header><p><b>One<br>two<p>three&nbsp; \n four</b></article>") == ["Since 1900", "Head & line", "One two", "three four"]
    assert text("plain &lt;text&gt; 1 < 2") == ["plain <text> 1 < 2"]
    assert text("<p title='a>b'>x</p><P>y<ul><li>a<li>b<ul><li>c</ul></ul><script>never closed <p>z") == ["x", "y", "a", "b", "c"]
    assert text("<div hidden>x</div><div style='display:none'>y</div><p>z") == ["z"] and text("") == [] and text("<p></p></div></p>") == []


def test_marks_around_the_content_are_ignored():
    assert text('<body class="has-sidebar"><main role="search"><article class="post share-enabled"><p>x</article></main><div class="sidebar">y</div>') == ["x"]
    assert text('<body><form id="aspnetForm"><div class="menu">m</div><div><h1>T</h1><p>x</div><button>Go</button></form><form>Search</form>') == ["T", "x"]
    assert text('<div class="with-sidebar"><article class="share-enabled"><p>x</article></div><div class="widget">y</div>') == ["x"]
    assert text('<main><h1>T</h1><div class="has-sidebar"><article class="share-enabled">x</article></div></main>') == ["T", "x"]
    assert text('<h1>T</h1><form><div class="no-banner"><article>x</article></div></form>') == ["T", "x"]


def test_marked_teasers_and_comments_stay_out():
    assert text('<article><h1>T</h1>x</article><div class="related"><article>More</article></div>') == ["T", "x"]
    assert text('<h1>T</h1><div>x</div><div id="comments"><article class="comment-body">First!</article></div>') == ["T", "x"]


def test_tree_matching_keeps_order():
    a, b = (skeleton([tuple(p.split(">")) for p in paths.split()]) for paths in ("x>a x>b>c x>d", "x>b>c x>e x>d x>a"))
    size, pairs = match_trees(a, b)
    assert size == 5 and (("x", "b", "c"), ("x", "b", "c")) in pairs and (("x", "a"), ("x", "a")) not in pairs


def test_constant_slots_are_template_and_shared_lines_stay(spark):
    rows = [(i, f"http://A.example/{i}", PAGE % f"<article><h1>T{i}</h1><p>Body {i}</p><p>All rights reserved.</p></article>") for i in range(8)]
    rows += [(20, "http://b.example/", PAGE % "<article><p>Alone</p></article>"), (21, None, None), (22, "no url", ""), (22, "no url", "")]
    rows += [(30 + i, "http://c.example:80/x", "<div><h1>Same</h1><p>copy</p></div>") for i in range(9)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r for r in extract_pages(df).collect()}
    assert extract_pages(df).count() == len(rows)
    assert all(got[i].text == f"T{i}\nBody {i}\nAll rights reserved." and got[i].n_chars == len(got[i].text) for i in range(8))
    assert got[20].text == "Since 1900\nAlone" and got[21].text == "" and got[22].n_chars == 0 and got[33].text == "Same\ncopy"


def test_what_stands_in_articles_stays(spark):
    extras = "<ul><li>One</li><li>Two</li></ul><table><tr><td>Cell</td></tr></table><blockquote><p>Quote</p></blockquote>"
    rows = [(i, "http://a.example/", PAGE % f"<article><h1>T{i}</h1><p>Body {i}</p></article>") for i in range(10)]
    rows += [(10 + i, "http://a.example/", PAGE % f"<article><h1>Copy</h1><p>Copied</p>{extras}</article>") for i in range(5)]
    rows += [(20 + i, "http://b.example/", f"<body><h1>T{i}</h1><div><p>Site</p></div>{extras if i < 5 else ''}</body>") for i in range(12)]
    got = {r.page_id: r.text for r in extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[0] == "T0\nBody 0" and got[12] == "Copy\nCopied\nOne\nTwo\nCell\nQuote"
    assert got[20] == "T0\nOne\nTwo\nCell\nQuote" and got[31] == "T11"


def test_only_the_constant_text_of_a_slot_is_template(spark):
    rows = [(i, "http://a.example/", f"<div><p>{'Legal' if i else 'Legal<p>News of today'}</div><article><p>Body {i}</article>") for i in range(10)]
    got = {r.page_id: r.text for r in extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[0] == "News of today\nBody 0" and got[1] == "Body 1"


def test_empty_table(spark):
    assert extract_pages(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []


def test_pages_of_any_depth(spark):
    deep = "<div>" * 1500 + "<p>Down here.</p>"
    rows = [(i, "http://deep.example/a", deep + f"<p>Page {i}.</p>") for i in range(6)]
    got = extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert all(f"Page {r.page_id}." in r.text for r in got) and len(got) == 6
    size, pairs = match_trees(skeleton([("a",) * 3000]), skeleton([("a",) * 2000]))
    assert size == len(pairs) == 2001
