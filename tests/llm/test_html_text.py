"""Main text of small pages made up for the test."""

from itertools import combinations

from clipstat.llm.html_text import Outline, align, extract_text, main_text, parse

PAGE = """<html><head><title>t</title><script>var a="</p>";</script></head><body><nav><a href=/>Home</a></nav>
<div class="lead">Always the same words</div><div class="body"><h2>Title {0}</h2><p>First &amp; {0}<br>next&nbsp; line<p>Sec<b>ond</b> {0}</div>
<div id="comments"><p>Nice {0}!</p></div><footer>&copy; {0}</footer></body></html>"""


def test_templates_go_and_slots_stay(spark):
    rows = [(i, f"http://Host.org/{i}", PAGE.format(i), "x") for i in range(6)]
    rows += [(7, "http://one.org/", PAGE.format(7), None), (8, None, "<p>a</p>b", "x"), (9, "http://host.org/", None, "x"),
             (10, "http://host.org/e", "", "x"), (11, "x", "<main><p>in " + "w " * 50000 + "</main><p>out", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, node string")
    out = {r.page_id: r.main_text for r in extract_text(pages).collect()}
    assert out[3] == "Title 3\nFirst & 3 next line\nSecond 3"
    assert out[7].startswith("Always the same words\nTitle 7\n")
    assert (out[8], out[9], out[10]) == ("a\nb", "", "") and len(out[11]) == 2 + 100000
    assert extract_text(pages.limit(0)).columns == pages.columns + ["main_text"]


def test_own_text_in_a_template_place_stays(spark):
    usual = "<div class=note>Same note</div><div class=body><h2>News</h2><p>Paragraph {0} of the usual kind</p></div>"
    rows = [(i, f"http://a.org/{i}", usual.format(i)) for i in range(5)]
    rows += [(5, "http://a.org/5", "<div class=note>Same note</div><div class=body>Bare 5</div>"),
             (6, "http://a.org/6", "<div class=note>Own note</div><div class=body><h2>Own title</h2><p>Text 6</p></div>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    out = {r.page_id: r.main_text for r in extract_text(pages).collect()}
    assert (out[0], out[5], out[6]) == ("Paragraph 0 of the usual kind", "Bare 5", "Own note\nOwn title\nText 6")


def test_copies_of_a_page_keep_their_text(spark):
    page = "<div class=note>Same note</div><{0}><h2>Title {1}</h2><p>{2}</{0}><footer>{3}</footer>"
    rows = [(i, f"http://{tag}.org/{i}", page.format(tag, name, f"Text {name} " * n, i))
            for tag in ("article", "div") for i, (name, n) in enumerate([("a", 9), ("a", 9), ("b", 5)])]
    rows += [(i, "http://edited.org/", f"<article><h2>Title</h2><p>Text</p><div>Edit {i}</div></article>") for i in range(4)]
    out = {(r.url, r.page_id): r.main_text for r in extract_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for i, text in enumerate(["Title a\n" + "Text a " * 9, "Title a\n" + "Text a " * 9, "Title b\n" + "Text b " * 5]):
        assert out[f"http://article.org/{i}", i] == text.strip()
        assert out[f"http://div.org/{i}", i] == "Same note\n" + text.strip()
    assert [out["http://edited.org/", i] for i in range(4)] == [f"Title\nText\nEdit {i}" for i in range(4)]


def test_names_do_not_hide_the_content():
    for page in ("<body class='has-sidebar'>{}", "<body class='right-sidebar'><nav>n</nav>{}", "<main id=nav-target>{}</main>",
                 "<article class='post comments-open'>{}</article>", "<form><aside>a</aside><article>{}</article></form>",
                 "<div class='page no-sidebar'><div class=share>s</div><main>{}</main></div>",
                 "<a href=#c>Skip</a><form id=all><div class=menu>m</div>{}</form>",
                 "<div class='page no-sidebar'><div class=share>s</div>{}</div>"):
        text = main_text(page.format("<h1>Title</h1><p>Text of the page</p>"))
        assert text in ("Title\nText of the page", "Skip\nTitle\nText of the page"), page
    post = "<div><p>Post</p></div>"
    assert main_text(post + "<div id=comments><p>c</p></div><form>Send</form>") == "Post"
    assert main_text("<article>Post<article class=comment>c</article></article><div class=related><article>r</article></div>") == "Post"
    assert main_text(post + "<div id=comments><article>c</article></div>").startswith("Post")


def test_deep_markup():
    deep = "<div>" * 200 + "<p>a</p><nav><div>menu</div></nav><script>s()</script><article>b</article>c" + "</div>" * 200
    assert main_text(f"<div><article>{deep}<p>after</article></div>out") == "a\nb\nc\nafter"
    assert main_text("<nav>" * 5000 + "x" + "</nav>" * 5000 + "y") == "y"


def test_odd_markup():
    assert main_text("<div>" * 5000 + "deep" + "</div>" * 4000) == "deep"
    assert main_text("<article><header>Head</header><p>a <i>b</article><p>c &am") == "Head\na b"
    assert main_text("<p class='add'>kept<p class='ad top'>gone") == "kept"


def size(a, b):
    """Largest matching by trying all ordered choices of children."""
    if a.key != b.key:
        return 0
    x, y = a.children, b.children
    return 1 + max(sum(map(size, i, j)) for k in range(min(len(x), len(y)) + 1)
                   for i in combinations(x, k) for j in combinations(y, k))


def test_alignment_is_the_largest():
    trees = [Outline("", [parse(h)]) for h in (
        "<ul><li>a<p>b</ul><p>c<div><b>d</b><i>e</i></div><p>f", "<p>c<div><i>e</i><b>d</b></div><ul><li>a</ul><p>x<div>y",
        "<div><ul><li><p>q</ul></div><p>z<ul><li>1</ul><div><i>r</i></div>")]
    for a in trees:
        for b in trees:
            n, pairs = align(a, b)
            assert n == len(pairs) == size(a, b)
