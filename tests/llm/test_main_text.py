"""Article extraction from pages written for the tests."""

from pyspark.sql import functions as F

from starmart.llm.main_text import blocks, default_tree, main_text

# Made-up pages.
ARTICLE = """<!DOCTYPE html><html><head><title>Shop</title><style>p{margin:0}</style><script>var t="</p>";</script></head><body>
<header><h1>Shop</h1></header><nav><ul><li><a href="/a">Cats</a></li><li><a href="/b">Dogs</a></li></ul></nav><!-- <p>old</p> -->
<div class="ad">Buy five bags of food today and get one bag for free.</div><main><article><header><h2>Cats &amp; dogs</h2></header>
<p title="a > b">They <b>do</b>n't\tget\n on.<br>Or do&nbsp;they?<p>Yes.</p><aside>See also: birds</aside>
<div class="comments"><p>I have had both for many years and they get on very well.</p></div></article></main>
<form>Mail <input name=mail><button>Send</button></form><footer>&copy; Shop</footer></body></html>"""
UNMARKED = """<body><div><a href=1>Home</a> <a href=2>News</a></div><div>{0}</div><div>Short one.</div><div>{0}</div><div><a href=3>Next</a></div>"""


def extracted(spark, *pages):
    rows = spark.createDataFrame([(p,) for p in pages], "html string")
    return [r.t for r in rows.select(main_text(F.col("html")).alias("t")).collect()]


def test_article_without_its_surroundings(spark):
    assert extracted(spark, ARTICLE) == ["Cats & dogs They don't get on. Or do they? Yes."]


def test_pages_without_marked_articles(spark):
    words = " ".join(["word"] * 60)
    assert extracted(spark, UNMARKED.format(words)) == [f"{words} Short one. {words}"]


def test_layouts_around_articles(spark):
    post = "<article class='post comments-open category-social'><header class='entry-header'><h1>Cats</h1></header><p>They sleep.</p></article>"
    text = " ".join(["word"] * 60)
    pages = [f"<div class='{name}'>{post}<div class='sidebar'>Old posts</div></div>" for name in ("content-sidebar-wrap", "wide has-sidebar", "no-sidebar")]
    pages += [f"<form action=x><nav><a href=1>Home</a></nav>{post}<div class='site-footer'>Imprint</div></form>",
              f"<form action=x><h1>Cats</h1><div>{text}</div></form>", "<div class='sidebar'><main><p>They sleep.</p></main></div>",
              f"{post}<section class='comments-area'><article><p>So do mine.</p></article></section><form><p>Your comment</p></form>",
              f"<div class='post-header'><h1>Cats</h1></div><div>{text}</div>"]
    assert extracted(spark, *pages) == ["Cats They sleep."] * 4 + [f"Cats {text}", "They sleep.", "Cats They sleep.", f"Cats {text}"]


LONG = "Cats sleep for most of the day and wake when it gets dark. " * 5
LINKS = "<ul><li><a href=1>Home</a></li><li><a href=2>News</a></li><li><a href=3>About us</a></li></ul>"
#: Made-up pages whose article is "How cats sleep well", LONG, "Really.", LONG.
LAYOUTS = {
    "plain elements": "{links}<h1>{head}</h1><p>{long}</p><p>Really.</p><p>{long}</p>{links}",
    "a menu with a heading": "<div>Menu</div>{links}<h1>{head}</h1><p>{long}</p><p>Really.</p><p>{long}</p>",
    "only tables": "<table><tr><td>{links}</td><td><h2>{head}</h2>{long}<p>Really.<p>{long}</td></tr></table>",
    "a page builder": "{links}<div class='widget widget-text'><div>{long}</div></div>",
    "a topic named like a widget": "<article><h1>{head}</h1><div class='social-history'><p>{long}</p><p>Really.</p></div><div class='notice-periods'>{long}</div></article>",
    "an article in a notice": "<article><h1>{head}</h1><p>{long}</p><p>Really.</p><div class='notice'>{long}</div></article>",
    "text around the article": "<div>Win a {long}</div><article><h1>{head}</h1><p>{long}</p><p>Really.</p><p>{long}</p></article><div>{long}</div>",
    "teasers marked as articles": "<h1>{head}</h1><p>{long}</p><p>Really.</p><p>{long}</p><aside><article>Dogs</article><article>Birds</article></aside>",
    "an author below the heading": "{links}<h1>{head}</h1><p>By Ann</p><p>{long}</p><p>Really.</p><p>{long}</p>",
    "a short advert in the text": "<h1>{head}</h1><p>{long}</p><div class='ad-slot'>Buy food now.</div><p>Really.</p><p>{long}</p>",
    "long comments": "<h1>{head}</h1><p>{long}</p><p>Really.</p><p>{long}</p><div id='comments'><p>{long}</p><p>{long}</p></div>",
    "a rights line": "<h1>{head}</h1><p>{long}</p><p>Really.</p><p>{long}</p>{links}<div>All rights reserved</div>",
}


def test_text_decides_in_many_layouts(spark):
    head, long = "How cats sleep well", LONG.strip()
    whole = f"{head} {long} Really. {long}"
    special = {"a page builder": long, "an author below the heading": whole.replace(head, f"{head} By Ann")}
    found = extracted(spark, *[page.format(links=LINKS, head=head, long=long) for page in LAYOUTS.values()])
    assert dict(zip(LAYOUTS, found)) == {name: special.get(name, whole) for name in LAYOUTS}


def test_no_pages(spark):
    assert spark.createDataFrame([], "html string").select(main_text(F.col("html"))).collect() == []


def test_odd_pages(spark):
    cut_short = "<article><p>One &amp two</p><p>thr&am"
    pages = [None, "", "<", "<p", "<article>" + "<b>x " * 50_000, cut_short, cut_short, "<script>never closed", "<article><p a='>b</p>"]
    found = extracted(spark, *pages)
    assert found[:4] == ["", "", "", ""] or found[2] == "<"
    assert found[4] == " ".join(["x"] * 50_000)
    assert found[5] == found[6] == "One & two thr&am"
    assert found[7] == ""


def test_blocks_know_their_links():
    found = blocks("<p>one <a href=x>two three</a></p><ul><li><a>four</a></ul>five")
    assert [(b.text, b.words, round(b.links, 2)) for b in found] == [("one two three", 3, 0.67), ("four", 1, 1.0), ("five", 1, 0.0)]
    assert default_tree() == default_tree()
