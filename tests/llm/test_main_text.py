import html as html_module
import re

from feedsmith.llm.html_blocks import blocks
from feedsmith.llm.main_text import article_text, main_texts

# Made-up pages of the tests.
FRAME = (
    "<!DOCTYPE html><html><head><title>T {0}</title><script>var t='</p><article>';</script></head><body class='with-sidebar'>"
    "<header><h2>The Site</h2></header><nav><ul><li><a href=/>Home</a><li><a href=/x>News</a></ul></nav>"
    "<div id=col><div class='story'>{1}<p>Read us every day.</p></div><ul><li><a href=/1>Other {0}</a></ul></div>"
    "<div class=comments><p>First! {0}</p></div><form><p>Your name</p></form><footer>&copy; us</footer>"
)


def test_blocks_of_broken_pages():
    page = "<p>a &lt; b&nbsp; c<b>d</b>\n e<br>f<p>g &am<!-- <p>no --> h<script>x</script>i</div><div class='x>y'>j</article>k<li>l <a href='>'>m</a><style>z"
    assert [b.text for b in blocks(page)] == ["a < b cd e f", "g &am h", "i", "j", "k", "l m"]
    assert [b.text for b in blocks("a<" * 3)] == ["a<a<a<"]
    assert blocks("") == blocks("<p> <br></p>") == []
    assert len(blocks("<div>" * 50_000 + "deep" + "<p>x" * 50_000)) == 50_001


def test_named_parts_are_left_out():
    page = (
        "<main><header><h1>Title</h1></header><p>One<p>Two<aside>no</aside><div class='ad'>no</div><section id=comments><article>no</article></section></main>"
        "<p>no</p>"
    )
    assert article_text(page) == "Title\n\nOne\n\nTwo"
    assert article_text("<p>no names</p><div>at all</div>") == "no names\n\nat all"


def test_template_of_a_site_is_removed(spark):
    story = "<p>Story {0} begins here and goes on.</p><p>It ends with {0}.</p>"
    rows = [(k, f"http://a.com/{k}", FRAME.format(k, story.format(k)), 7) for k in range(40)]
    rows += [(100, "http://few.com/", FRAME.format(1, "<p>Alone</p>"), 7), (101, None, "<p>x</p>", 7), (102, "http://a.com/", None, 7), (103, "http://a.com/", "", 7), rows[0]]
    rows += [(200 + k, f"http://copy.com/{k}", "<article><p>Same text on all pages.</p></article>", 7) for k in range(20)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host int").repartition(5)
    got = main_texts(pages).collect()
    assert len(got) == len(rows)
    texts = {r.page_id: r.text for r in got}
    assert all(texts[k] == f"Story {k} begins here and goes on.\n\nIt ends with {k}." for k in range(40))
    assert texts[100] == "Alone\n\nRead us every day.\n\nOther 1"  # too few pages for a template
    assert (texts[101], texts[102], texts[103], texts[200]) == ("x", "", "", "Same text on all pages.")
    assert all(r.n_chars == len(r.text) for r in got)
    assert main_texts(pages.limit(0)).count() == 0


def test_articles_of_the_tables(spark, data_root):
    pages = spark.read.parquet(f"{data_root}/sf0.01/pages.parquet")
    texts = {r.page_id: r.text for r in main_texts(pages).collect()}
    for r in pages.collect():
        inside = re.search(r"<article>(.*)</article>", r.html, re.S)[1]
        parts = [" ".join(html_module.unescape(re.sub("<[^>]*>", " ", p)).split()) for p in re.split("</?(?:p|h1)>", inside)]
        assert texts[r.page_id] == "\n\n".join(p for p in parts if p)
