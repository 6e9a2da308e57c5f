"""Main text of pages made up for the tests."""

from visage.llm.main_text import extract, main_text

LONG = "the story of a town that was built on a river and is now known for it"


def test_article_without_its_surroundings():
    page = f"""<!DOCTYPE html><html><head><title>{LONG}</title><style>p{{}}</style></head><body class="has-sidebar">
    <header><a href="/">Home</a></header><nav><ul><li><a href="/a">News<li><a href="/b">Sport</ul></nav>
    <div class="cookie-notice"><p>{LONG}</p></div>
    <main><article><header><h1>Rivers &amp; towns</h1></header><p>{LONG}<br>and&#32;more<p><b>Yes<i>.</i></b>
    <script>var t = "</p><p>no";</script><!-- <p>no</p> --><div id="ad1" class='ad'><p>{LONG}</div>
    <ul><li><a href="/c">{LONG}</a></ul><p>1 < 2 &lt;b&gt;<p>End.
    <section class="comments"><article><p>{LONG}</p></article></section></article></main>
    <aside>{LONG}</aside><form>Name <input name=q><button>Go</button></form><footer><p>{LONG}</footer>"""
    assert main_text(page) == f"Rivers & towns {LONG} and more Yes. 1 < 2 <b> End."


def test_pages_that_mark_no_article():
    foreign = "lorem ipsum dolor amet consectetur adipiscing elit sed eiusmod tempor incididunt labore magna aliqua"
    page = f"<div>Menu<div><p>{foreign}</div></div><div><p>Title<p>{LONG}<p>Yes.</div><p><a href=x>{LONG}</a><p>Next"
    # short blocks follow the nearest decided one, and content where both sides are as near
    assert main_text(page) == f"Title {LONG} Yes."
    assert main_text("<p>Only this.") == "Only this."
    assert main_text("plain text &eacute; \n x") == "plain text é x"


def test_odd_pages(spark):
    pages = [None, "", "<", "<!-- open", "<script>open", "<p", "<article></article>", "</p></div>x", "<a href='" * 3, "<p>" + "a " * 200_000]
    rows = spark.createDataFrame([(i, p, "kept") for i, p in enumerate(pages)] * 2, "page_id long, html string, text string")
    found = extract(rows)
    assert found.columns == ["page_id", "text"]
    texts = {r["page_id"]: r["text"] for r in found.collect()}
    assert found.count() == 20 and texts[7] == "x" and len(texts[9]) == 399_999
    assert [texts[i] for i in (0, 1, 3, 4, 6)] == [""] * 5
    assert extract(rows.limit(0)).count() == 0
