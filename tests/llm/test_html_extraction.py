"""Pages made up for the tests, with tags that are left open or stand around the article."""

from matchday.llm.html_extraction import extract_main_text, fit_trees

ARTICLE = "<article><p>The first paragraph is long enough, and has commas.</p><p>The second one, too, says something.</p></article>"
TEXT = "The first paragraph is long enough, and has commas.\n\nThe second one, too, says something."
MENU = "<nav><a href='/'>Home</a> <a href='/all'>All</a></nav>"
FOOTER = "<footer>Imprint</footer>"


def test_open_heads_and_forms_do_not_swallow_the_article(spark):
    usual = f"<html><head><title>T</title></head><body>{MENU}{ARTICLE}{FOOTER}</body></html>"
    pages = [
        *[usual] * 20,
        f"<html><head><title>T</title><body>{MENU}{ARTICLE}{FOOTER}</body></html>",
        f"<html><body>{MENU}<form action='/search'><input name='q'>{ARTICLE}{FOOTER}</body></html>",
        f"<html><body><form id='page'>{MENU}{ARTICLE}{FOOTER}</form></body></html>",
        f"<html><body>{MENU}<noscript>{ARTICLE}{FOOTER}</body></html>",
        f"<html><body>{MENU}<form><select><option>One</select><button>Go</button></form>{ARTICLE}{FOOTER}</body></html>",
    ]
    table = spark.createDataFrame(list(enumerate(pages)), "page_id long, html string").selectExpr("page_id", "'' as url", "html")
    found = extract_main_text(table, fit_trees(table.where("page_id < 20"))).collect()
    assert [r.text for r in sorted(found, key=lambda r: r.page_id)] == [TEXT] * len(pages)


def test_replies_and_notices_are_left_out(spark, data_dir):
    known = spark.read.parquet(f"{data_dir}/sf0.01/pages.parquet")
    article = "<p>The first paragraph tells, at some length, what happened in the town last week.</p><p>The second one, longer still, adds what the neighbours thought about it, and why.</p>"
    extra = "<section id='replies'><p>I was there too, and it was not like that at all, believe me.</p></section><div class='gdpr-box'><p>We value your privacy, and we store data about your visit.</p></div><div class='cookieBanner'>We use cookies, as others do.</div>"
    pages = spark.createDataFrame([(1, "u", f"<html><body><div class='content'><h1>News</h1>{article}</div>{extra}</body></html>"), (2, "u", f"<html><body><article><h1>News</h1>{article}{extra}</article></body></html>")], "page_id long, url string, html string")
    texts = [r.text for r in extract_main_text(pages, fit_trees(known)).collect()]
    assert texts == ["\n\n".join(["News", *(p.removesuffix("</p>") for p in article.split("<p>")[1:])])] * 2
