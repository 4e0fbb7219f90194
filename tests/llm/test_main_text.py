import pytest

from bazaar.llm.main_text import Page, extract_main_text

# Made-up pages of two hosts. Each page's article is its paragraphs; the rest is page frame.
WORDS = "the harbour was quiet that morning and only two ships lay at the quay waiting for the tide".split()


def paragraph(i):
    return " ".join(WORDS[(i + j) % len(WORDS)] for j in range(12 + i % 9)) + "."


def blog_page(i, notice=""):
    blocks = [f"Story {i}", *(paragraph(i + k) for k in range(3))]
    return (f"""<html><head><title>t</title><style>p > b {{}}</style></head><body class="has-sidebar">
      <div class="page-header"><a href="/">Home</a> <h1>The Blog</h1></div><ul id="mainMenu"><li><a href="/a">About us</a></ul>
      {notice}<div class="post post-{i}"><h2>{blocks[0]}</h2>
      <p>{blocks[1]}<p>{blocks[2]}<script>var x = "</p>";</script><div class="ad">Buy   now!</div>
      <p title="a > b">{blocks[3]}</div><div class="comments"><article><p>{paragraph(3) * 9}</article></div>
      <aside>{paragraph(5)}</aside><footer>&copy; us</footer></body></html>""", "\n".join(blocks))


def shop_page(i):
    return (f"<body><nav><a href=/>Start</a></nav><main><section><p>{paragraph(i)}&amp; more&nbsp;&eacute;\n\tso<br>on</p></section>"
            f"<section>{paragraph(i + 1)}<form><input>Sign up</form></section></main><div>Imprint {i}</div>",
            f"{paragraph(i)}& more é so on\n{paragraph(i + 1)}")


def test_articles_of_two_hosts(spark):
    long_notice = "<div class='x7'><p>" + "Our office is closed on all public holidays of this year. " * 30 + "</div>"
    pages = [(f"https://blog.example.org/{i}", *blog_page(i, long_notice if i == 4 else "")) for i in range(12)]
    pages += [(f"https://shop.example.org:80/{i}?q", *shop_page(i)) for i in range(5)]
    pages += [(None, None, ""), ("x", "", ""), ("https://a.example", "<nav>menu</nav>", ""),
              ("https://b.example", "no markup  at all", "no markup at all")]
    pages = [(k, *p) for k, p in enumerate(pages)] + [(0, *pages[0])]
    df = spark.createDataFrame(pages, "page_key int, url string, html string, want string")
    got = extract_main_text(df).collect()
    assert len(got) == len(pages)
    for r in got:
        assert r.text == r.want, r.url


@pytest.mark.parametrize("html,text", [
    ("<p>a<!", "a"), ("<a <b", ""), ("a < b", "a < b"), ("<script>x", ""), ("<!--x", ""), ("<!-- a > b -->c", "c"),
    ("<p title='a>b'>q", "q"), ("<li>a<li>b<ul><li>c</ul>d", "a\nb\nc\nd"), ("<table><tr><td>a<td>b</table>", "a\nb"),
    ("wo<b>r</b>d<br>s", "word s"), ("<div>" * 5000 + "deep", "deep"), ("<a \"" * 50_000, ""), ("<TITLE>t</TITLE><P>a", "a"),
    ("<p hidden>no<p>yes", "yes"), ("<header>x</header><article><header><h1>T</h1></header>a</article>", "T\na")])
def test_odd_markup(html, text):
    page = Page(html)
    page.scores()
    assert page.text(0) == text


def test_no_pages(spark):
    empty = spark.createDataFrame([], "page_id int, url string, html string, text string")
    got = extract_main_text(empty)
    assert got.collect() == [] and got.columns == ["page_id", "url", "text"]
