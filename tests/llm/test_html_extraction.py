import os
import random
import re
import time
from html import unescape

from keelson.llm import html_extraction as he

ARTICLE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
<header><h2>Site</h2></header><nav><ul><li><a href="/">Home {n}</a></li></ul></nav><div class="cookie-notice">We use cookies</div>
<div class="ad">Buy {n}</div><aside>Other {n}</aside>
<article><h1>Title&nbsp;{n}</h1><p><b>First  line&amp;\n more<br>end.<p>Second <i>pa</i>rt {n} &#233;<ul><li>one<li>two</ul>
<form>Sign <input> up</form><div class="comments"><p>Nice!</p></div></article><footer>&copy; Site</footer></body></html>"""


def test_article_without_the_rest():
    assert he.main_text(ARTICLE.format(n=4), []) == "Title 4\nFirst line& more end.\nSecond part 4 é\none\ntwo"
    assert he.main_text(None, []) == he.main_text("", []) == he.main_text("<p> <script>x</script>", []) == ""
    assert he.main_text("<article>cut <b>off", []) == "cut off"
    assert he.main_text("<div>" * 5000 + "deep", []) == "deep"


def test_names_do_not_drop_the_article_or_its_headline():
    inner = "<article><div class='entry-header'><h1>Title</h1></div><p>Text</p><div class='comments'><h3>Replies</h3><article>Nice</article></div></article>"
    for name in ("content no-sidebar", "comments-open", "elementor-widget", "widget", "Header"):
        assert he.main_text(f"<div class='{name}'>{inner}</div>", []) == "Title\nText"
    assert he.main_text(inner.replace("entry-header", "header"), []) == "Title\nText"
    assert he.main_text(f"<div class='sidebar'><article>Teaser</article></div>{inner}", []) == "Title\nText"
    assert he.main_text("<main class='widget'><p>Text</p></main><div class='related'><article>Teaser</article></div>", []) == "Text"


def test_deep_elements_are_closed_and_judged_like_others():
    deep = "<div>" * 150 + "<script>var x</script><nav>Menu</nav>deep" + "</div>" * 150
    assert he.main_text(f"<div>{deep}<p>after</p></div>", []) == "deep\nafter"
    assert he.main_text(f"<div><article>{deep}<p>after</p></article></div>out", []) == "deep\nafter"
    assert he.main_text("<div>" * 150 + "out<article>in</article>", []) == "in"


def test_pages_of_a_host_teach_its_template(spark):
    page = "<body><div><p>Welcome to our site</p></div><div><p>Story {0} begins</p><p>and ends {0}.</p></div><div>All rights reserved</div>"
    rows = [(i, "http://a.example.com/%d" % i, page.format(i)) for i in range(30)]
    rows += [(50, "http://b.example.com/", "<p>alone</p>"), (51, None, "<p>no url</p>"), (52, "http://a.example.com/", None), (0, rows[0][1], rows[0][2])]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id bigint, url string, html string, templates string")
    got = {r.page_id: r.text for r in he.extract_main_text(pages.drop("templates")).collect()}
    assert all(got[i] == f"Story {i} begins\nand ends {i}." for i in range(30))
    assert (got[50], got[51], got[52]) == ("alone", "no url", "")
    assert he.extract_main_text(pages.drop("templates").limit(0)).count() == 0


def test_a_story_on_many_pages_is_no_template(spark):
    page = "<body><div>Welcome</div><div>Day {0}</div><div>{1}</div>"
    frame = lambda stories: spark.createDataFrame(
        [(i, f"http://a.example.com/{i}", page.format(i, x)) for i, x in enumerate(stories)], "page_id bigint, url string, html string")
    stories = [f"Story {i}" for i in range(30)]
    trees = he.host_templates(frame(stories), "page_id", "url", "html").first().templates
    sampled = [i for i, x in enumerate(stories) if any(str(he.zlib.crc32(x.encode())) in t for t in trees)]
    assert 1 < len(sampled) <= 4
    for i in {*sampled, *range(6)}:
        stories[i] = "Shared story"
    got = {r.page_id: r.text for r in he.extract_main_text(frame(stories)).collect()}
    assert got == {i: f"Day {i}\n{x}" for i, x in enumerate(stories)}


def test_slots_that_vary_decide_within_a_marked_article():
    page = ("<body>Visitor {0}<div class='post n{0}'><article><div>Terms apply</div><div><h1>Title {0}</h1><p>Shared passage</p><p>Text {0}</p></div>"
            "</article></div><p>Late news {0}</p>All rights reserved")
    templates = [he._skeleton(page.format(n)) for n in (1, 2, 3)]
    assert he.main_text(page.format(9), templates) == "Title 9\nShared passage\nText 9"
    assert he.main_text(page.format(1), templates[:1]) == "Terms apply\nTitle 1\nShared passage\nText 1"
    unmarked = page.replace("article", "section")
    templates = [he._skeleton(unmarked.format(n)) for n in (1, 2, 3)]
    assert he.main_text(unmarked.format(9), templates) == "Visitor 9\nTitle 9\nShared passage\nText 9\nLate news 9"


def most_pairs(page, template):
    """Size of the best matching, by trying all ways to pair the slots below in order."""
    def best(kids, others):
        if not kids or not others:
            return 0
        paired = most_pairs(kids[0], others[0]) + best(kids[1:], others[1:]) if kids[0].label == others[0].label else 0
        return max(paired, best(kids[1:], others), best(kids, others[1:]))

    return 1 + best([*page.kids.values()], [*template.kids.values()])


def test_matching_pairs_the_most_slots_in_order():
    page, template = "<ul><li>a</ul><p>b</p><table><td>c</table>", "<ol><li>x</ol><table><td>c</table><p>y</p>"
    pairs = he._match(he._Page(page).slots[0], he._tree(he._skeleton(template)))
    assert {slot.label for slot, _ in pairs} == {"", "table.", "td."}
    rng = random.Random(3)
    grow = lambda depth: "".join(f"<{t}>{rng.choice('xy')}{grow(depth - 1)}</{t}>" for t in rng.sample(
        ["div", "section", "ul", "table", "pre"], rng.randint(0, 4))) if depth else ""
    for _ in range(60):
        page, template = he._Page(grow(3)), grow(3)
        pairs = he._match(page.slots[0], he._tree(he._skeleton(template)))
        assert len(pairs) == len({n for _, n in pairs}) == most_pairs(page.slots[0], he._Page(template).slots[0])


def test_what_stands_inside_a_line_does_not_split_it():
    for inside in ("<svg><title>x</title></svg>", "<svg/>", "<script>if (a < b) x('</p>')</script>", "<button><div>Like</div></button>", "<!-- > -->",
                   "<select><option>a<option>b</select>", "<noscript><img src=x></noscript>", "<textarea>\n</textarea>"):
        assert he.main_text(f"<p>one {inside} two</p><p>three", []) == "one two\nthree", inside
    assert he.main_text("<p>super<wbr>man<img src='a>b' alt=\"'\">kind 3 < 4 &lt;b&gt; <?x?></ >", []) == "supermankind 3 < 4 <b>"
    assert he.main_text("<div>a <button>b</div>c<li><p>e<li>f", []) == "a\nc\ne\nf"


def test_broken_pages_take_time_in_proportion_to_their_length():
    started = time.monotonic()
    for part in ("<a ", '<a b="', "<a b='", "<!--", "<!", "</", "<div", "<div>", "<main>", "<article class=ad>", "<p>x", "<title>", "<script>", "<svg>",
                 "<div class='", "&amp", "<b a=", "</div>x", "<li><ul>x"):
        page = "<p>kept</p>" + part * (200_000 // len(part))
        assert he.main_text(page, [he._skeleton(page)]).startswith("kept")
    assert time.monotonic() - started < 30


def test_given_pages_keep_all_paragraphs(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    html = {r.page_id: r.html for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    rows = he.page_texts(spark, folder).collect()
    assert len(rows) == len(html)
    for r in rows:
        inner = re.search(r"<article>(.*)</article>", html[r.page_id], re.S).group(1)
        assert re.sub(r"\s", "", r.text) == re.sub(r"\s", "", unescape(re.sub(r"<[^>]*>", "", inner))) and r.n_chars == len(r.text)
