import random

from stationkit.llm import html_text


def longest(a, b):
    if not a or not b:
        return 0
    return 1 + longest(a[1:], b[1:]) if a[0] == b[0] else max(longest(a[1:], b), longest(a, b[1:]))


def test_shared_lines_are_a_longest_common_subsequence():
    draw = random.Random(4)
    cases = [([1, 2, 3, 2, 4], [2, 3, 9, 4, 2]), ([], [1]), ([1, 1, 1], [1, 1]), ([5, 6], [6, 5])]
    cases += [([draw.randrange(4) for _ in range(draw.randrange(9))], [draw.randrange(5) for _ in range(draw.randrange(9))])
              for _ in range(200)]
    for a, b in cases:
        shared = [a[i] for i in sorted(html_text.shared_lines(a, b))]
        rest = iter(b)
        assert len(shared) == longest(a, b) and all(line in rest for line in shared)


def test_the_comparison_decides_and_markup_corrects_it():
    frame = "<div>Site name</div>{}<div>All rights</div>"
    other = html_text._hashes(html_text.page_lines(frame.format("<p>Another story</p><p>A common saying</p>")))
    for body, text in (("<p>Story</p>", "Story"), ("<div>Story</div><article>Summary</article>", "Story Summary"),
                       ("<article>Story<p>A common saying</p></article>", "Story A common saying"),
                       ("<p>Story</p><p>A common saying</p><nav>Own menu</nav>", "Story")):
        assert html_text.main_text(frame.format(body), other) == text


def test_long_pages_are_compared_whole():
    lines = list(range(200_000))
    assert html_text.shared_lines([-1, *lines, -2], [-3, -1, *lines[:9], -2]) == {*range(10), len(lines) + 1}


def test_main_text(spark):
    article = ("<html><head><title>T</title><script>var t='</p>'</script></head><body><nav>Menu</nav><article><h1>A &amp; B</h1>"
               "<p>One <b>bo</b>ld\n  line<br>two<p>Same words<form>Name</form><div class='user-comments'>Nice!</div></article>"
               "<footer>Foot</footer></body></html>")
    plain = "<body><div>Site name</div><p>Words of page {}</p><div>All rights</div><div id=sidebar>Links</div>"
    rows = [(1, "http://a.example/x/1", article), (2, "http://www.b.example/y/1", plain.format("one")),
            (3, "http://b.example/y/2?q=1", plain.format("two")), (4, "http://c.example/", plain.format("three")),
            (5, None, None), (6, "http://[bad", ""), (1, "http://a.example/x/1", article)]
    found = html_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    texts = {r.page_id: r.text for r in found}
    assert len(found) == len(rows)
    assert texts == {1: "A & B One bold line two Same words", 2: "Words of page one", 3: "Words of page two",
                     4: "Site name Words of page three All rights", 5: "", 6: ""}


def test_articles_within_furniture_do_not_hide_the_text():
    page = "<div>Long story</div><section class=comments><article>Nice!</article></section><div>Site name</div>"
    shared = html_text._hashes(html_text.page_lines("<div>Site name</div>"))
    assert html_text.main_text(page, shared) == "Long story"


def test_names_of_layouts_do_not_mark_furniture():
    for page in ("<article class='post has-sidebar'>Story</article>", "<div class='site with-sidebar'><article>Story</article></div>",
                 "<div class='right-sidebar'><article>Story</article><div class=sidebar>Links</div></div>",
                 "<div id=banner><main>Story</main></div><p>A longer line of other words</p>",
                 "<article>Story</article><div class='left sidebar'><article>Tip</article></div>",
                 "<article>Story<div class='site-footer'>Foot</div></article><div class=comments><article>I liked it</article></div>"):
        assert html_text.main_text(page, []) == "Story"


def test_forms_and_names_around_the_text_do_not_empty_it():
    for page in ("<body><form><article>Story</article></form></body>", "<form id=page><nav>Menu</nav><div>Story</div></form>",
                 "<article><p class='search'>Story</p><form>Your name</form></article>",
                 "<article>Story<p class='advert'>Buy this</p></article><form><p>Your name</p></form>"):
        assert html_text.main_text(page, []) == "Story"
