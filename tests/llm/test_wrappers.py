"""Main text of invented pages, whatever varies between the pages of a host."""

from demandlake.llm.wrappers import SUBJECTS, Wrapper, align, extract_main_text, fold, main_text, read_page, slots


def page(title, paragraphs, extra="", end="</body></html>"):
    return (
        f'<!DOCTYPE html><html><head><title>{title}</title><style>p{{}}</style><script>var t="</p>";</script></head><body>'
        '<nav><ul><li><a href="/a">Menu</a></li><li><a href="/b">More</a></li></ul></nav><!-- <p>no</p> --><div class="ad">Buy!</div>'
        f"<article><h1>{title}</h1>{paragraphs}{extra}</article><footer>&copy; someone</footer>{end}"
    )


def test_main_text_of_every_page(spark):
    pages = {
        1: ("http://a.example/1", page("One &amp; two", "<p><b>First\n  part.<br><p>Second é</p>"), "One & two\nFirst part.\nSecond é"),
        2: ("http://a.example/2?x", page("T", "<p>a</p><p>b</p><p>a <i>b</i>c</p>", end=""), "T\na\nb\na bc"),
        3: ("https://A.example/3", page("T", "", '<div class="comments"><p>Nice</p></div><form>Name</form><aside>x</aside>'), "T"),
        4: ("http://b.example", '<body><div id="menu">m</div><div class="text">Only &lt;b&gt;<br>text</div></body>', "Only <b> text"),
        5: (None, None, ""), 6: ("x", "", ""), 7: ("http://c.example/", "plain &amp text", "plain & text"),
        8: ("http://a.example/8", page("Same", "<p>x</p>" * 3000), "Same" + "\nx" * 3000),
    }
    rows = [(i, u, h, "kept") for i, (u, h, _) in pages.items()]
    frame = spark.createDataFrame([*rows, rows[0]], "page_id long, url string, html string, host string")
    found = extract_main_text(frame).collect()
    assert len(found) == len(rows) + 1
    for row in found:
        assert (row["text"], row["host"]) == (pages[row["page_id"]][2], "kept"), row["page_id"]
    assert extract_main_text(frame.limit(0)).count() == 0


def aligned(one, other):
    return align(*[Wrapper(tokens, [()] * len(tokens), []) for tokens in (one, other)]).tokens


def test_groups():
    assert fold(list("xabababy"), [()] * 8)[0] == ["x", ("+", ("a", "b")), "y"]
    assert aligned(["a", "b", "c"], ["a", "c", "d"]) == ["a", ("?", "b"), "c", ("?", "d")]
    assert aligned(["a", ("?", "b"), "c"], ["a", "b", "c"]) == ["a", ("?", "b"), "c"]
    assert aligned(["a", "b", "c"], ["a", ("?", "b"), "c"]) == ["a", ("?", "b"), "c"]
    assert [t for t, _, _ in read_page("<p>a<p>b")] == ["p", "#p", "p", "#p"]
    assert main_text("<p>a</p>", {"#p"}) == "a"


def test_slots_of_optional_repeated_groups():
    assert list(slots([("?", ("+", ("b", "#b", "/b", "#p"))), ("?", "#i"), ("+", ("#u", ("?", "#s")))])) == ["#b", "#p", "#i", "#u", "#s"]


def test_an_empty_page_takes_nothing_from_the_others(spark):
    source = "<article><h1>T</h1>" + "<p><b>x</b><br><p>y</p><p>z</p>" * 3 + "</article>"
    pages = spark.createDataFrame([("http://a.example/1", None), ("http://a.example/2", source)], "url string, html string")
    assert {r["text"] for r in extract_main_text(pages).collect()} == {"", "T" + "\nx\ny\nz" * 3}


def test_pages_without_an_article_keep_their_text(spark):
    rows = [
        (None, "<article><p>a</p></article><p>around</p>", "a"), (None, "<div><p>b</p></div>", "b"), ("odd", "<h1>c</h1>", "c"),
        ("http://a.example/1", "<main><p>d</p></main>", "d"), ("http://a.example/2", "<article>&nbsp;</article><p>e</p>", "e"),
    ]
    pages = spark.createDataFrame(rows, "url string, html string, expected string")
    assert all(r["text"] == r["expected"] for r in extract_main_text(pages).collect())


def test_texts_that_differ_become_slots():
    assert fold(["p", "#p", "p", "#p", "p", "#p"], [(), (1,), (), (1,), (), (2,)]) == ([("+", ("p", "#p"))], [(None,)])
    one, other = Wrapper(["#a", "b", "#b"], [(1,), (), (2,)], [b"x"]), Wrapper(["#a", "#b"], [(1,), (3,)], [b"y"])
    assert align(one, other) == Wrapper(["#a", ("?", "b"), "#b"], [(1,), (), (None,)], [b"x", b"y"])


def test_what_all_pages_of_a_host_share_is_template(spark):
    def source(subject, notice="We have moved."):
        body = f"<h2>Title {subject}</h2>" + f"<p>About {subject}, at length.</p>" * (1 + subject % 3)
        return f'<body><div class="bulletin">{notice}</div><div class="text">{body}</div></body>'

    def text(subject, notice=()):
        return "\n".join([*notice, f"Title {subject}", *[f"About {subject}, at length."] * (1 + subject % 3)])

    rows = [("http://all.example/", source(i), text(i)) for i in range(2 * SUBJECTS)]
    rows += [("http://few.example/", source(i), text(i, ["We have moved."])) for i in range(SUBJECTS - 1)]
    rows += [("http://copies.example/", source(1), text(1, ["We have moved."]))] * 30
    rows += [("http://own.example/", source(i, f"Note {i}"), text(i, [f"Note {i}"])) for i in range(2 * SUBJECTS)]
    pages = spark.createDataFrame(rows, "url string, html string, expected string").repartition(5)
    found = extract_main_text(pages).collect()
    assert len(found) == len(rows)
    assert all(r["text"] == r["expected"] for r in found)
