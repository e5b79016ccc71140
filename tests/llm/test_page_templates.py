"""Templates of web hosts and the tree matching behind them, on pages made up for the tests."""

from __future__ import annotations

import random
from functools import cache

from claimscope.llm.html_text import Alignment, Outline, Page, corresponding, main_text


def _tree(draw, depth=0):
    tag = draw.choice(["div", "ul", "section"])
    inner = "".join(_tree(draw, depth + 1) for _ in range(draw.randint(0, 4))) if depth < 4 else ""
    return f"<{tag}>{draw.choice(['', 'one', 'two'])}{inner}</{tag}>"


def _most_shared(a, b):
    """Simple tree matching as defined: the best way to pair children in order, tried for every two nodes."""
    if a.label != b.label:
        return 0

    @cache
    def best(i, j):
        if i == len(a.children) or j == len(b.children):
            return 0
        return max(best(i + 1, j), best(i, j + 1), _most_shared(a.children[i], b.children[j]) + best(i + 1, j + 1))

    return 1 + best(0, 0)


def test_alignment_shares_as_many_nodes_as_any():
    draw = random.Random(3)
    for _ in range(60):
        a, b = (Page("".join(_tree(draw) for _ in range(3))) for _ in range(2))
        pairs = list(Alignment(Outline(a), Outline(b)).pairs())
        assert len(pairs) == _most_shared(a.root, b.root)
        assert all(x.label == y.label for x, y in pairs)
        assert len({id(x) for x, _ in pairs}) == len({id(y) for _, y in pairs}) == len(pairs)


def test_long_and_deep_pages_align():
    rows = lambda n, word: "".join(f"<li>{word} {i}</li>" for i in range(n))
    long = [Page(f"<ul>{rows(n, word)}<li>Imprint</li></ul>") for n, word in ((10_000, "a"), (9_000, "b"))]
    assert list(corresponding(*long, Outline(long[1])).values()) == [True]
    deep = [Page("<div>" * n + "<p>Imprint</p>" + f"<p>{n}</p>") for n in (1_500, 1_400)]
    assert len(list(Alignment(*map(Outline, deep)).pairs())) == 1_401


def test_hosts_without_telling_elements_keep_only_what_varies(spark):
    """Every element is a div: only the template tells a menu or an imprint from the story."""
    draw = random.Random(8)
    story = lambda i: [f"Part {k} of story {i} {' '.join(draw.choices(['red', 'green', 'blue'], k=9))}" for k in range(draw.randint(1, 6))]
    stories = [story(i) for i in range(30)]
    page = lambda parts: "<div><div>Home</div><div>News</div></div><div>" + "".join(f"<div>{p}</div>" for p in parts) + "<div>Share this</div></div><div>Imprint</div>"
    rows = [(i, f"http://plain/{i}", page(parts), "x", 1) for i, parts in enumerate(stories)]
    rows += [(100 + i, "http://few/", page(stories[i]), "x", 1) for i in range(3)] + [(200, None, page(["lone"]), None, None), (201, "http://plain/", None, None, None)]
    quoting = [[*stories[i], "A quoted passage"] if i < 3 else stories[i] for i in range(5)]
    rows += [(300 + i, f"http://quotes/{i}", page(parts), "x", 1) for i, parts in enumerate(quoting)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, template string, size int")
    found = {r.page_id: r.text for r in main_text(table).collect()}
    assert [found[i] for i in range(30)] == [" ".join(parts) for parts in stories]
    assert [found[300 + i] for i in range(5)] == [" ".join(parts) for parts in quoting]
    assert found[100] == f"Home News {' '.join(stories[0])} Share this Imprint"  # three pages don't make a template
    assert (found[200], found[201]) == ("Home News lone Share this Imprint", "")
    assert main_text(table.limit(0)).count() == 0
