"""Page texts and vector links on rows that the tests build."""

import re

import numpy as np

from tessera.llm import pages, vectors

BODY = "<p>First &amp; longest paragraph\n of the  article, with <b>bold</b>er words.</p><p>Short.<br>Next line</p>"
PAGE = f"""<html><head><title>T</title><style>p{{}}</style></head><body><nav><a href=/>Home</a></nav><div class="ad">Buy now, buy a lot of things now</div>
<article><h1>Headline</h1>{BODY}<form>Write to us</form><div id="comments"><p>Nice article, thanks a lot!</p></div></article><footer>Imprint</footer></body></html>"""
TEXT = "First & longest paragraph of the article, with bolder words. Short. Next line"


def test_article_text():
    assert pages.article(PAGE) == f"Headline {TEXT}"
    assert pages.article(f"<body><ul><li><a href=/>One</a><li><a>Two</a></ul><div><div>{BODY}</div></div><footer>x</footer>") == TEXT
    assert pages.article("") == "" and pages.article("<nav>only a menu</nav>") == "" and pages.article("<" * 1000).strip("<") == ""
    assert len(pages.article("<div>" * 5000 + "deep text")) == 9


def test_story_is_found_by_density():
    part = lambda n, times=4: f"<p>Part{n} {'some words of the story, which goes on for a while. ' * times}</p>"
    cards = "".join(f'<article><h3><a href="/{i}">Card{i}</a></h3><p>Short teaser.</p></article>' for i in range(8))
    links = "<ul>" + "".join(f'<li><a href="/{i}">Link{i} elsewhere</a></li>' for i in range(6)) + "</ul>"
    story = ["Head1", "Part1", "Part2", "Part3"]
    found = lambda body: re.findall(r"(?:Head|Part|Card|Link)\d", pages.article(f"<body>{body}</body>"))
    assert found(f"<div>{cards}</div><div><h1>Head1</h1>{part(1)}{part(2)}{part(3)}</div>") == story
    assert found(f"<article><h2>Head1</h2>{part(1)}</article><article>{part(2, 2)}</article><article>{part(3)}</article>{links}") == story
    assert found(f"<main><h1>Head1</h1><div>{part(1)}{links}{part(2)}</div><div>{part(3, 1)}</div>{links}</main>") == story
    assert found(f"<div>{links}</div><div><h1>Head1</h1>{part(1)}{part(2)}{part(3, 1)}</div>") == story


def test_pages_keep_other_columns(spark):
    rows = spark.createDataFrame([(1, PAGE, "old"), (2, None, None), (2, None, None)], "page_id long, html string, text string")
    assert sorted((r.page_id, r.text) for r in pages.extract_text(rows).collect()) == [(1, f"Headline {TEXT}"), (2, ""), (2, "")]
    assert pages.extract_text(rows.limit(0)).count() == 0


def test_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", 40)  # so that large groups are cut into blocks
    rng = np.random.default_rng(2)
    centre = rng.standard_normal((6, 16))
    x = np.concatenate((np.repeat(centre, 30, 0) + rng.standard_normal((180, 16)) * 0.1, np.repeat(centre[:1], 60, 0) + rng.standard_normal((60, 16)) * 0.02, np.repeat(centre[:2], 4, 0)))
    rows = [(i, [float(v) for v in r], i % 2) for i, r in enumerate(x)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] * 16]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, rows[0][1], None), rows[3]]
    got = {r.vec_id: (r.n_links, r.component_id) for r in vectors.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (np.arange(len(x))[:, None] % 2 == np.arange(len(x)) % 2)
    root = np.arange(len(x))
    while (new := np.where(near, root, len(x)).min(1)).tolist() != root.tolist():
        root = new
    assert got == {i: (int(near[i].sum()) - 1, int(root[i])) for i in range(len(x))} | {i: (0, i) for i in [*range(1000, 1000 + len(odd)), 2000]}
