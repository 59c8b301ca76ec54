"""Labelled example pages on which the main-text tagger is trained.

The pages are made up: each puts the same kinds of parts together in another layout. Blocks that belong to
the article carry the class ``labelled``.
"""

from __future__ import annotations

PROSE = (
    "The river had risen during the night, and the lower meadows stood under water.",
    "Nobody in the village could remember a spring as late as this one.",
    "Im Herbst kamen die Händler mit ihren Wagen über den Pass zurück.",
    "La vieille horloge de la gare marquait toujours la même heure.",
    "El puerto despertaba despacio, entre redes mojadas y voces lejanas.",
    "After an hour they reached the ridge. The wind had dropped, and far below a bell was ringing.",
    "Short answer.",
    "Copyright law, cookies and comments were the topics of the day (c) and its sequel.",
    "She wrote down every number twice, once in ink and once in pencil, so that no single mistake could spoil the whole table; "
    "it took longer, but the sums were right when the others had to start again.",
)
#: How pages mark the element that holds the article.
ARTICLES = (
    ("<article>", "</article>"),
    ("<main><article>", "</article></main>"),
    ('<div class="content">', "</div>"),
    ('<div id="post-body">', "</div>"),
    ('<main><div class="entry-content">', "</div></main>"),
    ('<section class="story">', "</section>"),
    ('<div class="wrapper"><div class="article">', "</div></div>"),
    ("<div>", "</div>"),
    ("", ""),
)
MENUS = (
    '<nav><ul><li><a href="/a">Home</a></li><li><a href="/b">News</a></li><li><a href="/c">the</a></li></ul></nav>',
    '<div class="menu"><ul><li><a href="/a">Start</a></li><li><a href="/b">Themen</a></li></ul></div>',
    '<header><h1>The Valley Paper</h1><p>News from the valley since 1950.</p></header>',
    '<header class="site-header"><div class="logo">Valley</div><nav><a href="/a">Accueil</a> <a href="/b">Sport</a></nav></header>',
    '<div id="navigation"><p class="breadcrumb"><a href="/">Home</a> &gt; <a href="/n">News</a></p></div>',
)
#: Parts that can stand before, inside or after the article; {0} is replaced by prose.
EXTRAS = (
    '<div class="ad">{0}</div>',
    '<aside><h2>Popular</h2><p>{0}</p></aside>',
    '<div class="sidebar"><h3>Archive</h3><p>{0}</p><ul><li><a href="/x">March</a></li></ul></div>',
    '<div class="cookie notice"><p>We use cookies. {0}</p><button>Accept</button></div>',
    '<div id="banner" class="alert" role="alert"><p>{0}</p></div>',
    '<form class="newsletter"><p>{0}</p><label>Email</label><input name="m"><button>Send</button></form>',
    '<div class="advert sponsored ads advertisement promo"><p>{0}</p></div>',
    '<div class="related widget"><h3>Related</h3><ul><li><a href="/y">{0}</a></li></ul></div>',
    '<div class="share social"><a href="/s">Share this page</a></div>',
    '<div class="comments"><p>{0}</p></div>',
)
ENDS = (
    '<section id="comments" class="comments"><h2>Comments</h2><div class="comment"><p>{0}</p></div><div class="comment"><p>{1}</p></div></section>',
    '<footer>&copy; valley.example {0}</footer>',
    '<footer><p>{0}</p><p>{1}</p></footer>',
    '<div class="footer"><p>All rights reserved. {0}</p></div>',
    '<ol class="replies discussion"><li class="reply"><p>{0}</p><p>{1}</p></li></ol><footer>{1}</footer>',
)


def article_body(number: int) -> str:
    """A title and paragraphs, a list, quotation, table or subheading, all labelled."""
    prose = [PROSE[(number + k) % len(PROSE)] for k in range(6)]
    others = (
        f'<ul><li class="labelled">{prose[4]}</li><li class="labelled">{prose[5]}</li></ul>',
        f'<blockquote class="labelled"><p>{prose[4]}</p></blockquote>',
        f'<h2 class="labelled">{prose[4][:30]}</h2><p class="labelled">{prose[5]}</p>',
        f'<table class="labelled"><tr><td>{prose[4]}</td><td>12</td></tr></table>',
        f'<pre class="labelled">{prose[4]}</pre>',
        f'<p class="labelled"><b>{prose[4]}<br><p class="labelled">{prose[5]}</p>',
    )
    paragraphs = "".join(f'<p class="labelled">{text}</p>' for text in prose[1 : 2 + number % 3])
    title = f'<h1 class="labelled">{prose[0][:50]}</h1>' if number % 4 else ""
    return title + paragraphs + others[number % len(others)]


def example_pages(count: int = 180) -> list[str]:
    """Pages that combine the parts above in ``count`` ways."""
    pages = []
    for i in range(count):
        begin, end = ARTICLES[i % len(ARTICLES)]
        fill = [PROSE[(i * 3 + k) % len(PROSE)] for k in range(4)]
        before, inside, after = (EXTRAS[(i * step + step) % len(EXTRAS)].format(fill[step % 4]) for step in (1, 2, 4))
        inside = inside if i % 3 == 0 else ""
        later = f'<p class="labelled">{fill[3]}</p>' if inside else ""
        pages.append(
            f"<html><head><title>{fill[0]}</title></head><body>{MENUS[i % len(MENUS)]}{before}"
            f"{begin}{article_body(i)}{inside}{later}{end}{after}{ENDS[i % len(ENDS)].format(*fill)}</body></html>"
        )
    return pages
