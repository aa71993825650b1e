"""Labelled pages for training the main-text model.

All pages are made up for this purpose.  Each layout stands for a common kind of page;
``{p}`` is a paragraph, ``{s}`` a short phrase, ``{l}`` a list of links, ``{c}`` a name for
reader comments and ``{n}`` a name that says nothing.
``data-content`` marks what is main text.
"""

from __future__ import annotations

import random
import re

HEAD = "<html><head><title>{s}</title><style>p{}</style><script>var x=1;</script></head><body>"

LAYOUTS = (
    # News page: menu, advert, article, footer.
    HEAD + '<nav><ul>{l}</ul></nav><div class="ad">{s}</div><article data-content="yes"><h1>{s}</h1><p><b>{s}<br><p>{p}</p>'
    "<p>{p}</p><p>{s}</p><p>{p}</p></article><footer>&copy; {s}</footer></body></html>",
    # A short article between the same parts.
    HEAD + '<nav><ul>{l}</ul></nav><div class="ad advert">{s}</div><article data-content="yes"><h1>{s}</h1><p>{s}</p>'
    "</article><footer>{s}</footer></body></html>",
    # Site header, sidebar and reader comments.
    HEAD + '<header class="site-header banner"><a href="/">{s}</a><p>{s}</p></header><div class="wrapper"><main data-content="yes">'
    '<h1>{s}</h1><p>{p}</p><h2>{s}</h2><p>{p}</p><ul><li>{s}</li><li>{s}</li></ul><blockquote>{p}</blockquote></main>'
    '<aside class="sidebar related"><h3>{s}</h3><ul>{l}</ul><p>{s}</p></aside></div><section id="comments" class="comments">'
    '<h3>{s}</h3><div class="comment"><p>{p}</p></div><div class="comment"><p>{s}</p></div></section>'
    "<footer><p>{s}</p><ul>{l}</ul></footer></body></html>",
    # Only div elements, told apart by their classes and lengths.
    HEAD + '<div id="header"><div class="logo">{s}</div><div class="menu">{l}</div></div><div class="cookie notice consent">{p}</div>'
    '<div id="content" class="post entry main article" data-content="yes"><h1>{s}</h1><div>{p}</div><div>{p}</div><p>{s}</p></div>'
    '<div class="sidebar widget"><div>{s}</div>{l}</div><div class="promo advertisement sponsored">{p}</div>'
    '<div id="footer" class="footer copyright">{s} {l}</div></body></html>',
    # Notices, forms and sharing links inside the article.
    HEAD + '<div role="banner" class="topbar">{s}</div><div role="navigation" class="nav breadcrumb">{l}</div>'
    '<article class="article story" data-content="yes"><header><h1>{s}</h1></header><p>{p}</p>'
    '<div class="share social" data-content="no">{l}</div><div class="ad" data-content="no"><p>{s}</p></div><p>{p}</p>'
    '<form class="newsletter subscribe signup" data-content="no"><label>{s}</label><input><button>{s}</button></form>'
    '<aside class="related" data-content="no"><p>{s}</p>{l}</aside><p>{p}</p><table><tr><td>{s}</td><td>{s}</td></tr></table>'
    '<footer data-content="no"><p>{s}</p></footer></article><div class="notice alert cookie"><p>{s}</p></div>'
    '<div class="modal popup"><p>{s}</p><form><p>{s}</p></form></div></body></html>',
    # A blog post with replies.
    HEAD + '<header><h2>{s}</h2><nav>{l}</nav></header><section class="post body text" data-content="yes"><h1>{s}</h1><p>{p}</p><pre>{s}</pre>'
    '<p>{p}</p><ol><li>{p}</li><li>{s}</li></ol></section><div class="comments replies discussion"><ul><li><p>{p}</p></li><li><p>{s}</p></li></ul>'
    '<form><textarea>{s}</textarea></form></div><aside><p>{p}</p></aside><footer><div>{s}</div></footer></body></html>',
    # Reader comments under names of all kinds, after the main text and inside it.
    HEAD + '<nav>{l}</nav><article data-content="yes"><h1>{s}</h1><p>{p}</p><p>{p}</p></article><section class="{c}"><h2>{s}</h2>'
    '<div class="{c}"><p>{p}</p></div><div class="{n}"><p>{s}</p></div></section><footer>{s}</footer></body></html>',
    HEAD + '<header>{s}</header><main><article data-content="yes"><h1>{s}</h1><p>{p}</p><p>{s}</p></article><div id="{c}"><ol>'
    '<li><p>{p}</p></li><li class="{n}"><span>{s}</span><p>{s}</p></li></ol></div></main></body></html>',
    HEAD + '<article data-content="yes"><h1>{s}</h1><p>{p}</p><p>{p}</p><section class="{c} {n}" data-content="no"><h3>{s}</h3>'
    '<article><p>{p}</p></article><article><p>{s}</p></article></section></article><footer>{s}</footer></body></html>',
    HEAD + '<article data-content="yes"><h1>{s}</h1><p>{p}</p><p>{p}</p></article><section class="{n}"><h2>{s}</h2>'
    '<div class="{n}"><p>{p}</p></div><div class="{n}"><p>{p}</p></div></section><footer>{s}</footer></body></html>',
    # A page without main text.
    HEAD + '<nav><ul>{l}</ul></nav><div class="menu"><ul>{l}</ul></div><footer>{s}</footer></body></html>',
)


#: Names that pages give to what readers wrote.
COMMENT_NAMES = (
    "comments comment responses response replies reply discussion feedback reactions thread reviews disqus respond talkback "
    "guestbook conversation opinions"
).split()


def labelled_pages(copies: int = 20) -> list[str]:
    """The layouts filled with words of random lengths, the same ones each time."""
    draw = random.Random(0)

    def words(least: int, most: int) -> str:
        return " ".join("w" * draw.randint(2, 9) for _ in range(draw.randint(least, most)))

    def fill(match: re.Match) -> str:
        kind = match[1]
        if kind == "l":
            return "".join(f'<li><a href="/">{words(1, 2)}</a></li>' for _ in range(draw.randint(3, 7)))
        if kind == "c":
            return draw.choice(COMMENT_NAMES)
        if kind == "n":
            return "x" + "".join(draw.choices("bcdfghjk", k=6))
        return words(15, 90) if kind == "p" else words(1, 12)

    return [re.sub(r"\{([pslcn])\}", fill, layout) for layout in LAYOUTS for _ in range(copies)]
