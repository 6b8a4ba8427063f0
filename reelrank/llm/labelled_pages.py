"""Labelled sample pages for learning what the main text of a web page looks like.

Pages are put together from parts that sites use, with invented words: in semantic markup, in class-based markup,
and in plain markup whose tags and class names say nothing.
Each part is marked as main text or not, so every block of a sample page has a known label.
"""

from __future__ import annotations

import random

SYLLABLES = "ba be do fi ga hu ka lo mi na po ra se ti vu wa ze ler ton mar sin".split()
#: Attribute that marks the main parts of a sample page; with the value "no", a part inside one that isn't main text.
MARK = "data-main"

#: Markup around an article: text before and after its parts.
ARTICLES = ["<article {m}>|</article>", "<main><article {m}>|</article></main>", '<div class="content" {m}>|</div>',
            '<div id="main"><div class="post entry-content" {m}>|</div></div>', "<main {m}>|</main>",
            '<div class="article-body" {m}>|</div>', "<section {m}>|</section>", "<div {m}>|</div>", '<div class="story text" {m}>|</div>']
PARAGRAPHS = ["<p>{long}</p>", "<p>{long}<br>{long}", "<p><b>{long}<br>", "<p>{short}</p>", "<p>{word}.</p>", "<h2>{short}</h2>",
              "<ul><li>{short}</li><li>{long}</li></ul>", "<blockquote>{long}</blockquote>", "<p>{long} <a href='/x'>{word}</a> {long}</p>",
              "<pre>{short}</pre>", "<table><tr><td>{word}</td><td>{short}</td></tr></table>", "<div>{long}</div>", "<h3>{word}</h3>"]
#: Parts around the article, by where they stand.
ABOVE = ["<nav><ul>{links}</ul></nav>", '<div class="menu nav"><ul>{links}</ul></div>', "<header><h1>{word}</h1><p>{short}</p></header>",
         '<div class="header top">{short}</div>', '<div class="ad">{long}</div>', '<div class="advert banner">{short}</div>',
         '<div class="cookie notice">{long}<button>{word}</button></div>', '<div id="breadcrumb">{links}</div>',
         "<form action='/s'><label>{word}</label><input name='q'><button>{word}</button></form>", '<div role="navigation">{links}</div>',
         '<div class="sponsored promo"><p>{long}</p></div>', '<div class="alert consent"><p>{short}</p></div>', "<aside><p>{long}</p></aside>"]
INSIDE = ['<div class="ad">{long}</div>', '<aside class="related"><h3>{short}</h3><ul>{links}</ul></aside>', '<div class="share social">{links}</div>',
          '<div class="newsletter signup"><form><p>{short}</p><input></form></div>', '<section class="comments"><p>{long}</p><p>{short}</p></section>',
          "<nav>{links}</nav>", '<div class="comment"><b>{word}</b><p>{long}</p></div>', '<div class="advertisement"><p>{short}</p></div>']
BELOW = ["<footer>&copy; {short}</footer>", '<div class="footer">&copy; {word} &middot; {long}</div>', '<section id="comments"><h2>{word}</h2><p>{long}</p><p>{long}</p></section>',
         '<div class="comments"><div class="comment"><p>{long}</p></div></div>', '<ol class="comment-list"><li><p>{long}</p></li></ol>', '<div class="sidebar"><h3>{word}</h3><p>{long}</p></div>',
         "<aside><h3>{word}</h3><ul>{links}</ul></aside>", '<div class="widget related">{links}</div>', "<footer><nav>{links}</nav><p>{short}</p></footer>",
         '<div id="disqus_thread"><p>{long}</p></div>', '<div class="legal copyright"><p>{long}</p></div>', '<form class="reply"><p>{short}</p><textarea>{short}</textarea></form>']

#: The same for pages whose markup says nothing: there, only lengths, links and order tell the parts apart.
PLAIN_ARTICLES = ["<div {m}>|</div>", "<div><div {m}>|</div></div>", '<div class="{word}" {m}>|</div>', "<td {m}>|</td>"]
PLAIN_PARAGRAPHS = ["<p>{long}</p>", "<div>{long}</div>", "<p>{long}<br>{long}", "<p>{long} <a href='/x'>{word}</a> {long}</p>",
                    "<h2>{short}</h2><p>{long}</p>", "<p>{short}</p><p>{long}</p>"]
PLAIN_ABOVE = ["<div>{word} {word}</div>", "<div>{short}</div>", "<div><ul>{links}</ul></div>", '<div class="{word}">{links}</div>',
               "<table><tr><td><a href='/'>{word}</a></td><td><a href='/b'>{short}</a></td></tr></table>", "<div><ul>{links}{links}{links}</ul></div>"]
PLAIN_BELOW = ["<div>{short}</div>", "<div>{word} {word} {word}</div>", "<div>&copy; {short}</div>", "<div><ul>{links}</ul></div>",
               '<div class="{word}"><p>{short}</p>{links}</div>']

#: Chance that a plain page follows a page with telling markup.
PLAIN_SHARE = 0.5


def sample_pages(count: int = 400, seed: int = 1) -> list[str]:
    """``count`` sample pages with telling markup and about half as many plain ones, always the same for a seed."""
    draw = random.Random(seed)

    def word() -> str:
        return "".join(draw.choices(SYLLABLES, k=draw.randint(1, 4)))

    def sentence(low: int, high: int) -> str:
        return " ".join(word() for _ in range(draw.randint(low, high))).capitalize() + draw.choice(["", ".", ".", "."])

    def fill(part: str) -> str:
        while "{" in part:
            for slot, text in (("{long}", sentence(12, 90)), ("{short}", sentence(2, 9)), ("{word}", word()),
                               ("{links}", "".join(f"<li><a href='/{i}'>{word()}</a></li>" for i in range(draw.randint(2, 8))))):
                part = part.replace(slot, text, 1)
        return part

    def some(parts: list[str], most: int) -> list[str]:
        return [fill(p) for p in draw.sample(parts, draw.randint(0, most))]

    def plain_page() -> str:
        start, end = fill(draw.choice(PLAIN_ARTICLES).replace("{m}", MARK)).split("|")
        title = fill(draw.choice(["", "<h1>{short}</h1>"]))
        body = "".join(fill(draw.choice(PLAIN_PARAGRAPHS)) for _ in range(draw.randint(1, 12)))
        return f"<html><body>{''.join(some(PLAIN_ABOVE, 3))}{start}{title}{body}{end}{''.join(some(PLAIN_BELOW, 3))}</body></html>"

    pages = []
    for _ in range(count):
        start, end = draw.choice(ARTICLES).format(m=MARK).split("|")
        body = [fill(p) for p in draw.choices(PARAGRAPHS, draw.choices(range(1, 14), k=len(PARAGRAPHS)), k=draw.randint(1, 12))]
        for part in some(INSIDE, 2):
            body.insert(draw.randint(0, len(body)), part.replace(">", f' {MARK}="no">', 1))
        title = fill("<h1>{short}</h1>") if draw.random() < 0.7 else ""
        if draw.random() < PLAIN_SHARE:
            pages.append(plain_page())
        pages.append(f"<html><head><title>{sentence(2, 12)}</title></head><body>{''.join(some(ABOVE, 4))}{start}{title}{''.join(body)}{end}"
                     f"{''.join(some(BELOW, 4))}</body></html>")
    return pages
