"""Made-up page layouts whose main text is known, to train the extraction of main text.

A layout sets sentences of real pages between menus, notices, adverts, forms, sidebars,
comments and footers, under varying tags and names. Elements of the main text carry the
attribute ``data-main``, which no feature looks at.
"""

from __future__ import annotations

import html

import numpy as np

MAIN = " data-main"
MAIN_NAMES = """article content post entry story main-content article-body post-content entry-content body-text blog-post news-text
page-content maintext""".split()
PLAIN_NAMES = "wrapper container row col-8 inner box block c12 module section grid left center layout outer".split()
# What surrounds the main text: tags it may use, names, and how its text is set.
SURROUNDINGS = {
    "menu": ("nav ul div header", "menu nav navbar main-menu site-nav navigation topnav", "links"),
    "breadcrumb": ("nav div ol", "breadcrumb breadcrumbs path", "links"),
    "header": ("header div", "header site-header masthead banner top-bar", "short"),
    "notice": ("div section aside", "cookie-notice consent notice alert gdpr popup message", "sentence"),
    "advert": ("div aside section ins", "ad ads advert advertisement ad-slot sponsored promo banner-ad", "sentence"),
    "form": ("form div", "search login signup newsletter subscribe contact-form", "form"),
    "sidebar": ("aside div td", "sidebar side widget-area rail secondary", "mixed"),
    "related": ("section div ul aside", "related more-stories recommended teasers also-read", "links"),
    "share": ("div ul", "share social share-buttons follow", "links"),
    "comments": ("section div ol", "comments comment-list discussion replies responses disqus", "comments"),
    "footer": ("footer div", "footer site-footer copyright legal colophon bottom", "mixed"),
}
BEFORE = "header menu notice advert breadcrumb form sidebar share".split()
AFTER = "share advert related comments sidebar form notice menu footer".split()


class Layouts:
    """Draws layouts filled with the given texts."""

    def __init__(self, texts: list[str], seed: int):
        self.rng = np.random.default_rng(seed)
        self.texts = [t for t in texts if t] or ["Text of a page."]

    def chance(self, share: float) -> bool:
        return self.rng.random() < share

    def pick(self, options):
        return options[int(self.rng.integers(len(options)))]

    def words(self, low: int, high: int) -> str:
        found = self.pick(self.texts).split() or ["text"]
        start = int(self.rng.integers(len(found)))
        return html.escape(" ".join(found[start:start + int(self.rng.integers(low, high + 1))]), quote=False)

    def open(self, tag: str, names: list[str], named: float, more: str = "") -> str:
        """A start tag, often with a telling name, else with a plain one or none."""
        name = self.pick(names) if self.chance(named) else self.pick([*PLAIN_NAMES, ""])
        if name and self.chance(0.3):
            name += self.pick(["-1", " clearfix", "-wrap", " " + self.pick(PLAIN_NAMES)])
        return f"<{tag}{f' {self.pick(('class', 'class', 'id'))}=\"{name}\"' if name else ''}{more}>"

    def surrounding(self, kind: str) -> str:
        tags, names, content = SURROUNDINGS[kind]
        tag = self.pick(tags.split())
        telling = tag in ("nav", "aside", "header", "footer", "form")
        return self.open(tag, names.split(), 0.5 if telling else 0.85) + getattr(self, content)() + f"</{tag}>"

    def links(self) -> str:
        entries = [f'<a href="/{i}">{self.words(1, 6)}</a>' for i in range(int(self.rng.integers(2, 14)))]
        return "<ul>" + "".join(f"<li>{e}</li>" for e in entries) + "</ul>" if self.chance(0.7) else self.pick([" | ", " ", "<br>"]).join(entries)

    def short(self) -> str:
        return self.pick(["<div>{}</div>", '<a href="/">{}</a>', "<p>{}</p>", "<h2>{}</h2>"]).format(self.words(1, 8))

    def sentence(self) -> str:
        return self.pick(["{}", "<p>{}</p>", '{} <a href="/x">ok</a>', "<div><span>{}</span></div>"]).format(self.words(3, 40))

    def form(self) -> str:
        return f'<label>{self.words(1, 4)}</label><input name="q"><p>{self.words(2, 12)}</p><button>{self.words(1, 2)}</button>'

    def mixed(self) -> str:
        return "".join(self.pick((self.links, self.short, self.sentence))() for _ in range(int(self.rng.integers(1, 5))))

    def comments(self) -> str:
        one = self.pick(['<div class="comment"><b>{}</b><p>{}</p></div>', "<li><span>{}</span><p>{}</p></li>", "<div><div>{}</div><div>{}</div></div>"])
        return self.short() + "".join(one.format(self.words(1, 2), self.words(3, 80)) for _ in range(int(self.rng.integers(1, 12))))

    def main(self) -> str:
        blocks = [f"<h1{MAIN}>{self.words(2, 12)}</h1>"] if self.chance(0.8) else []
        style = self.rng.random()
        for _ in range(int(self.rng.integers(1, 5) if self.chance(0.3) else self.rng.integers(3, 25))):
            text = self.words(1, 120) if self.chance(0.8) else self.words(1, 8)
            if self.chance(0.15):
                text += f' <a href="/y">{self.words(1, 5)}</a> ' + self.words(1, 20)
            kind = self.rng.random()
            if style < 0.15:
                blocks.append(text + "<br><br>")
            elif style < 0.3 and kind < 0.3:
                blocks.append(f"<p{MAIN}><b>{text}<br>")  # never closed
            elif kind < 0.8:
                tag = "div" if style > 0.85 else "p"
                blocks.append(f"<{tag}{MAIN}>{text}</{tag}>")
            elif kind < 0.88:
                blocks.append(f"<{'h2' if kind < 0.85 else 'h3'}{MAIN}>{self.words(1, 8)}</{'h2' if kind < 0.85 else 'h3'}>")
            elif kind < 0.93:
                blocks.append(f"<ul{MAIN}>" + "".join(f"<li{MAIN}>{self.words(2, 25)}</li>" for _ in range(3)) + "</ul>")
            elif kind < 0.96:
                blocks.append(f"<table{MAIN}><tr{MAIN}><td{MAIN}>{self.words(1, 6)}</td><td{MAIN}>{self.words(1, 6)}</td></tr></table>")
            else:
                blocks.append(self.surrounding(self.pick(["advert", "related", "share"])) if self.chance(0.5) else f"<blockquote{MAIN}>{text}</blockquote>")
        return "".join(blocks)

    def page(self) -> str:
        tag = self.pick(["article", "article", "main", "div", "div", "div", "section", "td"])
        body = self.open(tag, MAIN_NAMES, 0.3 if tag in ("article", "main") else 0.7, MAIN) + self.main() + f"</{tag}>"
        before = "".join(self.surrounding(k) for k in BEFORE if self.chance(0.4))
        after = "".join(self.surrounding(k) for k in AFTER if self.chance(0.4))
        for _ in range(int(self.rng.integers(0, 3))):
            inside = self.chance(0.5)
            body = self.open("div", PLAIN_NAMES, 1, MAIN) + (before + body + after if inside else body) + "</div>"
            before, after = ("", "") if inside else (before, after)
        return f"<!DOCTYPE html><html><head><title>{self.words(2, 9)}</title></head><body>{before}{body}{after}</body></html>"
