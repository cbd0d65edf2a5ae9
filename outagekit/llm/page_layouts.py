"""Annotated page layouts from which the article extractor learns.

The pages are made up: common arrangements of menus, headers, footers, sidebars, notices, adverts, forms and reader
comments around an article (a few pages have none), with random words, in semantic elements, in `div`s with telling class names or in
plain `div`s. Every block of article text begins with MARK.
"""

from __future__ import annotations

import random

MARK = "\ue000"
_SYLLABLES = "an be chi da el for ga hin is jo ka lu men no or pa qui re sta ti um ve wor xi yo zu é ö ñ ción ung".split()


class _Writer:
    def __init__(self, rng: random.Random):
        self.rng = rng
        self.style = rng.choice(["semantic", "semantic", "classes", "classes", "plain"])

    def words(self, least: int, most: int) -> list[str]:
        return ["".join(self.rng.choices(_SYLLABLES, k=self.rng.randint(1, 4))) for _ in range(self.rng.randint(least, most))]

    def sentence(self, least: int = 4, most: int = 25) -> str:
        words = self.words(least, most)
        if len(words) > 8:
            words[len(words) // 2] += ","
        return " ".join(words).capitalize() + self.rng.choice("...!?")

    def prose(self, least: int = 1, most: int = 9) -> str:
        return " ".join(self.sentence() for _ in range(self.rng.randint(least, most)))

    def links(self, least: int = 3, most: int = 12) -> str:
        items = [f'<a href="/{k}">{" ".join(self.words(1, 4))}</a>' for k in range(self.rng.randint(least, most))]
        return "<ul><li>" + "</li><li>".join(items) + "</li></ul>" if self.rng.random() < 0.7 else self.rng.choice([" | ", " "]).join(items)

    def box(self, inner: str, tag: str, *names: str) -> str:
        """A box in the page's style: the element made for it, or a div with or without a telling name."""
        name = self.rng.choice(names)
        attribute = self.rng.choice(['class="{}"', 'id="{}"', 'class="box {}"', 'class="{}-wrap"', "class={}"]).format(name)
        if self.style == "semantic" and tag != "div":
            return f"<{tag}{' ' + attribute if self.rng.random() < 0.3 else ''}>{inner}</{tag}>"
        if self.style == "plain" and tag != "div" and self.rng.random() < 0.6:
            return f"<div>{inner}</div>"
        return f"<div {attribute}>{inner}</div>"

    def advert(self) -> str:
        text = self.rng.choice([self.sentence(2, 14), self.prose(1, 3), f'<a href="/x">{self.sentence(2, 9)}</a>', f"<p>{self.sentence()}</p>"])
        return f'<div class="{self.rng.choice(["ad", "ads", "advert", "banner", "promo", "sponsored", "ad-slot", "teaser"])}">{text}</div>'

    def comments(self) -> str:
        tag = self.rng.choice(["div", "li", "article"])
        each = [f'<{tag} class="comment"><b>{self.words(1, 1)[0]}</b><p>{self.prose(1, 4)}</p></{tag}>' for _ in range(self.rng.randint(1, 6))]
        inner = f"<h3>{' '.join(self.words(1, 3))}</h3>" * self.rng.randint(0, 1) + "".join(each)
        return f'<{self.rng.choice(["div", "section"])} {self.rng.choice(["id", "class"])}="{self.rng.choice(["comments", "discussion", "replies", "comment-list"])}">{inner}</div></section>'

    def article(self, boxed: bool = True) -> str:
        rng, parts = self.rng, []
        if rng.random() < 0.8:
            parts.append(f"<h1>{MARK}{' '.join(self.words(2, 12))}</h1>")
        for _ in range(rng.choice([1, 1, 2, 3, 5, 8, 14])):
            kind = rng.random()
            if kind < 0.72:
                text = self.prose() if rng.random() < 0.8 else " ".join(self.words(1, 5)) + "."
                if rng.random() < 0.2:
                    text = text.replace(" ", f' <a href="/k">{self.words(1, 1)[0]}</a> ', 1)
                if rng.random() < 0.2:
                    text = f"<b>{text}</b>"
                parts.append(f"<p>{MARK}{text}" + "</p>" * (rng.random() < 0.9))
            elif kind < 0.8:
                parts.append(f"<h2>{MARK}{' '.join(self.words(1, 8))}</h2>")
            elif kind < 0.86:
                parts.append("<ul>" + "".join(f"<li>{MARK}{self.sentence(2, 14)}</li>" for _ in range(rng.randint(2, 6))) + "</ul>")
            elif kind < 0.9:
                parts.append(f"<blockquote>{MARK}{self.prose(1, 3)}</blockquote>")
            elif kind < 0.93:
                parts.append("<table>" + "".join(f"<tr><td>{MARK}{self.words(1, 1)[0]}</td><td>{MARK}{rng.randint(1, 999)}</td></tr>" for _ in range(rng.randint(2, 5))) + "</table>")
            elif kind < 0.97:
                parts.append(self.advert())
            else:
                parts.append(self.box(self.links(2, 5), "aside", "related", "share", "more", "social"))
        inner = "".join(parts)
        if not boxed:
            return inner if rng.random() < 0.7 else MARK + self.prose()
        if rng.random() < 0.3:
            inner = f'<div class="{rng.choice(["content", "entry", "post-body", "text", "inner", "c1"])}">{inner}</div>'
        return self.box(inner, rng.choice(["article", "article", "main"]), "article", "content", "post", "entry-content", "story", "main")

    def page(self) -> str:
        rng = self.rng
        if rng.random() < 0.08:  # nothing but text
            return self.article(boxed=False)

        def some(chance: float, make) -> list[str]:
            return [make()] if rng.random() < chance else []

        above = [
            *some(0.5, lambda: self.box(rng.choice([self.sentence(2, 8), f"<h1>{self.sentence(1, 5)}</h1>{self.links()}"]), "header", "header", "masthead", "topbar")),
            *some(0.8, lambda: self.box(self.links(), "nav", "nav", "menu", "navbar", "main-menu", "breadcrumbs")),
            *some(0.3, lambda: self.box(f"<p>{self.prose(1, 3)}</p>", "div", "cookie", "cookie-notice", "consent", "alert", "notice", "popup")),
            *some(0.5, self.advert),
        ]
        rng.shuffle(above)
        side = self.box(rng.choice([self.links(), f"<h3>{self.sentence(1, 4)}</h3><p>{self.prose(1, 3)}</p>", self.prose(1, 2)]), "aside", "sidebar", "side", "widget", "related")
        below = [
            *some(0.35, lambda: side),
            *some(0.35, self.comments),
            *some(0.25, lambda: f"<form action='/s'><p>{self.sentence(2, 12)}</p><label>{self.words(1, 1)[0]}</label><input name=q></form>"),
            *some(0.25, self.advert),
            *some(0.2, lambda: self.box(self.prose(1, 2), "div", "newsletter", "subscribe", "share", "social")),
        ]
        rng.shuffle(below)
        foot = some(0.85, lambda: self.box(rng.choice([f"&copy; {self.prose(1, 2)}", self.links(), f"<p>{self.prose(1, 3)}</p>", f"{self.links()}<p>{self.sentence()}</p>"]), "footer", "footer", "site-footer", "copyright", "legal"))
        middle = "".join([*some(0.95, self.article), *below])
        if rng.random() < 0.4:
            middle = f'<div class="{rng.choice(["container", "wrapper", "page", "row", "layout"])}">{middle}</div>'
        return "<html><head><title>t</title></head><body>" + "".join([*above, middle, *foot]) + "</body></html>"


def annotated_pages(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [_Writer(rng).page() for _ in range(count)]
