"""Generate synthetic HTML pages with random layouts for training data augmentation.

A small set of labelled pages tends to share one template, which a model would overfit. This module
randomizes the tags, class names and boilerplate around a known article, preserving its label.
"""

from __future__ import annotations

import random
import string
from collections.abc import Sequence
from html import escape

# Common HTML tags and class/id names for each page part.
PAGE_PARTS = {
    "header": ("header", "header site-header masthead banner topbar top logo"),
    "menu": (
        "nav",
        "nav navbar navigation menu main-menu top-menu breadcrumbs pagination links",
    ),
    "sidebar": (
        "aside",
        "sidebar side widget rail complementary related related-posts popular",
    ),
    "notice": (
        "dialog aside",
        "cookie-notice cookies consent alert modal popup notice disclaimer",
    ),
    "advert": (
        "aside",
        "ad ads advert ad-slot inline-ad ad-container banner promo sponsored",
    ),
    "sharing": (
        "footer aside",
        "share sharing social social-share tags post-tags author-bio",
    ),
    "form": ("form", "newsletter signup subscribe login search contact-form"),
    "comments": (
        "section",
        "comments comment-list comments-area user-comments post-comments replies discussion"
        " responses reviews disqus kommentare commentaires comentarios",
    ),
    "comment": ("article", "comment comment-body reply"),
    "footer": ("footer", "footer site-footer foot copyright legal colophon bottom"),
    "story": ("article", "article post entry story blog-post news-item"),
    "body": (
        "section div",
        "content entry-content post-body article-body story-text text prose",
    ),
    "main": ("main", "main content main-content primary"),
    "frame": ("div", "page layout container wrapper row column site"),
    "inset": ("figure", "highlight table-wrap quote note figure block chapter"),
}
_ALL_NAMES = [name for _, names in PAGE_PARTS.values() for name in names.split()]
_QUALIFIERS = "has with no category tag topic".split()

# HTML templates for a single article block.
_BLOCK_MARKUP = (
    "<h2{1}>{0}</h2> <h3{1}>{0}</h3> <ul><li>{0}</ul> <ol><li>{0}</ol> <pre>{0}</pre>"
    " <blockquote>{0}</blockquote> <blockquote><p>{0}</p></blockquote> <table><tr><td>{0}</table>"
    " <figure><figcaption>{0}</figcaption></figure> <dl><dd>{0}</dl> <p><a>{0}</a></p>"
).split()


class SyntheticLayout(random.Random):
    """Page generator for one synthetic site, with fixed rates of semantic tags and class names."""

    def __init__(self, seed: int):
        super().__init__(seed)
        self.semantic, self.telling = self.choice([0, 0.5, 1]), self.choice(
            [0, 0.7, 1, 1]
        )

    def page(self, article: Sequence[str]) -> str:
        """Build a page whose main content is exactly the text blocks in ``article``."""
        blocks = list(map(escape, article))
        if self._odds(0.05):
            plain = "".join(
                map(self.choice(["<p>{}", "{}<br>", "<div>{}</div>"]).format, blocks)
            )
            return self.choice([plain, self._box("story", plain)])
        story = self._story(blocks) if blocks else ""
        if self._odds(0.05):
            return story
        middle = story + self._some(
            sharing=0.2, sidebar=0.2, form=0.1, advert=0.1, comments=0.6
        )
        if self._odds(0.7):
            middle = self._box("main", self._some(menu=0.15, advert=0.1) + middle)
        middle = self._some(sidebar=0.2) + middle + self._some(sidebar=0.4)
        top = self._some(header=0.6, menu=0.6, notice=0.3, advert=0.4)
        bottom = self._some(form=0.1, footer=0.85, notice=0.15)
        if self._odds(0.06):
            return f"<table><tr><td>{top}<td>{middle}<tr><td>{bottom}</table>"
        page = (
            top + (self._box("frame", middle) if self._odds(0.4) else middle) + bottom
        )
        page = self._box("frame", page) if self._odds(0.3) else page
        page = f"<form>{page}</form>" if self._odds(0.05) else page
        return f"<body>{page}</body>" if self._odds(0.7) else page

    def filler_article(self) -> list[str]:
        """Generate the text blocks of a placeholder article, which is occasionally empty."""
        sizes = [
            (2, 10),
            *self.choices([(1, 7), (8, 80), (8, 80)], k=self.randint(0, 9)),
        ]
        return [] if self._odds(0.03) else [self._filler(*size) for size in sizes]

    def _filler(self, min_words: int, max_words: int) -> str:
        words = [self._word()] * self.randint(min_words, max_words)
        return " ".join(words) + "." * self._odds(0.85 if len(words) > 7 else 0.15)

    def _word(self) -> str:
        return "".join(self.choices(string.ascii_lowercase, k=self.randint(3, 7)))

    def _odds(self, probability: float) -> bool:
        return self.random() < probability

    def _anchor(self) -> str:
        words = self.sample(
            [self.choice(_ALL_NAMES).partition("-")[0], self._word()], 2
        )
        return f" id={'-'.join(words)}" * self._odds(0.6)

    def _box(self, part: str, inner_html: str, identifiable: bool = False) -> str:
        """Wrap a page part in an element. ``identifiable`` forces a semantic tag or class/id."""
        tags, names = map(str.split, PAGE_PARTS[part])
        tag = self.choice(tags) if self._odds(self.semantic) else "div"
        is_named = (
            self._odds(self.telling) or identifiable and tag in ("div", "section")
        )
        name = self.choice(names) if is_named else self.choice(["", self._word()])
        if tag not in ("div", "section") and self._odds(0.5):
            name = ""
        if part in ("story", "body", "main", "frame") and self._odds(0.35):
            qualifier = f"{self.choice(_QUALIFIERS)}-{self.choice(_ALL_NAMES)}"
            return f"<{tag} class='{name} {qualifier}'>{inner_html}</{tag}>"
        if is_named and name and self._odds(0.25):
            name = "-".join(self.sample([name, self._word()], 2))
        attribute = (
            "class"
            if tag == "section" and "-" in name
            else self.choice(["class", "id"])
        )
        return f"<{tag}{f' {attribute}={name}' * bool(name)}>{inner_html}</{tag}>"

    def _some(self, identifiable: bool = False, **probabilities: float) -> str:
        parts = (
            part
            for part, probability in probabilities.items()
            if self._odds(probability)
        )
        return "".join(
            self._box(part, self._content(part), identifiable) for part in parts
        )

    def _content(self, part: str) -> str:
        text = self.choice(["{}", "<p>{}</p>", "<p>{}</p>"]).format(self._filler(3, 45))
        heading = "<h{0}>{1}</h{0}>".format(self.randint(2, 4), self._filler(1, 3))
        heading *= self._odds(0.5)
        titles = (
            self._filler(1, 2 if part == "menu" else 8)
            for _ in range(self.randint(1, 5))
        )
        link = self.choice(
            ["<li><a>{}</a>", "<a>{}</a> ", "<article><a>{}</a></article>"]
        )
        links = ("<ul>{}</ul>" if "li" in link else "{}").format(
            "".join(map(link.format, titles))
        )
        if part == "comments":
            return heading + "".join(self._comment() for _ in range(self.randint(1, 5)))
        if part == "header":
            title = self.choice(
                ["<h1>{}</h1>", "<h1><a>{}</a></h1>", "<p>{}</p>", "<a>{}</a>"]
            )
            return title.format(self._filler(1, 3)) + self._some(menu=0.5)
        options = {
            "menu": [links],
            "sidebar": [heading + links, heading + text, heading + text + links],
            "footer": [
                f"&copy; {self._filler(1, 15)}",
                text + links,
                f"{links}<p>&copy; {text}",
            ],
            "sharing": [links, text, self._filler(1, 4)],
        }
        return self.choice(options.get(part, [text, text, heading + text]))

    def _comment(self) -> str:
        text = "".join(
            f"<p>{self._filler(4, 70)}</p>" for _ in range(self.choice([1, 1, 1, 3]))
        )
        author = self.choice(["<b>{}</b>", "<div>{}</div>", "<h4>{}</h4>", ""])
        author = author.format(self._filler(1, 3))
        return self._box("comment", author + text) if self._odds(0.7) else text

    def _body(self, blocks: list[str], template: str, nesting_prob: float) -> str:
        html = []
        while blocks:
            size = self.randint(1, 4) if self._odds(nesting_prob) else 0
            if size and (size >= len(blocks) or self._odds(0.7)):
                anchor = self._anchor()
                inner_html = self._body(blocks[:size], template, 0)
                html.append(f"<section{anchor}>{inner_html}</section>")
            elif size:
                html.append(self._box("inset", self._body(blocks[:size], template, 0)))
            elif self._odds(0.7 if len(blocks[0]) < 50 else 0.1):
                html.append(
                    self.choice(_BLOCK_MARKUP).format(blocks[0], self._anchor())
                )
            else:
                first, space, rest = blocks[0].partition(" ")
                text = f"<a>{first}</a>{space}{rest}" if self._odds(0.2) else blocks[0]
                html.append(template.format(text))
            blocks = blocks[size or 1 :]
            html.append(
                self._some(
                    True,
                    advert=0.05,
                    sidebar=0.03,
                    form=0.02,
                    notice=0.02,
                    sharing=0.02,
                )
            )
        return "".join(html)

    def _story(self, blocks: list[str]) -> str:
        headline = ""
        if self._odds(0.9):
            tag, attr = self.choice(
                ["h1"] * 6 + ["h2"]
            ), " class=post-title" * self._odds(0.2)
            headline, blocks = f"<{tag}{attr}>{blocks[0]}</{tag}>", blocks[1:]
        template = self.choice(["<p>{}</p>"] * 8 + ["<div>{}</div>", "{}<br>"])
        nesting_prob = self.choice([0, 0, 0.2, 0.6])
        if self._odds(0.08):
            attr, chunks = self._word(), (
                blocks[i : i + 3] for i in range(0, len(blocks), 3)
            )
            body = "".join(
                f"<div class={attr}>{self._body(chunk, template, 0)}</div>"
                for chunk in chunks
            )
        else:
            body = self._body(blocks, template, nesting_prob)
        body = self._box("body", body) if self._odds(0.3) else body
        body += self._some(True, sharing=0.2, menu=0.05, comments=0.2)
        if self._odds(0.15):
            return headline + self._box("story", body)
        if self._odds(0.15):
            return self._box("main", headline + body + self._some(comments=0.5))
        if headline and self._odds(0.25):
            headline = self._box("header", headline)
        return self._box("story", headline + body)
