"""Generate synthetic HTML pages in common web layouts, with ground-truth main text.

These provide training data for extracting from pages that do not mark up their article. Words are
built from random syllables, since the extractor's features are language-independent.
"""

from __future__ import annotations

from random import Random

# The semantic tag and typical class names of each page component.
_PAGE_COMPONENTS = {
    "header": ("header", ["header", "site-header", "masthead", "topbar"]),
    "menu": ("nav", ["nav", "menu", "navbar", "main-menu", "breadcrumbs"]),
    "notice": ("div", ["cookie-banner", "notice", "consent", "alert", "modal-content"]),
    "advert": ("div", ["ad", "advert", "sponsored-content", "promo"]),
    "form": ("form", ["newsletter", "search", "subscribe", "post-share"]),
    "byline": ("div", ["byline", "post-meta", "author"]),
    "article": ("article", ["post", "article", "entry-content", "story", "content"]),
    "comments": ("section", ["comments", "comment-list", "discussion"]),
    "comment": ("article", ["comment", "comment-body", "reply"]),
    "sidebar": ("aside", ["sidebar", "widget-area", "related-posts"]),
    "footer": ("footer", ["footer", "site-footer", "legal"]),
}
# Relative frequency of each content type within an article.
_CONTENT_TYPE_WEIGHTS = {
    "paragraph": 24,
    "section": 4,
    "list": 2,
    "quote": 1,
    "table": 1,
    "code": 1,
    "figure": 1,
    "clutter": 4,
}
_NOTICES = [
    "We use cookies.",
    "Subscribe to our newsletter!",
    "Read our privacy policy.",
    "Advertisement",
    "",
]
_SYLLABLES = "an ber co di el fa gu in ka lo men nu or pe ri sta tion un ve".split()


def composed_page(seed: int) -> tuple[str, str]:
    """Generate a synthetic page and return its HTML and main text."""
    generator = _PageGenerator(Random(seed))
    return generator.page(), "\n\n".join(generator.main_blocks)


class _PageGenerator:
    def __init__(self, rng: Random) -> None:
        self.main_blocks: list[str] = []
        self._random = rng
        self._semantic, self._named = rng.choice(
            [(True, True), (False, True), (False, True), (False, False)]
        )
        self._paragraph_tag = "div" if self._chance(0.15) else "p"

    def page(self) -> str:
        headline = self._words(1, 12)
        nest_comments = self._named and self._chance(0.25)
        main_column = self._article(headline, nest_comments)
        main_column += self._maybe(0.25, self._form()) + self._maybe(
            0.25, self._advert()
        )
        main_column += self._maybe(0 if nest_comments else 0.6, self._comments())
        if self._chance(0.5):
            main_column = (
                f"<main>{main_column}</main>"
                if self._semantic
                else self._box(main_column, "main")
            )
        columns = [main_column, self._maybe(0.6, self._sidebar())]
        self._random.shuffle(columns)
        if not self._semantic and self._chance(0.15):
            columns = [
                "<table><tr>",
                *(f"<td>{column}</td>" for column in columns),
                "</tr></table>",
            ]
        top = [
            self._maybe(0.7, self._header()),
            self._maybe(0.85, self._menu()),
            self._maybe(0.4, self._advert()),
        ]
        bottom = [self._maybe(0.9, self._footer())]
        self._random.choice([top, bottom]).insert(
            self._random.randint(0, 1), self._maybe(0.5, self._notice())
        )
        title = self._random.choice(
            [headline, f"{headline} | {self._words(1, 2)}", self._words(1, 4)]
        )
        body = "".join([*top, *columns, *bottom])
        return f"<html><head><title>{title}</title></head><body>{self._box(body) if self._chance(0.4) else body}</body>"

    def _article(self, headline: str, with_comments: bool) -> str:
        header = self._kept("h1", headline) if self._chance(0.85) else ""
        header += self._maybe(
            0.3 * self._named, self._part("byline", self._words(2, 7))
        )
        if self._semantic and self._chance(0.3):
            header = f"<header>{header}</header>"
        body = self._paragraph() + "".join(
            self._passage() for _ in range(self._random.choice([0, 1, 3, 5, 8, 14]))
        )
        if self._chance(0.35):
            body = self._box(body, "article-body")
        footer = self._maybe(
            0.2 * self._named, self._part("footer", self._links(inline=True))
        )
        return self._part(
            "article",
            header + body + footer + (self._comments() if with_comments else ""),
        )

    def _passage(self) -> str:
        (content_type,) = self._random.choices(
            list(_CONTENT_TYPE_WEIGHTS), list(_CONTENT_TYPE_WEIGHTS.values())
        )
        n_items = self._random.randint(2, 4)
        if content_type == "section":
            section = (
                self._kept(self._random.choice(["h2", "h3"]), self._words(1, 8))
                + self._paragraph()
            )
            return f"<section>{section}</section>" if self._chance(0.3) else section
        if content_type == "list":
            return f"<ul>{''.join(self._kept('li', self._prose(1, 15)) for _ in range(n_items))}</ul>"
        if content_type == "quote":
            return f"<blockquote>{self._paragraph()}</blockquote>"
        if content_type == "table":
            rows = (
                "<tr>"
                + "".join(
                    self._kept("td", self._words(1, max_words)) for max_words in (3, 6)
                )
                for _ in range(n_items)
            )
            return f"<table>{''.join(rows)}</table>"
        if content_type == "code":
            return self._kept("pre", self._words(3, 30))
        if content_type == "figure":
            return f"<figure><img src=x>{self._kept('figcaption', self._prose(3, 15))}</figure>"
        if content_type == "clutter":
            boilerplate_builders = (
                [self._advert, self._form, self._sidebar, self._notice]
                if self._named
                else [self._menu]
            )
            return self._random.choice(boilerplate_builders)()
        return self._paragraph()

    def _paragraph(self) -> str:
        text = self._prose(*self._random.choice([(1, 8), (8, 30), (20, 70), (40, 120)]))
        self.main_blocks.append(text)
        words = text.split()
        if len(words) > 8 and self._chance(0.3):
            words[2:4] = [f'<a href="/">{words[2]} {words[3]}</a>']
        return f"<{self._paragraph_tag}>{' '.join(words)}</{self._paragraph_tag}>"

    def _header(self) -> str:
        site_name_template = self._random.choice(
            [
                "<h1>{}</h1>",
                '<h1><a href="/">{}</a></h1>',
                "<div>{}</div>",
                "<div>{}</div>",
            ]
        )
        tagline = self._maybe(0.5, f"<p>{self._prose(3, 14)}</p>")
        return self._part(
            "header",
            site_name_template.format(self._words(1, 3))
            + tagline
            + self._maybe(0.4, self._menu()),
        )

    def _menu(self) -> str:
        return self._part("menu", self._links(inline=self._chance(0.4)))

    def _notice(self) -> str:
        text = f"{self._random.choice(_NOTICES)} {self._prose(4, 40)}"
        return self._part(
            "notice",
            self._loose(text)
            + self._maybe(0.5, f"<button>{self._words(1, 2)}</button>"),
        )

    def _advert(self) -> str:
        text = self._prose(2, 35)
        return self._part(
            "advert",
            self._loose(f'<a href="/">{text}</a>' if self._chance(0.4) else text),
        )

    def _form(self) -> str:
        controls = f"<label>{self._words(1, 3)}</label><input name=q><button>{self._words(1, 2)}</button>"
        inner_html = self._maybe(0.5, self._loose(self._prose(4, 25))) + controls
        return (
            self._part("form", inner_html)
            if self._named
            else f"<form>{inner_html}</form>"
        )

    def _sidebar(self) -> str:
        paragraphs = "".join(
            f"<p>{self._prose(8, 70)}</p>" for _ in range(self._random.randint(0, 2))
        )
        heading = self._maybe(0.7, f"<h3>{self._words(1, 3)}</h3>")
        return self._part(
            "sidebar",
            heading
            + paragraphs
            + self._maybe(0.7, self._links(inline=False, longest=10)),
        )

    def _comments(self) -> str:
        author_template = self._random.choice(
            ["", "<div>{}</div>", '<div><a href="/">{}</a></div>', "<b>{}</b>"]
        )
        reply_link = self._maybe(0.4, f'<a href="#">{self._words(1, 1)}</a>')
        comments = [
            self._part(
                "comment",
                author_template.format(self._words(1, 4))
                + f"<p>{self._prose(3, 80)}</p>{reply_link}",
            )
            for _ in range(self._random.randint(1, 5))
        ]
        return self._part(
            "comments",
            self._maybe(0.7, f"<h2>{self._words(1, 2)}</h2>") + "".join(comments),
        )

    def _footer(self) -> str:
        text = self._maybe(0.6, "&copy; ") + self._prose(2, 40)
        return self._part(
            "footer",
            self._loose(text) + self._maybe(0.5, self._links(inline=self._chance(0.5))),
        )

    def _part(self, component: str, inner_html: str) -> str:
        tag, class_names = _PAGE_COMPONENTS[component]
        if not self._semantic:
            return self._box(inner_html, self._random.choice(class_names))
        needs_class = tag in ("div", "section") or self._chance(0.3)
        return f'<{tag} class="{self._random.choice(class_names) if needs_class else ""}">{inner_html}</{tag}>'

    def _box(self, inner_html: str, class_name: str = "") -> str:
        return f'<div class="{class_name if self._named else ""}">{inner_html}</div>'

    def _links(self, inline: bool, longest: int = 2) -> str:
        links = [
            f'<a href="/">{self._words(1, longest)}</a>'
            for _ in range(self._random.randint(2, 6))
        ]
        return " | ".join(links) if inline else f"<ul><li>{'<li>'.join(links)}</ul>"

    def _kept(self, tag: str, text: str) -> str:
        self.main_blocks.append(text)
        return f"<{tag}>{text}</{tag}>"

    def _loose(self, text: str) -> str:
        return f"<p>{text}</p>" if self._chance(0.5) else text

    def _prose(self, min_words: int, max_words: int) -> str:
        return self._words(min_words, max_words) + self._maybe(0.85, ".")

    def _words(self, min_words: int, max_words: int) -> str:
        syllable_counts = self._random.choices(
            (1, 2, 3), k=self._random.randint(min_words, max_words)
        )
        return " ".join(
            "".join(self._random.choices(_SYLLABLES, k=count))
            for count in syllable_counts
        ).capitalize()

    def _maybe(self, probability: float, html: str) -> str:
        return html if self._chance(probability) else ""

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
