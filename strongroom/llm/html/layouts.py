"""Synthetic pages in common web layouts, labelled as they are generated.

Labels can be derived from crawled markup only for pages that use ``<article>``. Synthetic pages
provide training data for the other cases: page parts identified only by class or not at all, and
boilerplate inside the article. The text is placeholder text, since no feature uses the words.
"""

from random import Random

from strongroom.llm.html.blocks import LABEL_ATTRIBUTE

# For each page part: its semantic HTML tag, and the class or id names used on a div instead.
_PARTS = {
    "page": ("main", ["main", "content", "container", "page", "wrapper"]),
    "story": (
        "article",
        ["article", "post", "entry-content", "story-body", "content", "main"],
    ),
    "head": ("header", ["header", "site-header", "masthead", "top"]),
    "menu": (
        "nav",
        ["menu", "navbar", "main-nav", "breadcrumbs", "pagination", "links"],
    ),
    "side": ("aside", ["sidebar", "widget", "related-posts", "trending", "right-rail"]),
    "advert": ("div", ["ad", "ad-slot", "advertisement", "sponsored-content", "promo"]),
    "notice": ("div", ["cookie-banner", "notice", "consent", "popup", "alert"]),
    "form": ("form", ["newsletter", "search", "login", "share-tools", "subscribe"]),
    "comments": ("section", ["comments", "discussion", "comment-list", "replies"]),
    "foot": ("footer", ["footer", "site-footer", "copyright", "legal"]),
}


class _LayoutGenerator:
    def __init__(self, seed: int):
        self.random = Random(seed)
        self.style = self.random.choice(["elements", "classes", "unnamed"])
        self.has_cryptic_names = self.random.random() < 0.5
        self.paragraphs = self.random.choice(["p", "p", "p", "p div", "div"])

    def maybe(self, probability: float, html: str) -> str:
        return html if self.random.random() < probability else ""

    def some(self, generate, min_count: int, max_count: int) -> str:
        return "".join(
            generate() for _ in range(self.random.randint(min_count, max_count))
        )

    def words(self, max_words: int) -> str:
        return self.some(lambda: "word ", 1, max_words).strip()

    def prose(self, max_words: int = 100) -> str:
        link = self.maybe(0.15, f" {self.link()} {self.words(max_words // 3)}")
        return (
            self.words(self.random.choice([2, 15, max_words, max_words]))
            + link
            + self.maybe(0.85, ".")
        )

    def link(self) -> str:
        return f'<a href="/">{self.words(self.random.choice([2, 8]))}</a>'

    def links(self) -> str:
        if self.random.random() < 0.3:
            return self.some(lambda: f"{self.link()} | ", 2, 6)
        return f"<ul>{self.some(lambda: f'<li>{self.link()}</li>', 2, 5)}</ul>"

    def tagged(self, tags: str, inner_html: str) -> str:
        tag = self.random.choice(tags.split())
        return f"<{tag}>{inner_html}</{tag}>"

    def part(self, kind: str, inner_html: str) -> str:
        tag, names = _PARTS[kind]
        attribute = (
            f'{self.random.choice(["class", "id"])}="{self.random.choice(names)}"'
        )
        if self.style == "elements" and self.random.random() < 0.85:
            attribute = (
                attribute if tag in ("div", "section") else self.maybe(0.3, attribute)
            )
        elif self.style != "unnamed":
            tag = "div"
        else:
            tag = "form" if kind == "form" else "div"
            attribute = (
                f'class="c{self.random.randrange(999)}"'
                if self.has_cryptic_names
                else ""
            )
        label = "main" if kind == "story" else "other"
        return f'<{tag} {attribute} {LABEL_ATTRIBUTE}="{label}">{inner_html}</{tag}>'

    def clutter(self, *kinds: str) -> str:
        kind = self.random.choice(kinds)
        heading = self.tagged("h2 h3 h4", self.words(3))
        text = self.some(lambda: self.tagged("p p span div", self.prose(40)), 1, 2)
        if kind == "comments":
            inner_html = self.maybe(0.7, heading) + self.some(self.comment, 1, 4)
        elif kind == "form":
            controls = self.some(
                lambda: self.tagged("label button", self.words(3)), 1, 2
            )
            inner_html = self.maybe(0.5, text) + controls
        elif kind == "head":
            site_name = self.tagged(
                "h1 div p", self.random.choice([self.words(4), self.link()])
            )
            inner_html = (
                site_name
                + self.maybe(0.3, text)
                + self.maybe(0.5, self.clutter("menu"))
            )
        elif kind == "foot":
            inner_html = (
                self.maybe(0.5, self.links())
                + self.maybe(0.6, f"© {self.words(9)}")
                + text
            )
        elif kind == "side":
            inner_html = self.maybe(0.6, heading) + self.random.choice(
                [text, self.links()]
            )
        else:
            inner_html = self.links() if kind == "menu" else text
        return self.part(kind, inner_html)

    def comment(self) -> str:
        css_class = (
            ""
            if self.style == "unnamed"
            else self.random.choice(["", "text", "comment-body"])
        )
        body = f'<div class="{css_class}">{self.tagged("p span", self.prose(60))}</div>'
        tags = "div article li" if self.style == "elements" else "div li"
        return self.tagged(
            tags, self.maybe(0.6, self.tagged("div p h4", self.words(3))) + body
        )

    def insert(self) -> str:
        tag = self.random.choice(["div", "ins", "p", "span", "site-box"])
        css_class = self.random.choice(
            _PARTS[self.random.choice(["advert", "notice", "form"])][1]
        )
        return f'<{tag} class="{css_class}" {LABEL_ATTRIBUTE}="other">{self.prose(60)}</{tag}>'

    def teaser(self) -> str:
        return f"<article>{self.tagged('h2 h3 h4', self.link())}<p>{self.prose(30)}</p></article>"

    def passage(self) -> str:
        rand = self.random.random()
        if rand < 0.68:
            return self.tagged(self.paragraphs, self.prose() + self.maybe(0.02, " ©"))
        if rand < 0.8:
            return self.tagged("h2 h2 h3 h4 pre blockquote", self.words(9))
        if rand < 0.87:
            return self.tagged(
                "ul ol", self.some(lambda: f"<li>{self.prose()}</li>", 2, 4)
            )
        if rand < 0.9:
            cells = self.some(lambda: self.tagged("td td th", self.words(3)), 2, 4)
            return f"<table>{self.maybe(0.5, '<tbody>')}<tr>{cells}</tr></table>"
        if rand < 0.92:
            return f"<dl><dt>{self.words(3)}</dt><dd>{self.prose()}</dd></dl>"
        return self.tagged("section div blockquote", self.some(self.passage, 1, 3))

    def story(self) -> str:
        is_named = self.style != "unnamed"
        boilerplate_kinds = (
            ("advert", "side", "form", "notice", "menu")
            if is_named
            else ("form", "menu")
        )

        def generate_block() -> str:
            boilerplate = self.maybe(0.08, self.clutter(*boilerplate_kinds))
            return self.passage() + (
                boilerplate or self.maybe(0.05 * is_named, self.insert())
            )

        title = self.maybe(
            0.85, self.tagged("h1 h1 h1 h2", self.words(10) + self.maybe(0.2, "."))
        )
        if self.style == "elements" and self.random.random() < 0.25:
            title = f"<header>{title}</header>"
        # Without semantic tags or class names, only length identifies the main content.
        lead = (
            self.prose() if is_named else self.some(lambda: f"{self.words(40)}. ", 4, 6)
        )
        if self.random.random() < 0.15:
            unwrapped_text = lead + self.some(lambda: f"<br><br>{self.prose()}", 0, 2)
            return self.part("story", self.maybe(0.3, title) + unwrapped_text)
        body = self.tagged(self.paragraphs, lead)
        body += self.some(generate_block, 0, self.random.choice([3, 12]))
        extra_sections = self.some(
            lambda: f"<div>{self.some(generate_block, 1, 3)}</div>", 1, 3
        )
        body = self.random.choice(
            [body, body, f"<div>{body}</div>{self.maybe(0.5, extra_sections)}"]
        )
        after = self.maybe(0.4 * is_named, self.clutter("comments", "foot", "side"))
        return self.part("story", title + body + after)

    def page(self) -> str:
        if self.random.random() < 0.15:
            content = self.random.choice([self.prose(), self.some(self.passage, 1, 6)])
            content = self.maybe(0.4, f"<h1>{self.words(8)}</h1>") + content
            content = self.random.choice(
                [content, self.tagged("div div section main", content)]
            )
            self.style = "elements"
            content = self.maybe(0.3, self.clutter("menu", "head")) + content
            content += self.maybe(0.3, self.clutter("foot", "comments"))
            return f'<body {LABEL_ATTRIBUTE}="main">{content}</body>'
        before = self.some(
            lambda: self.clutter("menu", "advert", "notice", "side", "form"), 0, 3
        )
        after = self.some(
            lambda: self.clutter("comments", "side", "advert", "form"), 0, 2
        )
        after += self.maybe(
            0.15, self.tagged("div section", self.some(self.teaser, 1, 3))
        )
        main_section = (
            self.maybe(0.2, self.clutter("menu", "advert")) + self.story() + after
        )
        main_section = self.random.choice(
            [main_section, self.part("page", main_section)]
        )
        footer = self.maybe(0.85, self.clutter("foot")) + self.maybe(
            0.2, self.clutter("notice")
        )
        header = self.maybe(0.7, self.clutter("head"))
        inner_html = header + before + main_section + footer
        if self.style != "elements" and self.random.random() < 0.2:
            article_cell = (
                f"<td{self.story().removeprefix('<div').removesuffix('</div>')}</td>"
            )
            rows = (
                f"<td>{self.random.choice([header, self.words(6), self.links()])}</td>",
                f"<td>{self.links()}{self.maybe(0.3, before)}</td>{article_cell}<td>{after}</td>",
                f"<td>{self.random.choice([footer, self.links()])}© {self.words(12)}</td>",
            )
            inner_html = f"<table><tr>{'</tr><tr>'.join(rows)}</tr></table>"
        return f'<body {LABEL_ATTRIBUTE}="other">{inner_html}</body>'


def labelled_layout(seed: int) -> str:
    """Generate the HTML of one labelled page, deterministically for a given seed."""
    return _LayoutGenerator(seed).page()
