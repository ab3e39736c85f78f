"""Synthetic web pages with known main text, for training the block labeller when no labelled pages exist.

Each page is assembled randomly from common sections. Sections are marked with semantic tags, with class
names, or not at all, so that the labeller also learns from text, link and position features.
"""

from collections.abc import Iterator
from html import escape
from random import Random
from string import ascii_lowercase
from typing import NamedTuple

# Maps each page section to its semantic tag and common class names.
PAGE_SECTIONS = {
    "wrapper": ("div", "wrapper container page row col inner layout site grid wrap"),
    "main": ("main", "main content primary main-content site-content"),
    "article": ("article", "article post entry story content main blog-post hentry"),
    "body": (
        "section",
        "article-body entry-content post-content story-body text body prose",
    ),
    "header": ("header", "header masthead site-header top topbar banner branding logo"),
    "menu": (
        "nav",
        "nav menu navbar navigation breadcrumb breadcrumbs crumbs main-menu links pagination pager toc",
    ),
    "sidebar": (
        "aside",
        "sidebar side aside widget rail secondary complementary related recommended popular teaser more",
    ),
    "advert": (
        "aside",
        "ad ads advert advertisement sponsor sponsored promo banner ad-slot",
    ),
    "notice": (
        "dialog",
        "cookie cookies consent notice alert gdpr popup modal overlay cookie-banner disclaimer",
    ),
    "form": ("form", "newsletter subscribe signup login search form contact"),
    "share": ("footer", "share social tags meta byline author sharing tools"),
    "comments": (
        "section",
        "comments comment-list discussion responses replies disqus feedback reviews thread",
    ),
    "comment": (
        "article",
        "comment reply response comment-body comment-content user-comment",
    ),
    "footer": (
        "footer",
        "footer site-footer bottom colophon copyright legal contentinfo foot",
    ),
}
# Typical phrases for each boilerplate section.
PHRASES = {
    "menu": (
        "Home",
        "About us",
        "Contact",
        "News",
        "Log in",
        "Next",
        "Previous",
        "Archive",
        "Shop",
        "Skip to content",
    ),
    "sidebar": (
        "Related articles",
        "Most popular",
        "Read more",
        "You may also like",
        "Recent posts",
        "Categories",
    ),
    "advert": (
        "Advertisement",
        "Sponsored",
        "Buy now and save",
        "Limited offer, click here",
        "Free shipping today",
    ),
    "notice": (
        "We use cookies to improve your experience.",
        "Accept all cookies",
        "Please enable JavaScript.",
    ),
    "form": (
        "Subscribe to our newsletter",
        "Your email address",
        "Sign up",
        "Search",
        "Submit",
        "Leave a reply",
    ),
    "share": (
        "Share this article",
        "Follow us",
        "Posted by",
        "Tags:",
        "Print",
        "Share on social media",
    ),
    "comments": (
        "Comments",
        "3 comments",
        "Reader comments",
        "Reply",
        "says:",
        "wrote:",
        "2 days ago",
    ),
    "footer": (
        "© All rights reserved.",
        "Privacy policy",
        "Terms of use",
        "Copyright",
        "Imprint",
        "Powered by",
    ),
}


class LabelledPage(NamedTuple):
    """A page's HTML and its ground-truth article blocks, joined by newlines."""

    html: str
    main_text: str


def generate_synthetic_pages(count: int, seed: int) -> Iterator[LabelledPage]:
    """Generate labelled pages with varied layouts and a random vocabulary."""
    rng = Random(seed)
    vocabulary = [
        "".join(rng.choices(ascii_lowercase, k=rng.randint(1, 10)))
        for _ in range(5_000)
    ]
    return (_PageBuilder(rng, vocabulary).page() for _ in range(count))


class _PageBuilder:
    """Builds a single page and records its article blocks as ground truth."""

    def __init__(self, rng: Random, vocabulary: list[str]) -> None:
        self.random = rng
        self.words = rng.sample(vocabulary, rng.choice([3, 30, 300, 300]))
        self.tag_chance, self.name_chance = rng.choice(
            [(1, 0.1), (1, 0.8), (0.5, 0.9), (0, 1), (0, 0.7), (0, 0)]
        )
        self.paragraph = rng.choice(["p"] * 7 + ["div"])
        self.box = rng.choice(["div"] * 10 + ["section", "td"])
        self.paragraph_boxes = rng.choices(
            ["div", "section"], k=rng.choice([0] * 12 + [1, 2])
        )
        self.main_blocks: list[str] = []

    def page(self) -> LabelledPage:
        if self.chance(0.04):
            text = self.text(1, 200)
            fragment = self.one_of(self.menu, self.footer, self.notice, self.advert)()
            return self.one_of(LabelledPage(text, text), LabelledPage(fragment, ""))
        top = self.some(
            (0.5, self.header),
            (0.8, self.menu),
            (0.3, self.notice),
            (0.4, self.advert),
            (0.15, self.sidebar),
        )
        below = self.some(
            (0.4, self.comments),
            (0.2, self.share),
            (0.2, self.advert),
            (0.15, self.form),
        )
        middle = self.some((0.1, self.menu), (0.1, self.advert)) + (
            self.article() if self.chance(0.97) else ""
        )
        middle = (
            self.part("main", middle + below) if self.chance(0.4) else middle + below
        )
        bottom = self.some((0.4, self.sidebar), (0.15, self.form)) + self.some(
            (0.9, self.footer), (0.2, self.notice)
        )
        content = top + self.wrapped(middle) + bottom if self.chance(0.9) else middle
        if self.box == "td":
            content = f"<table><tr>{content}</tr></table>"
        return LabelledPage(
            f"<html><body>{self.wrapped(content)}</body></html>",
            "\n".join(self.main_blocks),
        )

    def article(self) -> str:
        if self.chance(0.04):
            self.main_blocks.append(self.text(1, 200))
            return self.part("article", self.main_blocks[-1])
        title = (
            self.main_block(self.random.choice(["h1"] * 5 + ["h2"]), 1, 14)
            if self.chance(0.9)
            else ""
        )
        if self.tag_chance == 1 and self.chance(0.2):
            title = f"<header>{title}</header>"
        body = self.main_block(self.paragraph, 1, 300)
        body += "".join(
            self.article_piece() for _ in range(int(self.random.expovariate(0.2)))
        )
        if self.chance(0.3):
            body = self.part("body", body)
        suffix = self.some(
            (0.15, self.share),
            (0.12, self.comments),
            (0.05, self.form),
            (0.05, self.menu),
        )
        return self.part(
            "article", title + self.some((0.1, self.share)) + body + suffix
        )

    def article_piece(self) -> str:
        draw = self.random.random()
        items = range(self.random.randint(2, 4))
        if draw < 0.1:
            return self.main_block(
                self.one_of("h2", "h3", "h4"), 1, 9
            ) + self.main_block(self.paragraph, 5, 200)
        if draw < 0.16:
            return self.element(
                self.one_of("ul", "ol"),
                "".join(self.main_block("li", 1, 30) for _ in items),
            )
        if draw < 0.19:
            rows = (
                "".join(self.main_block(cell_tag, 1, 8) for _ in items)
                for cell_tag in ("th", "td")
            )
            return self.element(
                "table", "".join(self.element("tr", row) for row in rows)
            )
        if draw < 0.22:
            return self.main_block(
                self.one_of("blockquote", "pre", "figcaption", "dd"), 3, 60
            )
        if draw < 0.25:
            return self.element(
                self.one_of("blockquote", "section", "div"), self.main_block("p", 3, 90)
            )
        if draw < 0.33:
            return self.one_of(
                self.advert, self.advert, self.sidebar, self.form, self.notice
            )()
        return self.main_block(self.paragraph, self.one_of(1, 12), 400)

    def main_block(self, tag: str, min_words: int, max_words: int) -> str:
        words = self.text(min_words, max_words).split()
        if self.chance(0.05):
            words.append(self.random.choice(self.random.choice(list(PHRASES.values()))))
        self.main_blocks.append(" ".join(words))
        if self.chance(0.25):
            link_index = self.random.randrange(len(words))
            words[link_index] = self.link(words[link_index])
        block = self.element(tag, " ".join(words))
        for wrapper_tag in self.paragraph_boxes if tag == self.paragraph else ():
            block = self.element(wrapper_tag, block)
        return block

    def header(self) -> str:
        name = self.text(1, 5)
        title = self.element(
            self.one_of("h1", "div", "p"), self.link(name) if self.chance(0.6) else name
        )
        extras = self.some(
            (0.3, lambda: self.element("p", self.text(2, 14))), (0.5, self.menu)
        )
        return self.part("header", title + extras)

    def menu(self) -> str:
        return self.part("menu", self.links("menu", 2))

    def sidebar(self) -> str:
        heading = self.element(
            self.one_of("h2", "h3", "h4"), self.wording("sidebar", 1, 4)
        )
        content = self.some(
            (0.8, lambda: self.links("sidebar", 10)),
            (0.4, lambda: self.element("p", self.text(5, 70))),
        )
        return self.part(
            "sidebar",
            (heading if self.chance(0.7) else "") + (content or self.text(4, 30)),
        )

    def advert(self) -> str:
        text = self.wording("advert", 1, 40)
        text = self.link(text) if self.chance(0.4) else text
        return self.part(
            "advert",
            self.element("p", text) if self.chance(0.25) else text,
            has_own_tag=False,
        )

    def notice(self) -> str:
        text = self.wording("notice", 4, 45)
        button = (
            self.element("button", self.wording("notice", 1, 2))
            if self.chance(0.5)
            else ""
        )
        return self.part(
            "notice",
            (self.element("p", text) if self.chance(0.6) else text) + button,
            has_own_tag=False,
        )

    def form(self) -> str:
        field_tags = self.random.sample(
            ["h3", "p", "label", "label", "button"], self.random.randint(1, 4)
        )
        elements = (
            self.element(tag, self.wording("form", 1, 25 if tag == "p" else 4))
            for tag in field_tags
        )
        return self.part("form", "".join(elements))

    def share(self) -> str:
        return self.part(
            "share",
            self.links("share", 2) if self.chance(0.6) else self.wording("share", 2, 8),
        )

    def comments(self) -> str:
        def build_comment() -> str:
            author = (
                self.element(
                    self.one_of("div", "h4", "b"), self.wording("comments", 1, 4)
                )
                if has_author
                else ""
            )
            content = author + self.element("p", self.text(3, 120))
            return (
                self.part("comment", content, has_own_tag=False)
                if has_wrapper
                else content
            )

        has_author = self.chance(0.6)
        has_wrapper = self.chance(0.8)
        heading = (
            self.element(self.one_of("h2", "h3"), self.wording("comments", 1, 3))
            if self.chance(0.6)
            else ""
        )
        thread = "".join(build_comment() for _ in range(self.random.randint(1, 5)))
        return self.part("comments", heading + thread, has_own_tag=False)

    def footer(self) -> str:
        text = self.wording("footer", 2, 40)
        text = self.element("p", text) if self.chance(0.5) else text
        return self.part(
            "footer",
            self.some((0.4, lambda: self.links("footer", 3)), (1, lambda: text)),
        )

    def links(self, section: str, max_words: int) -> str:
        links = [
            self.link(self.wording(section, 1, max_words))
            for _ in range(self.random.randint(2, 6))
        ]
        if self.chance(0.35):
            return self.one_of(" ", " | ", " > ").join(links)
        return self.element("ul", "".join(self.element("li", link) for link in links))

    def part(self, section: str, content: str, has_own_tag: bool = True) -> str:
        """Render a section. Without a dedicated tag, it is usually a ``div`` with a class, even on semantic pages."""
        semantic_tag, class_names = PAGE_SECTIONS[section]
        tag = (
            semantic_tag
            if self.chance(self.tag_chance * (1 if has_own_tag else 0.3))
            else self.box
        )
        has_class = self.chance(
            self.name_chance
            if has_own_tag
            else max(self.name_chance, 0.9 * self.tag_chance)
        )
        attribute = (
            f' class="{self.random.choice(class_names.split())}"' if has_class else ""
        )
        markup = f"<{tag}{attribute}>{self.wrapped(content, 0.12)}</{tag}>"
        return (
            f"<table><tr>{markup}</tr></table>"
            if tag == "td" and self.chance(0.3)
            else markup
        )

    def wrapped(self, content: str, probability: float = 0.35) -> str:
        return self.part("wrapper", content) if self.chance(probability) else content

    def some(self, *options) -> str:
        """Sample each ``(probability, builder)`` option independently and join the results in random order."""
        return "".join(
            build()
            for prob, build in self.random.sample(options, len(options))
            if self.chance(prob)
        )

    def wording(self, section: str, min_words: int, max_words: int) -> str:
        if self.chance(0.5):
            return self.text(min_words, max_words)
        return escape(self.random.choice(PHRASES[section])) + (
            f" {self.text(1, max_words)}" if max_words > 4 else ""
        )

    def text(self, min_words: int, max_words: int) -> str:
        count = round(min_words * (max_words / min_words) ** self.random.random())
        # Blocks are labelled by their text, so add a numeric suffix to keep them distinct.
        return " ".join(self.random.choices(self.words, k=count)) + str(
            self.random.randrange(1_000)
        )

    def one_of(self, *options):
        return self.random.choice(options)

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    @staticmethod
    def link(text: str) -> str:
        return f'<a href="/page">{text}</a>'

    @staticmethod
    def element(tag: str, content: str) -> str:
        return f"<{tag}>{content}</{tag}>"
