"""Generate training data for the block labeller without manual annotation.

Pages whose markup identifies the article are labelled from that markup. To cover layouts missing from the sample,
their article text is also inserted into synthetic pages, whose labels are known by construction.
"""

import html
from collections.abc import Sequence
from random import Random
from typing import NamedTuple

from tillbook.llm.html_blocks import Block, extract_text_blocks

# Common opening tags for article containers, article sections and generic layout wrappers.
ARTICLE_CONTAINERS = (
    "article",
    "main",
    'article class="post"',
    'article class="entry hentry"',
    'main id="main"',
    'div role="main"',
    'div id="content"',
    'div id="main"',
    'div class="main-content"',
    'div class="post"',
    'div class="article"',
    'div class="story"',
    'section class="content"',
    'div class="entry"',
)
ARTICLE_PARTS = (
    "div",
    "section",
    'div class="entry-content"',
    'div class="post-body"',
    'div itemprop="articleBody"',
    'div class="text"',
)
WRAPPERS = (
    "div",
    "section",
    'div class="container"',
    'div id="page"',
    'div class="wrapper"',
    'div class="row"',
    'div class="col"',
    'div id="app"',
    'div class="layout"',
    'div class="site"',
    'div class="inner box"',
)


class BoilerplateSection(NamedTuple):
    """A non-article page section, described by its semantic tags, common class names and typical phrases."""

    tags: str
    names: str
    phrases: tuple[str, ...]

    @property
    def marks(self) -> list[str]:
        return [*self.tags.split(), *(f".{name}" for name in self.names.split())]


BOILERPLATE_SECTIONS = {
    "menu": BoilerplateSection(
        "nav menu",
        "menu menubar nav navbar navigation topnav toolbar breadcrumb breadcrumbs crumbs pager pagination",
        (
            "Home",
            "About us",
            "News",
            "Contact",
            "Shop",
            "Log in",
            "Next page",
            "Skip to content",
        ),
    ),
    "header": BoilerplateSection(
        "header",
        "header masthead top topbar logo branding",
        ("Welcome to our site", "Sign in", "Search", "Your daily source of news"),
    ),
    "footer": BoilerplateSection(
        "footer",
        "footer foot bottom colophon contentinfo copyright legal",
        (
            "© All rights reserved.",
            "©",
            "Copyright",
            "Privacy policy",
            "Terms of use",
            "Imprint",
            "Powered by",
        ),
    ),
    "sidebar": BoilerplateSection(
        "aside",
        "sidebar side aside rail complementary widget related recommended popular trending share sharing social tags",
        (
            "Related articles",
            "Most popular",
            "Share this",
            "Follow us",
            "Archives",
            "You may also like",
            "Read more",
        ),
    ),
    "notice": BoilerplateSection(
        "dialog",
        "cookie cookies consent gdpr notice notification announcement alert dialog modal overlay popup hidden",
        (
            "We use cookies to improve your experience.",
            "By using this site you accept our cookies.",
            "Accept all",
        ),
    ),
    "advert": BoilerplateSection(
        "",
        "ad ads adbox advert adverts advertisement advertising banner promo promotion sponsor sponsored",
        ("Advertisement", "Sponsored", "Buy now and save!", "Special offer"),
    ),
    "form": BoilerplateSection(
        "form button select",
        "form newsletter subscribe signup login search",
        (
            "Subscribe to our newsletter",
            "Your email address",
            "Sign up",
            "Submit",
            "Password",
        ),
    ),
    "comments": BoilerplateSection(
        "",
        "comments comment commentlist disqus replies reply respond responses discussion",
        ("Comments", "Reader comments", "Leave a reply", "Responses"),
    ),
}
BOILERPLATE_PHRASES = [
    phrase for section in BOILERPLATE_SECTIONS.values() for phrase in section.phrases
]
BEFORE_ARTICLE = ("notice", "header", "menu", "advert", "sidebar", "form")
WITHIN_ARTICLE = ("advert", "sidebar", "form", "notice", "menu")
AFTER_ARTICLE = ("sidebar", "advert", "comments", "form", "menu", "footer", "notice")

ARTICLE_MARKERS = frozenset(("article", "main"))
# Exclude header markers because a header inside an article contains its title.
BOILERPLATE_MARKERS = frozenset(
    marker
    for kind, section in BOILERPLATE_SECTIONS.items()
    for marker in section.marks
    if kind != "header"
)
MAX_EXAMPLE_WORDS = 150
# Prefixed to the text of article blocks during page generation and stripped after parsing.
_ARTICLE_SENTINEL = "\N{PILCROW SIGN}"

Example = tuple[list[Block], list[bool]]


def labels_from_markup(blocks: Sequence[Block]) -> list[bool]:
    """Label each block True if it is inside an ``article`` or ``main`` element and has no boilerplate marker."""
    return [
        not ARTICLE_MARKERS.isdisjoint(block.path)
        and BOILERPLATE_MARKERS.isdisjoint(block.path)
        for block in blocks
    ]


class SyntheticPageGenerator:
    """Generate pages with random layouts from passages. Half use random tokens to simulate an unseen language."""

    def __init__(self, passages: Sequence[str], seed: int = 0):
        self._random = Random(seed)
        # Mix in common words from the boilerplate phrases, since they also occur in article text.
        common_words = [
            word for word in " ".join(BOILERPLATE_PHRASES).split() if word.islower()
        ]
        synthetic_words = [
            (
                self._random.choice(common_words)
                if self._chance(0.1)
                else f"{self._random.getrandbits(20):x}"
            )
            for _ in range(100_000)
        ]
        passage_words = [
            word
            for passage in passages
            for word in passage.replace(_ARTICLE_SENTINEL, "").split()
        ]
        self._texts = [
            corpus
            for corpus in (synthetic_words, passage_words)
            if len(corpus) > MAX_EXAMPLE_WORDS
        ]
        self._words = synthetic_words
        self._unnamed_share = 0.0

    def example(self) -> Example:
        """Generate a page and return its blocks with their article labels."""
        # Some sites have no semantic markup, so only links, wording and order distinguish their sections.
        self._unnamed_share = self._random.choice((0, 0, 0.3, 0.7, 1))
        self._words = self._random.choice(self._texts)
        boilerplate_rate = self._random.choice((0, 0.2, 0.4, 0.5, 0.6, 0.7))
        before = self._some(BEFORE_ARTICLE, boilerplate_rate)
        after = self._some(AFTER_ARTICLE, boilerplate_rate)
        before_split = self._random.randint(0, len(before))
        after_split = self._random.randint(0, len(after))
        content = "".join(
            [
                *before[before_split:],
                self._article() if self._chance(0.95) else "",
                *after[:after_split],
            ]
        )
        if self._chance(0.5):
            content = self._wrapped((*WRAPPERS, "main", 'div id="content"'), content)
        page = "".join([*before[:before_split], content, *after[after_split:]])
        if self._chance(0.15):
            page = f"<table>{'<tbody>' * self._chance(0.5)}<tr><td>{page}</table>"
        blocks = extract_text_blocks(
            self._wrapped(WRAPPERS, page) if self._chance(0.3) else page
        )
        stripped_blocks = [
            block._replace(text=block.text.removeprefix(_ARTICLE_SENTINEL))
            for block in blocks
        ]
        return stripped_blocks, [
            block.text.startswith(_ARTICLE_SENTINEL) for block in blocks
        ]

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _prose(self, max_words: int) -> str:
        start = self._random.randrange(len(self._words) - max_words)
        length = self._random.randint(1, max_words)
        return html.escape(" ".join(self._words[start : start + length])) + "." * (
            max_words > 10 and self._chance(0.8)
        )

    def _wrapped(self, opening_tags: Sequence[str], inner_html: str) -> str:
        opening_tag = self._random.choice(opening_tags)
        return f"<{opening_tag}>{inner_html}</{opening_tag.split()[0]}>"

    def _some(
        self, kinds: Sequence[str], probability: float, named: bool = False
    ) -> list[str]:
        return [
            self._surrounding(kind, named)
            for kind in kinds
            if self._chance(probability)
        ]

    def _article(self) -> str:
        parts = []
        named = not self._chance(self._unnamed_share)
        unstructured = self._chance(0.08)
        for _ in range(self._random.choice((1, 2, 4, 8, 14))):
            parts.append(
                f"<br>{_ARTICLE_SENTINEL}{self._prose(60)}<br>"
                if unstructured
                else self._article_part()
            )
            # Semantic markup takes precedence over wording: an article may quote boilerplate such as a copyright line.
            if named and self._chance(0.2):
                parts.append(
                    f"<p>{_ARTICLE_SENTINEL}{self._random.choice(BOILERPLATE_PHRASES)}</p>"
                )
            if named and self._chance(0.04):
                parts.append(
                    f'<ul><li><a href="/">{_ARTICLE_SENTINEL}{self._prose(6)}</a></ul>{self._article_part()}'
                )
            parts += self._some(WITHIN_ARTICLE, 0.04, named=True)
        body = (
            self._wrapped(ARTICLE_PARTS, "".join(parts))
            if self._chance(0.3)
            else "".join(parts)
        )
        title = self._wrapped(
            ("h1", "h1", "h2", 'h1 class="title"'), _ARTICLE_SENTINEL + self._prose(10)
        )
        title *= self._chance(0.8)
        if not named:
            return self._wrapped(("div", "div", "td", "body"), title + body)
        if self._chance(0.2):
            class_prefix = self._random.choice(("entry", "post", "article"))
            heading = self._wrapped(
                [f'{tag} class="{class_prefix}-header"' for tag in ("header", "div")],
                title,
            )
            return self._wrapped(ARTICLE_CONTAINERS, heading + body)
        trailing_html = "".join(self._some(("footer", "comments"), 0.2, named=True))
        if self._chance(0.5):
            return self._wrapped(ARTICLE_CONTAINERS, title + body + trailing_html)
        # Unmarked text next to an <article> element is boilerplate, even if it reads like prose.
        before, after = (
            self._wrapped(("div", "p"), self._prose(40)) * self._chance(0.4)
            for _ in range(2)
        )
        heading = f"<header>{title}</header>" if self._chance(0.5) else title
        return f"<div>{before}</div><article>{heading}{body}{trailing_html}</article><div>{after}</div>"

    def _article_part(self) -> str:
        def make_text(max_words: int) -> str:
            link = (
                f' <a href="/">{self._prose(3)}</a> {self._prose(max_words)}'
                if self._chance(0.15)
                else ""
            )
            return _ARTICLE_SENTINEL + self._prose(max_words) + link

        if self._chance(0.65):
            return (
                f"<p>{make_text(self._random.choice((4, 30, MAX_EXAMPLE_WORDS)))}</p>"
            )
        layouts = (
            lambda: self._wrapped(("h2", "h3", "h4"), make_text(8))
            + f"<p>{make_text(60)}</p>",
            lambda: self._wrapped(
                ("ul", "ol"), f"<li>{make_text(15)}</li><li>{make_text(4)}</li>"
            ),
            lambda: self._wrapped(("blockquote", "pre", "div"), make_text(60)),
            lambda: self._wrapped(("blockquote", "section"), f"<p>{make_text(60)}</p>"),
            lambda: f"<table><tbody><tr><th>{make_text(3)}</th><td>{make_text(6)}</td></tr></tbody></table>",
            lambda: f"<figure><figcaption>{make_text(12)}</figcaption></figure>",
            lambda: f"<dl><dt>{make_text(3)}</dt><dd>{make_text(20)}</dd></dl>",
            lambda: f"<br>{make_text(60)}<br>",
        )
        return self._random.choice(layouts)()

    def _surrounding(self, kind: str, named: bool) -> str:
        tags, class_names, phrases = BOILERPLATE_SECTIONS[kind]
        named = named or not self._chance(self._unnamed_share)

        def make_phrase() -> str:
            return self._random.choice(phrases) if self._chance(0.5) else self._prose(4)

        def make_links() -> str:
            items = [
                f'<a href="/">{make_phrase()}</a>'
                for _ in range(self._random.randint(2, 5))
            ]
            return (
                f"<ul><li>{'<li>'.join(items)}</ul>"
                if self._chance(0.6)
                else f"<div>{' | '.join(items)}</div>"
            )

        def make_sentence() -> str:
            text = (
                self._prose(60)
                if named and self._chance(0.6)
                else f"{self._random.choice(phrases)} {make_phrase()}"
            )
            return (
                self._wrapped(("p", "p", "div", "h1", "h3"), text)
                if self._chance(0.6)
                else f"<br>{text}<br>"
            )

        if kind == "comments":
            post_tags = (
                "div",
                "article",
                "li",
                *['div class="comment"', 'article class="comment-body"'] * named,
            )
            posts = (
                self._wrapped(post_tags, f"<p>{self._prose(80)}</p>")
                for _ in range(self._random.randint(1, 4))
            )
            heading = self._wrapped(("h2", "h3", "h4"), self._random.choice(phrases))
            inner_html = heading * (not named or self._chance(0.5)) + "".join(posts)
        elif kind in ("menu", "header", "sidebar") and not named:
            inner_html = make_sentence() * self._chance(0.4) + make_links()
        else:
            weights = (4, 1) if kind == "menu" else (3, 7)
            builders = self._random.choices(
                (make_links, make_sentence), weights, k=self._random.randint(1, 2)
            )
            inner_html = "".join(builder() for builder in builders)
        if named and self._chance(0.2):
            inner_html = self._wrapped(
                (*WRAPPERS, "article", 'div class="content"', 'div class="text"'),
                inner_html,
            )
        if not named:
            return self._wrapped(("div", "div", "td"), inner_html)
        if tags and self._chance(0.3):
            return self._wrapped(tags.split(), inner_html)
        name = self._random.choice(class_names.split())
        if self._chance(0.15):
            return f'<p class="{name}">{self._prose(40)}</p>'
        return self._wrapped(
            [f'{tag} class="{name}"' for tag in ("div", "div", "div", "section", "ul")],
            inner_html,
        )
