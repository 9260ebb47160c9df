"""Generate synthetic labelled pages by rendering crawled text in random site layouts.

The article and the surrounding boilerplate are sampled from the same text, so a model must
distinguish them by markup, length, links and position. The layouts range from semantic HTML to
tables and unnamed ``div`` elements, and often omit optional end tags.
"""

import random
from collections.abc import Callable, Iterator, Sequence
from html import escape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimtide.llm.corpus import bounded_sample
from claimtide.llm.html_blocks import LABEL_ATTRIBUTE, extract_text_blocks
from claimtide.workspace import materialize

# Maps each page section to its semantic tag and its commonly used class names and ids.
PAGE_SECTIONS = {
    "page": ("div", "page wrapper container site layout row inner grid"),
    "header": ("header", "header site-header masthead top topbar branding logo hd"),
    "menu": (
        "nav",
        "nav navbar navigation menu main-menu breadcrumbs crumbs pagination links",
    ),
    "main": ("main", "main content main-content primary column col"),
    "article": ("article", "article post entry story content blog-post news"),
    "title": ("header", "article-header entry-header post-title headline title"),
    "body": (
        "section",
        "article-body entry-content post-content story-body text body prose",
    ),
    "advert": (
        "div",
        "ad ads advert advertisement ad-slot banner sponsor sponsored promo",
    ),
    "notice": (
        "div",
        "notice cookie-notice cookies consent gdpr alert popup modal overlay hidden",
    ),
    "share": ("div", "share sharing social tags toolbar actions meta byline"),
    "sidebar": (
        "aside",
        "sidebar side aside widget related recommended popular teaser rail more",
    ),
    "form": ("form", "newsletter subscribe signup search login respond"),
    "comments": (
        "section",
        "comments comment-list discussion responses replies thread feedback",
    ),
    "comment": ("article", "comment comment-body reply response user-comment"),
    "footer": (
        "footer",
        "footer site-footer foot bottom copyright legal contentinfo ft",
    ),
}

# Common boilerplate phrases, by page section.
BOILERPLATE_PHRASES = {
    "advert": ("Advertisement", "Sponsored", "Buy now!"),
    "notice": (
        "We use cookies.",
        "This site uses cookies.",
        "Accept our privacy policy.",
    ),
    "form": ("Subscribe to our newsletter.", "Sign up", "Search", "Leave a comment"),
    "comments": ("Comments", "Reader comments", "Replies"),
    "sidebar": ("Related articles", "Read more", "Popular posts"),
    "footer": ("©", "© All rights reserved.", "Copyright", "Privacy policy"),
}


def generate_synthetic_pages(
    pages: DataFrame, html_col: str = "html", count: int = 2000, seed: int = 0
) -> DataFrame:
    """Generate about ``count`` labelled pages, in column ``html``, from up to ``count`` inputs.

    Input pages are sampled by content hash. Pages with no text produce no output.
    """
    source_df = pages.select(F.col(html_col).alias("html")).filter("html IS NOT NULL")
    sample_df = bounded_sample(source_df, count, seed)
    repartitioned_df = materialize(
        sample_df.repartition(pages.sparkSession.sparkContext.defaultParallelism)
    )
    layouts_per_page = count // max(repartitioned_df.count(), 1)

    def render_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for page in (page.as_py() for batch in batches for page in batch["html"]):
            if words := " ".join(
                block.text for block in extract_text_blocks(page)
            ).split():
                rng = random.Random(f"{seed}{page}")
                rendered = [
                    _SiteTemplate(words, rng).page() for _ in range(layouts_per_page)
                ]
                yield pa.record_batch({"html": rendered})

    return repartitioned_df.mapInArrow(render_pages, "html string")


class _SiteTemplate:
    """Renders a page and its sections in one randomly chosen markup style."""

    def __init__(self, words: Sequence[str], rng: random.Random) -> None:
        self.words, self.rng = words, rng
        self.is_semantic = self.chance(0.5)
        self.clutter = rng.choice((0.1, 0.3, 0.5))
        self.naming_rate = rng.choice(
            (0.1, 0.6, 1.0) if self.is_semantic else (0.3, 0.9, 1.0, 1.0)
        )
        self.paragraph_tag = "p" if self.chance(0.88) else "div"

    def page(self) -> str:
        main_column = self.some(self.advert, self.menu) + self.article()
        main_column += self.some(
            self.share, self.comments, self.advert, self.sidebar, self.form
        )
        is_table = not self.is_semantic and self.chance(0.25)
        columns = [
            (
                self.box("main", main_column)
                if is_table or self.chance(0.5)
                else main_column
            )
        ]
        for render_side_column in (
            self.sidebar,
            self.rng.choice((self.sidebar, self.menu)),
        ):
            if self.chance(0.7 if is_table else 0.3):
                columns.insert(self.rng.randint(0, len(columns)), render_side_column())
        if is_table:
            cells = (
                f"<td{cell.removeprefix('<div').removesuffix('</div>')}"
                for cell in columns
            )
            columns = ["<table><tr>", *cells, "</table>"]
        top = self.some(self.header, self.menu, rate=0.65) + self.some(
            self.notice, self.advert
        )
        bottom = self.some(self.footer, rate=0.85) + self.some(
            self.notice, rate=self.clutter / 2
        )
        body = top + "".join(columns) + bottom if self.chance(0.95) else self.article()
        return f"<html><body>{self.box('page', body) if self.chance(0.4) else body}</body></html>"

    def article(self) -> str:
        title = self.main(self.rng.choice(("h1", "h1", "h1", "h2")), self.prose(1, 12))
        title = self.box("title", title) if self.chance(0.15) else title
        passages = [
            self.passage() for _ in range(self.rng.choice((1, 1, 2, 3, 5, 8, 12)))
        ]
        for render in (
            self.advert,
            self.advert,
            self.share,
            self.sidebar,
            self.form,
            self.notice,
        ):
            if self.chance(0.12):
                passages.insert(self.rng.randint(0, len(passages)), render())
        body = (
            self.box("body", "".join(passages))
            if self.chance(0.3)
            else "".join(passages)
        )
        trailer = self.some(self.share, self.footer, self.comments, self.menu, rate=0.1)
        content = (title if self.chance(0.85) else "") + body + trailer
        if self.chance(0.07):
            lines = self.several(lambda: f"{self.prose(5, 200)}<br><br>")
            return self.box("article", title + lines).replace(
                ">", f" {LABEL_ATTRIBUTE}>", 1
            )
        return self.box("article", content) if self.chance(0.88) else content

    def passage(self) -> str:
        draw = self.rng.random()
        if draw < 0.06:
            return (
                self.main(self.rng.choice(("h2", "h3", "h4")), self.prose(1, 8))
                + self.passage()
            )
        if draw < 0.11:
            items = self.several(lambda: f"<li>{self.prose(1, 25)}")
            return self.main(self.rng.choice(("ul", "ol")), items)
        if draw < 0.14:
            rows = self.several(
                lambda: f"<tr><td>{self.prose(1, 5)}<td>{self.prose(1, 9)}", 3
            )
            return self.main("table", rows)
        if draw < 0.18:
            quote = self.paragraph(3, 60) if self.chance(0.4) else self.prose(3, 60)
            return self.main(self.rng.choice(("blockquote", "pre")), quote)
        if draw < 0.22:
            tag = self.rng.choice(("section", "div"))
            heading = self.main("h2", self.prose(1, 8)) if self.chance(0.5) else ""
            return f"<{tag}>{heading}{self.several(self.passage, 3)}</{tag}>"
        if draw < 0.24:
            return self.main(
                "figure", f"<img><figcaption>{self.prose(3, 20)}</figcaption>"
            )
        text = self.prose(1, 200) + (
            f" {self.link()} {self.prose(3, 40)}" if draw > 0.85 else ""
        )
        boilerplate = (
            self.stock(self.rng.choice(list(BOILERPLATE_PHRASES)))
            if self.chance(0.03)
            else ""
        )
        return self.main(self.paragraph_tag, boilerplate + text)

    def header(self) -> str:
        tag = self.rng.choice(("h1", "div", "p"))
        site_name = self.link() if self.chance(0.5) else self.prose(1, 4)
        tagline = self.paragraph(3, 15) if self.chance(0.4) else ""
        return self.box(
            "header", f"<{tag}>{site_name}</{tag}>{tagline}{self.some(self.menu)}"
        )

    def menu(self) -> str:
        if self.chance(0.6):
            return self.box(
                "menu", f"<ul>{self.several(lambda: f'<li>{self.link(2)}', 6)}</ul>"
            )
        return self.box("menu", self.several(lambda: f"{self.link(2)} | "))

    def advert(self) -> str:
        text = self.stock("advert") + self.prose(1, 60)
        return self.box(
            "advert", self.rng.choice((text, text, f"<p>{text}</p>", self.link(12)))
        )

    def notice(self) -> str:
        text = self.stock("notice") + self.prose(3, 60)
        button = f"<button>{self.prose(1, 2)}</button>" if self.chance(0.5) else ""
        return self.box("notice", self.rng.choice((text, f"<p>{text}</p>")) + button)

    def share(self) -> str:
        return self.box(
            "share", self.prose(1, 4) + self.several(lambda: f" {self.link(2)}")
        )

    def sidebar(self) -> str:
        heading = self.heading("sidebar")
        links = f"<ul>{self.several(lambda: f'<li>{self.link(10)}</li>')}</ul>"
        teasers = self.several(lambda: self.paragraph(4, 80), 3)
        return self.box(
            "sidebar", heading + self.rng.choice((links, teasers, teasers + links))
        )

    def form(self) -> str:
        prompt = self.stock("form") + self.prose(1, 25)
        fields = self.rng.choice(
            (prompt, f"<p>{prompt}</p>", f"<label>{prompt}</label>")
        )
        fields += f"<input><button>{self.prose(1, 2)}</button>" * self.chance(0.7)
        return (
            self.box("form", fields) if self.is_semantic else f"<form>{fields}</form>"
        )

    def comments(self) -> str:
        has_author = self.chance(0.6)
        is_list = self.chance(0.25)

        def render_comment() -> str:
            author = (
                f"<div>{self.rng.choice((self.link(2), self.prose(1, 3)))}</div>"
                * has_author
            )
            text = author + (
                self.paragraph(2, 150) if self.chance(0.8) else self.prose(2, 150)
            )
            return f"<li>{text}</li>" if is_list else self.box("comment", text)

        heading = self.heading("comments")
        thread = self.several(
            render_comment if self.chance(0.85) else lambda: self.paragraph(2, 150)
        )
        return self.box(
            "comments", heading + (f"<ol>{thread}</ol>" if is_list else thread)
        )

    def footer(self) -> str:
        text = self.stock("footer") + self.prose(2, 50)
        return self.box(
            "footer", self.rng.choice((text, f"<p>{text}</p>")) + self.some(self.menu)
        )

    def box(self, section: str, content: str) -> str:
        """Wrap a section in a container element.

        Boilerplate that has no distinctive tag usually gets a descriptive class or id.
        """
        semantic_tag, names = PAGE_SECTIONS[section]
        tag = semantic_tag if self.is_semantic and self.chance(0.9) else "div"
        needs_name = section in ("advert", "notice", "comments") and self.chance(0.8)
        if needs_name or self.chance(self.naming_rate):
            name = self.rng.choice(names.split())
            if needs_name and self.chance(0.3):
                tag = (
                    "p" if "<" not in content else self.rng.choice(("section", "aside"))
                )
        else:
            name = self.rng.choice(
                ("", "", "box", "block", "module", f"x{self.rng.randrange(99)}")
            )
        return f'<{tag} {self.rng.choice(("class", "class", "id"))}="{name}">{content}</{tag}>'

    def main(self, tag: str, content: str) -> str:
        class_name = (
            self.rng.choice(("lead", "para", "text", "x1")) if self.chance(0.08) else ""
        )
        return f'<{tag} class="{class_name}" {LABEL_ATTRIBUTE}>{content}</{tag}>'

    def heading(self, section: str) -> str:
        tag = self.rng.choice(("h2", "h3", "h4"))
        return (
            f"<{tag}>{self.stock(section) or self.prose(1, 4)}</{tag}>"
            if self.chance(0.6)
            else ""
        )

    def paragraph(self, min_words: int, max_words: int) -> str:
        return f"<{self.paragraph_tag}>{self.prose(min_words, max_words)}</{self.paragraph_tag}>"

    def link(self, max_words: int = 4) -> str:
        return f'<a href="/">{self.prose(1, max_words)}</a>'

    def prose(self, min_words: int, max_words: int) -> str:
        """Sample a span of consecutive source words with a log-uniformly distributed length."""
        length = round(min_words * (max_words / min_words) ** self.rng.random())
        start = self.rng.randrange(len(self.words))
        span = (self.words[(start + i) % len(self.words)][:40] for i in range(length))
        return escape(" ".join(span))

    def stock(self, section: str) -> str:
        return (
            f"{self.rng.choice(BOILERPLATE_PHRASES[section])} "
            if self.chance(0.4)
            else ""
        )

    def several(self, render: Callable[[], str], max_count: int = 4) -> str:
        return "".join(render() for _ in range(self.rng.randint(1, max_count)))

    def some(self, *renderers: Callable[[], str], rate: float | None = None) -> str:
        return "".join(
            render() for render in renderers if self.chance(rate or self.clutter)
        )

    def chance(self, rate: float) -> bool:
        return self.rng.random() < rate
